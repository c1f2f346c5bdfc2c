-- uses: unflagged_holds
WITH resolved AS (
    SELECT
        hold.id,
        hold.record_id AS item_record_id,
        min(parent_record_id) AS bib_record_id,
        count(DISTINCT parent_record_id) AS parent_bibs
    FROM unflagged_holds hold
    JOIN record_metadata meta ON meta.id = hold.record_id AND record_type_code = 'i'
    LEFT JOIN record_link ON child_record_id = hold.record_id AND link_type = 'bib_item'
    GROUP BY ALL
)
SELECT resolved.*, bib_property.best_title, item_status_code
FROM resolved
LEFT JOIN bib_record bib ON bib.record_id = bib_record_id
LEFT JOIN item_record item ON item.record_id = item_record_id
