-- uses: eligible_holds, active_copy_counts, open_order_counts
WITH demand AS (
    SELECT
        record_id, bib_record_id, record_type_code,
        -- The patron types whose holds are active.
        count(*) FILTER (
            patron_ptype_code IN (0, 1, 2, 3, 5, 6, 10, 11, 12, 15, 22, 30, 31, 32, 40, 41, 196)
        ) AS count_active_holds
    FROM eligible_holds
    GROUP BY ALL
)
SELECT
    demand.record_id, bib_record_id, record_type_code, bcode2, count_active_holds,
    coalesce(active_copies, 0) AS count_active_copies,
    coalesce(count_copies_on_order, 0) AS count_copies_on_order
FROM demand
JOIN bib_record bib ON bib.record_id = bib_record_id
LEFT JOIN open_order_counts USING (bib_record_id)
LEFT JOIN active_copy_counts
    ON parent_record_id = demand.record_id
    AND link_type = if(record_type_code = 'b', 'bib_item', 'volume_item')
WHERE cataloging_date_gmt IS NOT NULL AND bcode2 NOT IN ('s', 'n')
