-- uses: triaged_targets, active_copy_counts
WITH editions AS (
    SELECT
        record_id,
        bcode2,
        nullif(bib_property.best_title_norm, '') AS title,
        nullif(bib_property.best_author_norm, '') AS author,
        active_copies
    FROM bib_record
    LEFT JOIN active_copy_counts ON parent_record_id = record_id AND link_type = 'bib_item'
)
SELECT
    own.record_id,
    count(other.record_id) OVER (PARTITION BY own.record_id) AS candidates,
    other.record_id AS substitute_bib_id,
    other.active_copies AS substitute_copies,
    if(other.record_id IS NULL, NULL, other.bcode2 IS NOT DISTINCT FROM own.bcode2) AS same_material
FROM editions own
JOIN triaged_targets USING (record_id)
LEFT JOIN editions other
    ON other.title = own.title AND other.author = own.author
    AND other.record_id <> own.record_id AND other.active_copies > 0
WHERE report = 'no_copies' AND record_type_code = 'b'
QUALIFY row_number() OVER (
    PARTITION BY own.record_id
    ORDER BY same_material DESC, other.active_copies DESC, other.record_id
) = 1
