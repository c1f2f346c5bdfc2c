-- The titles that a report can show, with their key, date and texts.
SELECT
    record_id AS bib_record_id,
    record_type_code || record_num || 'a' AS bib_num,
    cataloging_date_gmt::DATE AS cat_date,
    unnest(bib_property)
FROM bib_record
JOIN record_metadata ON id = record_id
WHERE bib_property IS NOT NULL
