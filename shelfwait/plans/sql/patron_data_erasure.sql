WITH patrons AS (
    SELECT record_id, ptype_code, (expiration_date_gmt < '2025-01-01') IS TRUE AS erased
    FROM patron_record
)
SELECT
    'holds' AS table_name,
    id AS row_id,
    if(erased, NULL, patron_record_id) AS patron_record_id,
    erased IS TRUE AS anonymised,
    ptype_code
FROM holds LEFT JOIN patrons ON patrons.record_id = patron_record_id
UNION ALL
SELECT 'patron_record', record_id, NULL, NULL, ptype_code FROM patrons WHERE NOT erased
UNION ALL
SELECT 'record_metadata', id, NULL, NULL, NULL
FROM record_metadata ANTI JOIN patrons ON record_id = id AND erased AND record_type_code = 'p'
