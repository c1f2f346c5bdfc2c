-- Columns are found in the rows, so an empty table, which the job lists with zeros, is not listed.
WITH records AS (
    SELECT 'holds' AS table_name, to_json(holds) AS fields FROM holds
    UNION ALL SELECT 'record_metadata', to_json(record_metadata) FROM record_metadata
    UNION ALL SELECT 'patron_record', to_json(patron_record) FROM patron_record
    UNION ALL SELECT 'bib_record', to_json(bib_record) FROM bib_record
    UNION ALL SELECT 'item_record', to_json(item_record) FROM item_record
    UNION ALL SELECT 'record_link', to_json(record_link) FROM record_link
    UNION ALL SELECT 'checkout', to_json(checkout) FROM checkout
    UNION ALL SELECT 'order_record', to_json(order_record) FROM order_record
    UNION ALL SELECT 'varfield', to_json(varfield) FROM varfield
    UNION ALL SELECT 'phrase_entry', to_json(phrase_entry) FROM phrase_entry
    UNION ALL SELECT 'material_property', to_json(material_property) FROM material_property
    UNION ALL SELECT 'branch_location', to_json(branch_location) FROM branch_location
),
cells AS (
    SELECT table_name, column_name, fields ->> column_name AS value
    FROM (SELECT *, unnest(json_keys(fields)) AS column_name FROM records)
)
SELECT
    table_name,
    column_name,
    count(*) AS row_count,
    count(*) - count(value) AS null_count,
    if(
        column_name IN ('bib_property', 'locations', 'item_property', 'cmf_lines', 'received_ids'),
        NULL,
        count(DISTINCT value)
    ) AS distinct_count
FROM cells
GROUP BY table_name, column_name
