-- Every title and volume with the bib it belongs to.
SELECT
    id AS record_id,
    record_type_code,
    record_num,
    if(record_type_code = 'b', id, min(parent_record_id)) AS bib_record_id
FROM record_metadata
LEFT JOIN record_link ON child_record_id = id AND link_type = 'bib_volume'
WHERE record_type_code IN ('b', 'j')
GROUP BY id, record_type_code, record_num
