SELECT
    parent_record_id AS bib_record_id,
    string_agg(DISTINCT call_number_norm, ',' ORDER BY call_number_norm) AS call_numbers,
    count(DISTINCT call_number_norm) AS call_number_count
FROM record_link
JOIN (SELECT record_id, item_property.call_number_norm FROM item_record)
    ON record_id = child_record_id
WHERE link_type = 'bib_item' AND call_number_norm IS NOT NULL
GROUP BY ALL
