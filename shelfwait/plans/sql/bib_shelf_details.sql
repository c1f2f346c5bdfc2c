-- uses: first_fields, longest_isbn
WITH first_copies AS (
    SELECT
        parent_record_id AS record_id,
        first(itype_code_num ORDER BY display_order NULLS LAST, child_record_id)
            AS first_item_itype,
        first(item_property.call_number_norm ORDER BY display_order NULLS LAST, child_record_id)
            FILTER (item_property IS NOT NULL) AS item_call_number
    FROM record_link
    JOIN item_record item ON item.record_id = child_record_id
    WHERE link_type = 'bib_item'
    GROUP BY parent_record_id
),
shelves AS (
    SELECT
        record_id,
        list(location_code ORDER BY display_order NULLS LAST, location_code) AS codes
    FROM (SELECT record_id, unnest(locations, recursive := true) FROM bib_record)
    WHERE location_code <> 'multi'
    GROUP BY record_id
)
SELECT
    record_id AS bib_record_id,
    regexp_replace(trim(field_content, ' '), '\|[A-Za-z]', '', 'g') AS bib_call_number,
    first_item_itype,
    coalesce(item_call_number, lower(bib_call_number)) AS call_number,
    array_to_string(codes, ',') AS bib_locations,
    array_to_string([left(code, 2) FOR code IN codes], ',') AS abbv_bib_locations,
    first_isbn AS isbn
FROM bib_record
LEFT JOIN (FROM first_fields WHERE varfield_type_code = 'c') USING (record_id)
LEFT JOIN first_copies USING (record_id)
LEFT JOIN shelves USING (record_id)
LEFT JOIN longest_isbn USING (record_id)
