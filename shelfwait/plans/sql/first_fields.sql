-- The first repeating field of each type on each record.
SELECT record_id, varfield_type_code, field_content
FROM varfield
QUALIFY row_number() OVER (
    PARTITION BY record_id, varfield_type_code ORDER BY occ_num NULLS LAST, field_content NULLS LAST
) = 1
