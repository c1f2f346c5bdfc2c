WITH checked AS (
    SELECT hold.id, [fault FOR fault IN [
        if(meta.id IS NULL, 'no_record', NULL),
        if(patron.record_id IS NULL, 'no_patron', NULL),
        if(placed_gmt IS NULL, 'no_time', NULL),
        if(delay_days >= 0, NULL, 'bad_delay'),
        if(code IS NULL, 'bad_pickup', NULL),
        if(is_ir IS NULL OR is_ill IS NULL OR is_frozen IS NULL, 'null_flag', NULL)
    ] IF fault IS NOT NULL] AS found
    FROM holds hold
    LEFT JOIN record_metadata meta ON meta.id = hold.record_id
    LEFT JOIN patron_record patron ON patron.record_id = patron_record_id
    LEFT JOIN branch_location ON code = pickup_location_code
)
SELECT id, array_to_string(found, ',') AS faults, len(found)::INTEGER AS fault_count
FROM checked
WHERE len(found) > 0
