WITH local_holds AS (
    SELECT
        hold.*,
        ptype_code,
        -- The patron types that the written rule counts.
        ptype_code IN (0, 1, 2, 5, 6, 10, 11, 12, 15, 22, 30, 31, 32, 40, 41, 196) AS listed
    FROM holds hold
    JOIN record_metadata meta ON meta.id = hold.record_id
    LEFT JOIN patron_record patron ON patron.record_id = patron_record_id
    WHERE NOT is_ir AND NOT is_ill AND record_type_code IN ('b', 'j')
)
SELECT
    record_id,
    count(*) FILTER (
        listed
        AND (NOT is_frozen OR ptype_code = 196)
        AND (coalesce(delay_days, 0) = 0 OR placed_gmt + to_days(delay_days) <= DATE '2025-03-01')
    ) AS documented_holds,
    count(*) FILTER ((listed OR ptype_code = 3) AND NOT is_frozen) AS running_holds
FROM local_holds
GROUP BY record_id
