-- uses: unflagged_holds, eligible_holds
SELECT
    record_type_code,
    count(*) AS all_holds,
    count(*) FILTER (is_ir OR is_ill) AS inter_library,
    count(*) FILTER (is_frozen) AS frozen,
    count(*) FILTER (hold.id IN (SELECT id FROM unflagged_holds)) AS unflagged,
    count(*) FILTER (hold.id IN (SELECT id FROM eligible_holds)) AS eligible
FROM holds hold
LEFT JOIN record_metadata meta ON meta.id = record_id
GROUP BY record_type_code
