-- uses: eligible_holds, target_counts
SELECT
    bcode2,
    record_type_code,
    count(*) AS targets,
    sum((SELECT count(*) FROM eligible_holds WHERE record_id = target.record_id))::BIGINT
        AS eligible,
    sum(count_active_holds)::BIGINT AS active_holds,
    sum(count_active_copies)::BIGINT AS active_copies
FROM target_counts target
GROUP BY bcode2, record_type_code
