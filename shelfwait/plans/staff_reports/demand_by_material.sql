-- Demand and supply per material and level of the hold, in Spark SQL over the stages.
-- Holds are counted per record before the join, so a long queue is a single row there.
WITH queues AS (
    SELECT record_id, count(*) AS holds
    FROM eligible_holds
    GROUP BY record_id
)
SELECT
    bcode2,
    record_type_code,
    count(*) AS targets,
    sum(holds) AS eligible,
    sum(count_active_holds) AS active_holds,
    sum(count_active_copies) AS active_copies
FROM target_counts
JOIN queues USING (record_id)
GROUP BY bcode2, record_type_code
