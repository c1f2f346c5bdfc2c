-- Every target with all that is measured about it and its report.
-- uses: unflagged_holds, target_counts
WITH queues AS (
    SELECT
        record_id,
        count(*) FILTER (aged) AS aged_holds,
        count(*) FILTER (aged AND pickup_location_code = 'os') AS over_90_os,
        count(*) FILTER (aged AND pickup_location_code <> 'os') AS over_90_not_os,
        min(placed_gmt)::DATE AS oldest_hold_date,
        max(placed_gmt)::DATE AS newest_hold_date
    FROM unflagged_holds
    GROUP BY ALL
)
SELECT
    *,
    count_active_copies + count_copies_on_order AS supply,
    CASE
        WHEN bcode2 = 'g' THEN 9
        WHEN bcode2 IN ('i', 'j', 'q') OR (bcode2 = '8' AND record_type_code = 'b') THEN 6
        ELSE 3
    END AS ratio_limit,
    CASE
        WHEN count_active_copies > 0 AND supply > 0 AND count_active_holds / supply > ratio_limit
            THEN 'system_wide'
        WHEN least(count_active_copies, count_active_holds, aged_holds) > 0 THEN 'ninety_day'
        WHEN count_active_copies = 0 AND supply = 0 THEN 'no_copies'
    END AS report
FROM target_counts
JOIN queues USING (record_id)
