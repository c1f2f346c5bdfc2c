-- uses: target_counts
WITH tried AS (
    SELECT
        *,
        count_active_copies + count_copies_on_order AS supply,
        count_active_copies > 0 AND supply > 0 AND count_active_holds / supply > ratio_limit
            AS listed
    FROM (SELECT *, unnest(range(1, 13))::INTEGER AS ratio_limit FROM target_counts)
)
SELECT
    bcode2,
    ratio_limit,
    count(*) FILTER (listed) AS targets_over,
    sum(if(listed, count_active_holds, 0))::BIGINT AS holds_over,
    sum(if(listed, ceil(count_active_holds / ratio_limit) - supply, 0))::BIGINT AS copies_needed
FROM tried
GROUP BY ALL
