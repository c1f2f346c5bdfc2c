-- uses: eligible_holds
WITH waits AS (
    SELECT bcode2, (DATE '2025-03-01' - placed_gmt::DATE)::INTEGER AS wait
    FROM eligible_holds
    JOIN bib_record bib ON bib.record_id = bib_record_id
    WHERE placed_gmt IS NOT NULL
)
SELECT
    bcode2,
    count(*) AS hold_count,
    count(*) FILTER (wait < 30) AS under_30,
    count(*) FILTER (wait BETWEEN 30 AND 89) AS from_30,
    count(*) FILTER (wait BETWEEN 90 AND 364) AS from_90,
    count(*) FILTER (wait >= 365) AS from_365,
    avg(wait) AS mean_days,
    list(wait ORDER BY wait)[(50 * hold_count + 99) // 100] AS p50_days,
    list(wait ORDER BY wait)[(90 * hold_count + 99) // 100] AS p90_days,
    list(wait ORDER BY wait)[(99 * hold_count + 99) // 100] AS p99_days
FROM waits
GROUP BY bcode2
