WITH daily AS (
    SELECT record_id, placed_gmt::DATE AS surge_day, count(*) AS day_holds
    FROM holds
    WHERE record_id IS NOT NULL AND placed_gmt IS NOT NULL
    GROUP BY ALL
)
SELECT own.*, coalesce(sum(earlier.day_holds), 0)::BIGINT AS prior_week_holds
FROM daily own
LEFT JOIN daily earlier
    ON earlier.record_id = own.record_id AND own.surge_day - earlier.surge_day BETWEEN 1 AND 7
WHERE own.day_holds >= 3
GROUP BY own.record_id, own.surge_day, own.day_holds
HAVING own.day_holds > prior_week_holds
