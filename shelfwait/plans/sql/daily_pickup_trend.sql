WITH dated AS (
    SELECT
        id,
        pickup_location_code,
        timezone('America/New_York', timezone('UTC', placed_gmt))::DATE AS local_day
    FROM holds
    WHERE placed_gmt IS NOT NULL AND pickup_location_code IS NOT NULL
),
calendar AS (
    SELECT
        pickup_location_code,
        unnest(generate_series(min(local_day), max(local_day), INTERVAL 1 DAY))::DATE AS local_day
    FROM dated
    GROUP BY pickup_location_code
)
SELECT
    pickup_location_code,
    local_day,
    count(id) AS placed,
    (sum(count(id)) OVER (by_day ROWS 6 PRECEDING))::BIGINT AS placed_7d,
    (sum(count(id)) OVER by_day)::BIGINT AS backlog
FROM calendar
LEFT JOIN dated USING (pickup_location_code, local_day)
GROUP BY pickup_location_code, local_day
WINDOW by_day AS (PARTITION BY pickup_location_code ORDER BY local_day)
