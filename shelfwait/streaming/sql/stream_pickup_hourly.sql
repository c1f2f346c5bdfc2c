SELECT
    pickup_location_code,
    date_trunc('hour', placed_gmt) AS hour_start,
    count(*) AS hold_count,
    count(*) FILTER (is_ir OR is_ill) AS inter_library
FROM holds
WHERE placed_gmt IS NOT NULL
GROUP BY ALL
