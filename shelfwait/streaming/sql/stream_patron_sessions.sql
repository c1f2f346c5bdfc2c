WITH pauses AS (
    SELECT
        patron_record_id,
        placed_gmt,
        placed_gmt > lag(placed_gmt) OVER (PARTITION BY patron_record_id ORDER BY placed_gmt)
            + INTERVAL 30 MINUTE AS after_pause
    FROM holds
    WHERE patron_record_id IS NOT NULL AND placed_gmt IS NOT NULL
),
visits AS (
    SELECT
        *,
        count(*) FILTER (after_pause) OVER (PARTITION BY patron_record_id ORDER BY placed_gmt)
            AS visit
    FROM pauses
)
SELECT
    patron_record_id,
    min(placed_gmt) AS first_placed,
    max(placed_gmt) AS last_placed,
    count(*) AS hold_count
FROM visits
GROUP BY patron_record_id, visit
