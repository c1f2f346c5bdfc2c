WITH aged AS (
    SELECT
        id,
        placed_gmt + to_days(coalesce(delay_days, 0)) AS effective_at,
        if(effective_at > DATE '2025-03-01', -1, 1) AS direction,
        if(
            direction < 0,
            age(effective_at, TIMESTAMP '2025-03-01'),
            age(TIMESTAMP '2025-03-01', effective_at)
        ) AS span
    FROM holds
)
SELECT
    id,
    effective_at,
    (direction * (12 * year(span) + month(span)))::INTEGER AS age_months,
    (direction * floor(epoch(span) / 86400 + 0.5))::INTEGER AS age_days,
    age_days >= 90 AS is_aged
FROM aged
