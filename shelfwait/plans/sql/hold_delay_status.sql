-- uses: eligible_holds
SELECT
    id, patron_record_id, delay_days,
    placed_gmt + to_days(delay_days) AS not_wanted_before,
    coalesce(delay_days <> 0 AND not_wanted_before <= TIMESTAMP '2025-03-01', false)
        AS past_not_wanted_before
FROM eligible_holds
