-- Local, unfrozen holds, with the time they are wanted from and whether that is 90 days ago.
SELECT
    *,
    placed_gmt + to_days(coalesce(delay_days, 0)) AS wanted_from,
    coalesce(wanted_from <= TIMESTAMP '2024-12-02 12:00:00', false) AS aged
FROM holds
WHERE NOT is_ir AND NOT is_ill AND NOT is_frozen
