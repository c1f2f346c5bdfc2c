-- uses: unflagged_holds
SELECT
    home_library_code,
    CASE
        WHEN expiration_date_gmt < DATE '2025-03-01' THEN 'expired'
        WHEN block_until_date_gmt > DATE '2025-03-01' THEN 'blocked'
        WHEN owed_amt > 10 THEN 'owing'
        WHEN activity_gmt < DATE '2024-03-01' THEN 'dormant'
        ELSE 'good'
    END AS standing,
    sum(own_holds)::BIGINT AS hold_count,
    count(*) AS patrons,
    sum(coalesce(owed_amt, 0)) AS owed_total
FROM patron_record
JOIN (SELECT patron_record_id, count(*) AS own_holds FROM unflagged_holds GROUP BY ALL)
    ON patron_record_id = record_id
GROUP BY ALL
