-- uses: purchase_needs
WITH copies AS (
    SELECT
        *,
        row_number() OVER (ORDER BY count_active_holds / (supply + nth) DESC, record_id)
            <= count(*) OVER () // 4 AS bought
    FROM (SELECT *, unnest(generate_series(1, copies_to_buy)) AS nth FROM purchase_needs)
)
SELECT
    record_id,
    copies_to_buy,
    count(*) FILTER (bought) AS copies_granted,
    count_active_holds / nullif(supply + copies_granted, 0) AS ratio_after
FROM copies
GROUP BY record_id, copies_to_buy, count_active_holds, supply
