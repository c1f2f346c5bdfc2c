-- uses: triaged_targets, open_order_counts
WITH levels AS (
    SELECT
        bib_record_id,
        sum(count_active_holds) AS holds,
        sum(greatest(ceil(count_active_holds / ratio_limit) - count_active_copies, 0)) AS lacking
    FROM triaged_targets
    GROUP BY bib_record_id, record_type_code
)
SELECT
    bib_record_id,
    sum(holds)::BIGINT AS active_holds,
    open_orders,
    count_copies_on_order AS copies_on_order,
    max(lacking)::BIGINT AS copies_needed,
    count_copies_on_order - copies_needed AS surplus_copies
FROM levels
JOIN open_order_counts USING (bib_record_id)
GROUP BY bib_record_id, open_orders, count_copies_on_order
HAVING surplus_copies > 0
