-- uses: triaged_targets, open_order_counts
SELECT
    record_id, bib_record_id, count_active_holds, count_copies_on_order, aged_holds, open_orders,
    count_active_holds > ratio_limit * count_copies_on_order AS order_too_small
FROM triaged_targets
JOIN open_order_counts USING (bib_record_id, count_copies_on_order)
WHERE count_active_copies = 0 AND count_copies_on_order > 0
