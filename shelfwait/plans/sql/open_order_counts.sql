-- Copies on order and different open orders per title that has an open order.
WITH linked AS (
    SELECT
        parent_record_id,
        record_id,
        list_sum([line.copies FOR line IN cmf_lines IF line.location_code <> 'multi']) AS copies
    FROM record_link
    JOIN order_record ON record_id = child_record_id
    WHERE link_type = 'bib_order' AND order_status_code = 'o' AND coalesce(len(received_ids), 0) = 0
)
SELECT
    parent_record_id AS bib_record_id,
    coalesce(sum(copies), 0)::BIGINT AS count_copies_on_order,
    count(DISTINCT record_id) AS open_orders
FROM linked
GROUP BY ALL
