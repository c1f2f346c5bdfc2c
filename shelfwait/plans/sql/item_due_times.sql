-- Every item with its number of loans and its latest due time.
SELECT
    record_id AS item_record_id,
    item_status_code,
    count(checkout.item_record_id) AS loans,
    max(due_gmt) AS due
FROM item_record
LEFT JOIN checkout ON checkout.item_record_id = record_id
GROUP BY record_id, item_status_code
