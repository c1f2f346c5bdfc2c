WITH pairs AS (
    SELECT
        link_type, parent_record_id, child_record_id, is_suppressed,
        meta.id IS NOT NULL AND CASE
            WHEN item_status_code = 't'
                THEN coalesce(record_last_updated_gmt > TIMESTAMP '2025-01-02', true)
            -- The statuses of usable copies.
            WHEN item_status_code IN ('-', '!', 'b', 'p', '(', '@', ')', '_', '=', '+')
                THEN coalesce(due_gmt > TIMESTAMP '2025-01-02', true)
        END AS active
    FROM record_link
    LEFT JOIN item_record item ON item.record_id = child_record_id
    LEFT JOIN record_metadata meta ON meta.id = child_record_id
    LEFT JOIN checkout ON item_record_id = child_record_id
    WHERE link_type IN ('bib_item', 'volume_item')
)
SELECT
    link_type,
    parent_record_id,
    count(*) FILTER (active) AS active_copies,
    count(*) FILTER (active AND NOT is_suppressed) AS unsuppressed_copies,
    count(DISTINCT child_record_id) FILTER (active) AS distinct_copies,
    count(DISTINCT child_record_id) AS linked_items
FROM pairs
GROUP BY ALL
