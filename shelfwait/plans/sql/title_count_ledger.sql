-- uses: target_counts
WITH entries AS (
    SELECT
        target.record_id, bib_record_id, 'hold' AS kind, hold.id AS entry_id, 1 AS worth,
        CASE
            WHEN coalesce(is_ir OR is_ill OR is_frozen, true) THEN 'flagged'
            WHEN patron.record_id IS NULL THEN 'unknown_patron'
            -- The patron types whose holds are active.
            WHEN ptype_code IN (0, 1, 2, 3, 5, 6, 10, 11, 12, 15, 22, 30, 31, 32, 40, 41, 196) THEN NULL
            ELSE 'patron_type'
        END AS reason
    FROM target_counts target
    JOIN holds hold USING (record_id)
    LEFT JOIN patron_record patron ON patron.record_id = patron_record_id
    UNION ALL
    SELECT
        target.record_id, bib_record_id, 'copy', child_record_id, 1,
        CASE
            WHEN item.record_id IS NULL OR meta.id IS NULL THEN 'unknown_item'
            WHEN item_status_code = 't'
                THEN if(record_last_updated_gmt <= TIMESTAMP '2025-01-02', 'stuck_in_transit', NULL)
            -- The statuses of usable copies.
            WHEN item_status_code IN ('-', '!', 'b', 'p', '(', '@', ')', '_', '=', '+')
                THEN if(due_gmt <= TIMESTAMP '2025-01-02', 'long_overdue', NULL)
            ELSE 'unusable_status'
        END
    FROM target_counts target
    JOIN record_link ON parent_record_id = target.record_id
        AND link_type = if(target.record_type_code = 'b', 'bib_item', 'volume_item')
    LEFT JOIN item_record item ON item.record_id = child_record_id
    LEFT JOIN record_metadata meta ON meta.id = child_record_id
    LEFT JOIN checkout ON item_record_id = child_record_id
    UNION ALL
    SELECT
        target.record_id, bib_record_id, 'order', child_record_id,
        list_sum([line.copies FOR line IN cmf_lines IF line.location_code <> 'multi']),
        CASE
            WHEN purchase.record_id IS NULL THEN 'unknown_order'
            WHEN order_status_code IS DISTINCT FROM 'o' THEN 'not_open'
            WHEN len(received_ids) > 0 THEN 'received'
        END
    FROM target_counts target
    JOIN record_link ON parent_record_id = bib_record_id AND link_type = 'bib_order'
    LEFT JOIN order_record purchase ON purchase.record_id = child_record_id
)
SELECT
    record_id,
    record_type_code || record_num || 'a' AS bib_num,
    kind,
    entry_id,
    coalesce(sum(worth) FILTER (entries.reason IS NULL), 0)::BIGINT AS counted,
    if(counted = 0, coalesce(min(entries.reason), 'nothing_ordered'), NULL) AS reason
FROM entries
LEFT JOIN record_metadata ON id = bib_record_id
GROUP BY record_id, bib_num, kind, entry_id
