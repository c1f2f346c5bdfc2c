-- uses: hold_queue_positions, item_due_times
WITH fits(record_id, item_record_id) AS (
    SELECT parent_record_id, child_record_id
    FROM record_link
    WHERE link_type IN ('bib_item', 'volume_item')
    UNION
    SELECT record_id, record_id FROM item_record
),
copies AS (
    SELECT
        record_id,
        item_record_id,
        greatest(coalesce(due::DATE - DATE '2025-03-01', 0), 0) AS free_in,
        row_number() OVER (PARTITION BY record_id ORDER BY free_in, item_record_id) - 1 AS turn
    FROM fits
    JOIN item_due_times USING (item_record_id)
    WHERE item_status_code = '-' AND (due IS NULL OR due > DATE '2025-01-02')
),
dealt AS (
    SELECT id, record_id, queue_position - 1 AS ahead, ahead % stock AS turn, ahead // stock AS laps
    FROM hold_queue_positions
    LEFT JOIN (SELECT record_id, count(*) AS stock FROM copies GROUP BY ALL) USING (record_id)
)
SELECT id, record_id, item_record_id, free_in + 21 * laps AS wait_days
FROM dealt
LEFT JOIN copies USING (record_id, turn)
