-- uses: triaged_targets, item_due_times
SELECT DISTINCT
    record_id,
    item_record_id,
    CASE
        WHEN item_status_code = 't' AND record_last_updated_gmt <= DATE '2025-01-02'
            THEN 'stuck_in_transit'
        WHEN due <= DATE '2025-01-02' THEN 'long_overdue'
        WHEN item_status_code = '-' AND loans = 0 THEN 'on_shelf'
    END AS problem,
    if(problem = 'long_overdue', due, record_last_updated_gmt) AS since
FROM triaged_targets target
JOIN record_link
    ON parent_record_id = record_id
    AND link_type = if(target.record_type_code = 'b', 'bib_item', 'volume_item')
JOIN item_due_times ON item_record_id = child_record_id
LEFT JOIN record_metadata ON id = item_record_id
WHERE report = 'ninety_day' AND problem IS NOT NULL
