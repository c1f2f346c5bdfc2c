-- uses: eligible_holds, triaged_targets
WITH days(report_date, stale_until, aged_until) AS (
    VALUES
        (DATE '2025-01-01', TIMESTAMP '2024-11-01', TIMESTAMP '2024-10-02 12:00:00'),
        (DATE '2025-02-01', TIMESTAMP '2024-12-02', TIMESTAMP '2024-11-01 12:00:00'),
        (DATE '2025-03-01', TIMESTAMP '2025-01-02', TIMESTAMP '2024-12-02 12:00:00')
),
demand AS (
    SELECT
        report_date,
        record_id,
        -- The patron types whose holds are active.
        count(*) FILTER (
            patron_ptype_code IN (0, 1, 2, 3, 5, 6, 10, 11, 12, 15, 22, 30, 31, 32, 40, 41, 196)
        ) AS active,
        count(*) FILTER (placed_gmt + to_days(coalesce(delay_days, 0)) <= aged_until) AS aged
    FROM eligible_holds
    JOIN days ON placed_gmt < report_date
    GROUP BY ALL
),
usable AS (
    SELECT
        report_date,
        parent_record_id AS record_id,
        if(link_type = 'bib_item', 'b', 'j') AS record_type_code,
        count(*) AS copies
    FROM record_link
    JOIN item_record item ON item.record_id = child_record_id
    JOIN record_metadata meta ON meta.id = child_record_id
    LEFT JOIN checkout ON item_record_id = child_record_id
    JOIN days ON coalesce(
        if(item_status_code = 't', record_last_updated_gmt, due_gmt), 'infinity'
    ) > stale_until
    WHERE link_type IN ('bib_item', 'volume_item')
        -- The statuses of usable copies, and in transit.
        AND item_status_code IN ('-', '!', 'b', 'p', '(', '@', ')', '_', '=', '+', 't')
    GROUP BY 1, 2, 3
),
listed AS (
    SELECT
        report_date,
        record_id,
        CASE
            WHEN copies + count_copies_on_order > 0
                AND active / (copies + count_copies_on_order) > ratio_limit THEN 'system_wide'
            WHEN copies > 0 AND active > 0 AND aged > 0 THEN 'ninety_day'
            WHEN copies IS NULL AND count_copies_on_order = 0 THEN 'no_copies'
        END AS report,
        active AS count_active_holds,
        coalesce(copies, 0) AS count_active_copies,
        count_copies_on_order,
        aged AS aged_holds
    FROM demand
    JOIN triaged_targets USING (record_id)
    LEFT JOIN usable USING (report_date, record_id, record_type_code)
)
SELECT * FROM listed WHERE report IS NOT NULL
