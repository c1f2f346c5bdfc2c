-- A whole triage for every single day, with the ages taken from the database's own function.
-- uses: eligible_holds, triaged_targets
WITH days AS (
    SELECT unnest(generate_series(TIMESTAMP '2024-03-01', '2025-03-01', INTERVAL 1 DAY)) AS midnight
),
demand AS (
    SELECT
        midnight,
        record_id,
        -- The patron types whose holds are active.
        count(*) FILTER (
            patron_ptype_code IN (0, 1, 2, 3, 5, 6, 10, 11, 12, 15, 22, 30, 31, 32, 40, 41, 196)
        ) AS active,
        count(*) FILTER (
            epoch(age(midnight, placed_gmt + to_days(coalesce(delay_days, 0)))) >= 89.5 * 86400
        ) AS aged
    FROM eligible_holds
    JOIN days ON placed_gmt < midnight
    GROUP BY ALL
),
usable AS (
    SELECT
        midnight,
        parent_record_id AS record_id,
        if(link_type = 'bib_item', 'b', 'j') AS record_type_code,
        count(*) AS copies
    FROM record_link
    JOIN item_record item ON item.record_id = child_record_id
    JOIN record_metadata meta ON meta.id = child_record_id
    LEFT JOIN checkout ON item_record_id = child_record_id
    JOIN days ON (
        age(midnight, if(item_status_code = 't', record_last_updated_gmt, due_gmt))
        >= INTERVAL 60 DAYS
    ) IS NOT TRUE
    WHERE link_type IN ('bib_item', 'volume_item')
        -- The statuses of usable copies, and in transit.
        AND item_status_code IN ('-', '!', 'b', 'p', '(', '@', ')', '_', '=', '+', 't')
    GROUP BY 1, 2, 3
),
listed AS (
    SELECT
        midnight::DATE AS report_date, record_id, bcode2, active, copies, aged,
        CASE
            WHEN copies + count_copies_on_order > 0
                AND active / (copies + count_copies_on_order) > ratio_limit THEN 'system_wide'
            WHEN copies > 0 AND active > 0 AND aged > 0 THEN 'ninety_day'
            WHEN copies IS NULL AND count_copies_on_order = 0 THEN 'no_copies'
        END AS report
    FROM demand
    JOIN triaged_targets USING (record_id)
    LEFT JOIN usable USING (midnight, record_id, record_type_code)
),
compared AS (
    FROM listed
    FULL JOIN (
        SELECT report_date + 1 AS report_date, record_id, bcode2, report, true AS was FROM listed
    ) USING (report_date, record_id, bcode2, report)
),
grid AS (
    SELECT midnight::DATE AS report_date, bcode2, report
    FROM days, (SELECT DISTINCT bcode2 FROM triaged_targets),
        (VALUES ('system_wide'), ('ninety_day'), ('no_copies')) reports(report)
    WHERE midnight > '2024-03-01'
)
SELECT
    report_date, bcode2, report,
    count(active) AS targets,
    count(active) FILTER (was IS NULL) AS targets_entered,
    count(was) FILTER (active IS NULL) AS targets_left,
    coalesce(sum(active), 0)::BIGINT AS active_holds,
    coalesce(sum(copies), 0)::BIGINT AS active_copies,
    coalesce(sum(aged), 0)::BIGINT AS aged_holds
FROM grid
LEFT JOIN compared USING (report_date, bcode2, report)
GROUP BY ALL
