-- The report dates are month starts, so consecutive dates are consecutive months.
-- uses: report_history_backfill
WITH islands AS (
    SELECT
        *,
        month(report_date) - row_number() OVER (PARTITION BY record_id, report ORDER BY report_date)
            AS island
    FROM report_history_backfill
),
spells AS (
    SELECT
        record_id,
        min(report_date) AS valid_from,
        report,
        (nullif(max(report_date), DATE '2025-03-01') + INTERVAL 1 MONTH)::DATE AS valid_to,
        count(*)::INTEGER AS runs,
        max(count_active_holds) AS peak_active_holds
    FROM islands
    GROUP BY record_id, report, island
)
SELECT spells.*, later.report AS next_report
FROM spells
LEFT JOIN report_history_backfill later
    ON later.record_id = spells.record_id AND later.report_date = valid_to
