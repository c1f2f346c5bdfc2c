-- uses: system_wide_report, ninety_day_report, no_copies_department_sheets
WITH sheets(output_name, sheet) AS (
    SELECT 'system_wide_holds', '2025-03-01'
    UNION ALL SELECT '90_day_holds', '90_day_holds'
    UNION ALL SELECT 'holds_no_copies',
        unnest(['all', 'other', 'OUT', 'POP', 'IRF', 'TEE', 'CLC', 'GEN', 'MAG'])
),
written(sheet, holds) AS (
    SELECT '2025-03-01', count_active_holds FROM system_wide_report
    UNION ALL SELECT '90_day_holds', count_active_holds FROM ninety_day_report
    UNION ALL SELECT sheet, count_active_holds FROM no_copies_department_sheets
)
SELECT
    output_name,
    sheet,
    DATE '2025-03-01' AS report_date,
    count(holds) AS row_count,
    coalesce(sum(holds), 0)::BIGINT AS active_holds,
    output_name = 'holds_no_copies' AS to_deliver
FROM sheets
LEFT JOIN written USING (sheet)
GROUP BY output_name, sheet
