-- uses: target_statements, title_details, bib_shelf_details, no_copies_report
SELECT
    report, record_id, bib_record_id, bib_num, vol, bcode2, best_title AS title,
    best_author AS author, bib_call_number AS call_number,
    count_active_holds, count_active_copies, count_copies_on_order,
    if(report = 'ninety_day', over_90_os, NULL) AS over_90_os,
    if(report = 'ninety_day', over_90_not_os, NULL) AS over_90_not_os,
    NULL::VARCHAR AS sort_to_sheet
FROM target_statements
JOIN title_details USING (bib_record_id)
JOIN bib_shelf_details USING (bib_record_id)
WHERE report IN ('system_wide', 'ninety_day')
UNION ALL
SELECT
    'no_copies', record_id, bib_record_id, bib_record_num, volume_statement, mat_type_code,
    best_title, NULL, call_number, count_active_holds, count_active_copies, count_copies_on_order,
    NULL, NULL, sort_to_sheet
FROM no_copies_report
