-- Every row of the three report stages in one list. Counts of aged holds belong to the 90-day
-- report and the department to the no-copies report, which prints no author.
SELECT
    'system_wide' AS report, record_id, bib_record_id, bib_num, vol, bcode2, title, author,
    call_number, count_active_holds, count_active_copies, count_copies_on_order,
    NULL AS over_90_os, NULL AS over_90_not_os, NULL AS sort_to_sheet
FROM system_wide
UNION ALL
SELECT
    'ninety_day', record_id, bib_record_id, bib_num, vol, bcode2, title, author,
    call_number, count_active_holds, count_active_copies, count_copies_on_order,
    over_90_os, over_90_not_os, NULL
FROM ninety_day
UNION ALL
SELECT
    'no_copies', record_id, bib_record_id, bib_num, vol, bcode2, title, NULL,
    call_number, count_active_holds, count_active_copies, count_copies_on_order,
    NULL, NULL, sort_to_sheet
FROM no_copies
