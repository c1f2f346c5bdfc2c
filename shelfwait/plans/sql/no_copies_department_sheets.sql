-- uses: no_copies_report
SELECT
    unnest(['all', if(sort_to_sheet = 'other', 'other', upper(sort_to_sheet))]) AS sheet,
    nullif(bib_record_num, '') AS bib_record_num,
    publish_year,
    cataloging_date,
    nullif(mat_type, '') AS mat_type,
    nullif(best_title, '') AS best_title,
    nullif(call_number, '') AS call_number,
    nullif(volume_statement, '') AS volume_statement,
    count_active_holds,
    oldest_hold_date,
    newest_hold_date,
    nullif(bib_locations, '') AS bib_locations,
    isbn
FROM no_copies_report
