-- uses: target_statements, title_details, bib_shelf_details
SELECT
    bib_num, vol, publish_year AS pub_year, cat_date, bcode2 AS media_type,
    best_title AS title, bib_call_number AS call_number, over_90_not_os, over_90_os,
    count_active_holds, count_active_copies, count_copies_on_order,
    rank() OVER (ORDER BY bcode2, best_title_norm) AS sort_rank
FROM target_statements
JOIN title_details USING (bib_record_id)
JOIN bib_shelf_details USING (bib_record_id)
WHERE report = 'ninety_day'
