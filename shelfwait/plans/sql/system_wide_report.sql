-- uses: target_statements, title_details, bib_shelf_details
WITH merged AS (
    SELECT DISTINCT
        bib_num, vol, publish_year AS pub_year, cat_date, material_name AS media_type,
        best_title AS title, best_title_norm AS title_norm, bib_call_number AS call_number,
        count_active_holds, count_active_copies, count_copies_on_order,
        count_active_holds / supply AS ratio_holds_to_copies
    FROM target_statements
    JOIN title_details USING (bib_record_id)
    JOIN bib_shelf_details USING (bib_record_id)
    JOIN material_property ON code = bcode2
    WHERE report = 'system_wide' AND material_name IS NOT NULL
)
SELECT
    *,
    printf('%.2f', ratio_holds_to_copies)::DOUBLE AS ratio,
    rank() OVER (ORDER BY media_type, call_number, title_norm, vol) AS sort_rank
FROM merged
