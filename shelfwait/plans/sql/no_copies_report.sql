-- uses: triaged_targets, title_details, bib_shelf_details, department_routing, first_fields
SELECT
    record_id, sort_to_sheet, bcode2 AS mat_type_code, material_name AS mat_type,
    first_item_itype, call_number, isbn, bib_num AS bib_record_num, bib_record_id,
    publish_year, cat_date AS cataloging_date, best_title, best_title_norm,
    if(record_type_code = 'j', field_content, NULL) AS volume_statement,
    oldest_hold_date, newest_hold_date, bib_locations, abbv_bib_locations,
    count_active_holds, count_active_copies, count_copies_on_order,
    rank() OVER (ORDER BY sort_to_sheet, count_active_holds DESC) AS sort_rank
FROM triaged_targets
JOIN title_details USING (bib_record_id)
JOIN bib_shelf_details USING (bib_record_id)
JOIN department_routing USING (bib_record_id)
LEFT JOIN material_property ON code = bcode2
LEFT JOIN (FROM first_fields WHERE varfield_type_code = 'v') USING (record_id)
WHERE report = 'no_copies'
