-- uses: unflagged_holds, record_titles, triaged_targets
SELECT
    held.record_id,
    bib_meta.record_type_code || bib_meta.record_num || 'a' AS bib_num,
    CASE
        WHEN meta.id IS NULL THEN 'unknown_record'
        WHEN title.record_id IS NULL THEN 'wrong_level'
        WHEN waiting.record_id IS NULL THEN 'holds_excluded'
        WHEN bib.record_id IS NULL THEN 'no_bib'
        WHEN cataloging_date_gmt IS NULL THEN 'uncatalogued'
        WHEN target.record_id IS NULL THEN 'excluded_material'
        WHEN report IS NULL AND count_active_copies = 0 THEN 'waiting_on_order'
        WHEN report IS NULL AND count_active_holds = 0 THEN 'no_active_holds'
        WHEN report IS NULL THEN 'within_limits'
        WHEN bib_meta.id IS NULL OR bib_property IS NULL THEN 'no_title_details'
        WHEN report = 'system_wide' AND material_name IS NULL THEN 'unnamed_material'
        ELSE 'reported'
    END AS reason,
    report
FROM (SELECT DISTINCT record_id FROM holds WHERE record_id IS NOT NULL) held
LEFT JOIN (SELECT DISTINCT record_id FROM unflagged_holds) waiting
    ON waiting.record_id = held.record_id
LEFT JOIN record_metadata meta ON meta.id = held.record_id
LEFT JOIN record_titles title ON title.record_id = held.record_id
LEFT JOIN triaged_targets target ON target.record_id = held.record_id
LEFT JOIN bib_record bib ON bib.record_id = title.bib_record_id
LEFT JOIN record_metadata bib_meta ON bib_meta.id = title.bib_record_id
LEFT JOIN material_property ON code = bib.bcode2
