-- uses: unflagged_holds, hold_triage, department_routing
SELECT id, record_id, bib_record_id, sort_to_sheet, placed_gmt
FROM unflagged_holds
JOIN hold_triage USING (record_id)
JOIN department_routing USING (bib_record_id)
WHERE report = 'no_copies'
