-- What the default script finds.
-- uses: unflagged_holds, hold_calendar_ages, hold_triage, first_fields
SELECT
    record_id,
    record_type_code || record_num || 'a' AS record_key,
    regexp_replace(trim(field_content, ' '), '\|[A-Za-z]', '', 'g') AS call_number,
    count(*) OVER (PARTITION BY record_id) AS hold_count,
    hold.id AS hold_id,
    age_months,
    age_days
FROM unflagged_holds hold
JOIN hold_calendar_ages USING (id)
LEFT JOIN (FROM first_fields WHERE varfield_type_code = 'c') USING (record_id)
ANTI JOIN (FROM hold_triage WHERE report IS NOT NULL) USING (record_id)
JOIN record_metadata meta ON meta.id = record_id
WHERE placed_gmt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY effective_at, hold.id) = 1
