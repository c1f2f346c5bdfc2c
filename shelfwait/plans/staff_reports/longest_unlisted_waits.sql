-- The longest wait on every record that none of the three reports lists; any type of record counts.

CREATE TEMP TABLE waiting_holds AS
SELECT
    id,
    record_id,
    try_add(placed_gmt, try_multiply(INTERVAL 1 DAY, coalesce(delay_days, 0))) AS effective_at
FROM holds
WHERE placed_gmt IS NOT NULL AND NOT is_ir AND NOT is_ill AND NOT is_frozen
    AND record_id IN (SELECT id FROM record_metadata);

-- Stored first: Spark splits a bestseller's holds over tasks when it joins two plain tables.
CREATE TEMP TABLE listed AS
SELECT record_id FROM hold_triage WHERE report IS NOT NULL;

DELETE FROM waiting_holds AS hold
WHERE EXISTS (SELECT 1 FROM listed WHERE listed.record_id = hold.record_id);

DROP TABLE listed;

WITH queues AS (
    SELECT record_id, count(*) AS hold_count, min(struct(effective_at, id)) AS longest
    FROM waiting_holds
    GROUP BY record_id
),
call_numbers AS (
    SELECT
        record_id,
        min(struct(occ_num IS NULL, occ_num, field_content IS NULL, field_content)) AS first_field
    FROM varfield
    WHERE varfield_type_code = 'c'
    GROUP BY record_id
)
SELECT
    record_id,
    record_key(record_type_code, record_num) AS record_key,
    strip_subfields(first_field.field_content) AS call_number,
    hold_count,
    longest.id AS hold_id,
    age_months(longest.effective_at, :report_date) AS age_months,
    age_days(longest.effective_at, :report_date) AS age_days
FROM queues
LEFT JOIN call_numbers USING (record_id)
JOIN record_metadata ON record_metadata.id = record_id;
