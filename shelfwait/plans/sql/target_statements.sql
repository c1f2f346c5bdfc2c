-- Triaged targets, a volume once for every statement it has.
-- uses: triaged_targets
SELECT target.*, field_content AS vol
FROM triaged_targets target
LEFT JOIN (SELECT *, 'j' AS level FROM varfield WHERE varfield_type_code = 'v') field
    ON field.record_id = target.record_id AND level = record_type_code
