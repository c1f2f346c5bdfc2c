-- uses: triaged_targets
SELECT
    bib_record_id,
    count(*) FILTER (record_type_code = 'j') AS held_volumes,
    sum(count_active_holds)::BIGINT AS active_holds,
    any_value(count_copies_on_order) AS copies_on_order,
    count(report) AS reported_targets,
    nullif(concat_ws(
        ',',
        max(report) FILTER (report = 'system_wide'),
        max(report) FILTER (report = 'ninety_day'),
        max(report) FILTER (report = 'no_copies')
    ), '') AS reports,
    count(DISTINCT report) > 1 AS on_several_reports
FROM triaged_targets
GROUP BY bib_record_id
