-- uses: triaged_targets, documented_active_holds, active_copy_counts
WITH both_ways AS (
    SELECT
        record_id,
        bcode2,
        report AS running_report,
        coalesce(unsuppressed_copies, 0) AS copies,
        copies + count_copies_on_order AS total,
        CASE
            WHEN copies > 0 AND total > 0
                AND documented_holds / total > if(bcode2 = '8', 3, ratio_limit) THEN 'system_wide'
            WHEN least(copies, documented_holds, aged_holds) > 0 THEN 'ninety_day'
            WHEN copies = 0 AND total = 0 THEN 'no_copies'
        END AS documented_report
    FROM triaged_targets
    JOIN documented_active_holds USING (record_id)
    LEFT JOIN active_copy_counts
        ON parent_record_id = record_id
        AND link_type = if(record_type_code = 'b', 'bib_item', 'volume_item')
)
SELECT record_id, bcode2, running_report, documented_report
FROM both_ways
WHERE running_report IS DISTINCT FROM documented_report
