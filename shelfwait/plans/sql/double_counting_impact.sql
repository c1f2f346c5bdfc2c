-- uses: eligible_holds, triaged_targets, active_copy_counts
WITH requesters AS (
    SELECT
        record_id,
        -- The patron types whose holds are active.
        count(DISTINCT patron_record_id) FILTER (
            patron_ptype_code IN (0, 1, 2, 3, 5, 6, 10, 11, 12, 15, 22, 30, 31, 32, 40, 41, 196)
        ) AS distinct_patrons
    FROM eligible_holds
    GROUP BY record_id
),
counted_once AS (
    SELECT *, coalesce(distinct_copies, 0) AS copies, copies + count_copies_on_order AS total
    FROM triaged_targets
    JOIN requesters USING (record_id)
    LEFT JOIN active_copy_counts
        ON parent_record_id = record_id
        AND link_type = if(record_type_code = 'b', 'bib_item', 'volume_item')
)
SELECT
    record_id, count_active_holds, distinct_patrons, count_active_copies,
    copies AS distinct_copies,
    report,
    CASE
        WHEN copies > 0 AND total > 0 AND distinct_patrons / total > ratio_limit THEN 'system_wide'
        WHEN least(copies, distinct_patrons, aged_holds) > 0 THEN 'ninety_day'
        WHEN copies = 0 AND total = 0 THEN 'no_copies'
    END AS report_counted_once
FROM counted_once
WHERE report IS DISTINCT FROM report_counted_once
