-- uses: target_counts, unflagged_holds, title_count_ledger
WITH placed AS (
    SELECT record_id, pickup_location_code AS code, 'hold' AS kind FROM unflagged_holds
    UNION ALL
    SELECT record_id, location_code, kind
    FROM title_count_ledger
    LEFT JOIN item_location ON item_record_id = entry_id
    WHERE kind = 'copy' AND counted > 0
),
seen AS (
    SELECT
        branch_code_num, bcode2, kind,
        count(*) FILTER (kind = 'copy') OVER (PARTITION BY record_id, branch_code_num) AS copies_here,
        count(*) FILTER (kind = 'copy') OVER (PARTITION BY record_id)
            / count(*) FILTER (kind = 'hold') OVER (PARTITION BY record_id) AS copies_per_hold
    FROM placed
    JOIN target_counts USING (record_id)
    LEFT JOIN branch_location USING (code)
)
SELECT
    branch_code_num,
    bcode2,
    count(*) FILTER (kind = 'hold') AS hold_count,
    count(*) FILTER (kind = 'copy') AS copies,
    count(*) FILTER (kind = 'hold' AND copies_here = 0) AS unstocked_holds,
    coalesce(fsum(copies_per_hold) FILTER (kind = 'hold'), 0) AS fair_copies
FROM seen
GROUP BY ALL
