-- The targets that are short of copies, and by how many.
-- uses: triaged_targets
SELECT
    record_id, count_active_holds, supply,
    ceil(count_active_holds / ratio_limit)::BIGINT - supply AS copies_to_buy
FROM triaged_targets
WHERE report IN ('system_wide', 'no_copies') AND count_active_holds > 0
