-- uses: triaged_targets
SELECT record_id, count_active_holds, aged_holds, report
FROM triaged_targets
