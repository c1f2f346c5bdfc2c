-- uses: triaged_targets
SELECT record_id, bib_record_id, record_type_code, ratio_limit, aged_holds, report
FROM triaged_targets
