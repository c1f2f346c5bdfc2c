-- uses: triaged_targets, unflagged_holds
SELECT
    patron_record_id,
    if(pickup_location_code = 'os', 'outreach', 'general') AS team,
    count(*) AS aged_holds,
    count(DISTINCT hold.record_id) AS targets,
    min(wanted_from) AS waiting_since,
    first(id ORDER BY wanted_from, id) AS longest_hold_id,
    first(bib_property.best_title ORDER BY wanted_from, id) AS longest_title
FROM unflagged_holds hold
JOIN triaged_targets USING (record_id)
JOIN bib_record bib ON bib.record_id = bib_record_id
WHERE aged AND report = 'ninety_day'
    AND patron_record_id IS NOT NULL AND pickup_location_code IS NOT NULL
GROUP BY ALL
