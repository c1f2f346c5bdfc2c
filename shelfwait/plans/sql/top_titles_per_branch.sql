-- uses: eligible_holds
SELECT
    branch_code_num,
    row_number() OVER (PARTITION BY branch_code_num ORDER BY count(*) DESC, bib_record_id)::INTEGER
        AS place,
    bib_record_id,
    any_value(bib_property.best_title) AS best_title,
    count(*) AS hold_count,
    count(*) / sum(count(*)) OVER (PARTITION BY branch_code_num) AS branch_share
FROM eligible_holds
JOIN branch_location ON code = pickup_location_code
LEFT JOIN bib_record bib ON bib.record_id = bib_record_id
WHERE bib_record_id IS NOT NULL AND branch_code_num IS NOT NULL
GROUP BY branch_code_num, bib_record_id
QUALIFY place <= 20
