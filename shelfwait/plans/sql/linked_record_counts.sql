-- uses: eligible_holds
SELECT
    bib_record_id,
    record_type_code,
    count(*) FILTER (link_type = 'bib_item') AS count_items_linked,
    count(*) FILTER (link_type = 'bib_volume') AS count_volumes_linked
FROM (SELECT DISTINCT bib_record_id, record_type_code FROM eligible_holds)
LEFT JOIN record_link ON parent_record_id = bib_record_id
GROUP BY ALL
