SELECT
    bcode2, material_name, user_label,
    count(DISTINCT record_id) AS titles,
    count(id) AS title_holds
FROM bib_record
LEFT JOIN holds USING (record_id)
LEFT JOIN material_property ON code = bcode2
GROUP BY ALL
