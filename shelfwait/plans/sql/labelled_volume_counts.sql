-- uses: target_statements
SELECT
    record_id,
    bib.record_type_code || bib.record_num || 'a' AS bib_num,
    'j' || volume.record_num || 'a' AS vol_num,
    vol AS volume_number,
    bcode2, count_active_holds, count_active_copies, count_copies_on_order
FROM target_statements target
JOIN record_metadata bib ON bib.id = bib_record_id
JOIN record_metadata volume ON volume.id = record_id
WHERE target.record_type_code = 'j'
