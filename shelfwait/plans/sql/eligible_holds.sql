-- uses: unflagged_holds, record_titles
SELECT
    hold.id, hold.record_id, patron_record_id, placed_gmt, delay_days, pickup_location_code,
    record_type_code, record_num, bib_record_id,
    ptype_code AS patron_ptype_code,
    home_library_code AS patron_home_library_code,
    expiration_date_gmt AS patron_expiration_date_gmt,
    block_until_date_gmt AS patron_block_until_date_gmt,
    owed_amt AS patron_owed_amt,
    activity_gmt AS patron_activity_gmt
FROM unflagged_holds hold
JOIN record_titles USING (record_id)
LEFT JOIN patron_record patron ON patron.record_id = patron_record_id
ANTI JOIN bib_record bib ON bib.record_id = bib_record_id AND cataloging_date_gmt IS NULL
