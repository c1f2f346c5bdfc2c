-- uses: unflagged_holds
SELECT
    ['branch_ptype', 'branch', 'ptype', 'total'][grouping(branch_code_num, ptype_code) + 1]
        AS grain,
    branch_code_num,
    ptype_code,
    count(*) AS hold_count,
    count(DISTINCT patron_record_id) AS patrons,
    count(DISTINCT hold.record_id) AS held_records
FROM unflagged_holds hold
LEFT JOIN branch_location ON code = pickup_location_code
LEFT JOIN patron_record patron ON patron.record_id = patron_record_id
GROUP BY CUBE (branch_code_num, ptype_code)
