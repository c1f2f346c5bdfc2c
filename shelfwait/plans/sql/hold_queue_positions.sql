-- uses: unflagged_holds
SELECT
    id,
    record_id,
    row_number() OVER queue AS queue_position,
    count(*) OVER (PARTITION BY record_id) AS queue_length,
    row_number() OVER (PARTITION BY record_id, pickup_location_code ORDER BY placed_gmt, id)
        AS pickup_position,
    lag(id) OVER queue AS previous_hold_id
FROM unflagged_holds
WHERE record_id IS NOT NULL
WINDOW queue AS (PARTITION BY record_id ORDER BY placed_gmt, id)
