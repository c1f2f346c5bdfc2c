-- uses: purchase_needs, unflagged_holds
WITH pickups AS (
    SELECT
        record_id, pickup_location_code, copies_to_buy,
        count(*) AS pickup_holds,
        sum(count(*)) OVER (PARTITION BY record_id) AS queue
    FROM purchase_needs
    JOIN unflagged_holds USING (record_id)
    GROUP BY record_id, pickup_location_code, copies_to_buy
),
shares AS (
    SELECT
        *,
        copies_to_buy * pickup_holds // queue AS whole,
        row_number() OVER (
            PARTITION BY record_id
            ORDER BY copies_to_buy * pickup_holds % queue DESC, pickup_location_code NULLS LAST
        ) AS turn
    FROM pickups
)
SELECT
    record_id, pickup_location_code, copies_to_buy, pickup_holds,
    (whole + if(turn <= copies_to_buy - sum(whole) OVER (PARTITION BY record_id), 1, 0))::BIGINT
        AS copies_here
FROM shares
QUALIFY copies_here > 0
