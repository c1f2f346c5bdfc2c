-- uses: hold_queue_positions
WITH survivors AS (
    SELECT record_id, first_value(record_id) OVER alike AS survivor_id
    FROM bib_record
    WHERE bcode2 <> '' AND bib_property.best_title_norm <> '' AND bib_property.best_author_norm <> ''
    WINDOW alike AS (
        PARTITION BY bcode2, bib_property.best_title_norm, bib_property.best_author_norm
        ORDER BY cataloging_date_gmt, record_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    )
    QUALIFY count(*) OVER alike > 1
),
decided AS (
    SELECT
        *,
        queue_position IS NOT NULL AND patron_record_id IS NOT NULL AND row_number() OVER (
            PARTITION BY survivor_id, patron_record_id, queue_position IS NULL ORDER BY placed_gmt, id
        ) > 1 AS cancelled
    FROM holds
    JOIN survivors USING (record_id)
    LEFT JOIN hold_queue_positions USING (id, record_id)
)
SELECT
    id,
    record_id,
    survivor_id,
    CASE WHEN cancelled THEN 'cancelled' WHEN record_id = survivor_id THEN 'kept' ELSE 'moved' END
        AS action,
    queue_position AS old_position,
    if(queue_position IS NULL OR cancelled, NULL, row_number() OVER (
        PARTITION BY survivor_id, queue_position IS NULL OR cancelled ORDER BY placed_gmt, id
    )) AS new_position
FROM decided
