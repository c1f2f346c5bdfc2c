WITH runs AS (
    SELECT record_id, occurrence, nullif(regexp_extract(index_entry, '[0-9]+'), '') AS run
    FROM phrase_entry
    WHERE index_tag = 'i'
)
SELECT
    record_id,
    first(run ORDER BY occurrence NULLS LAST, run DESC NULLS FIRST) AS first_isbn,
    first(run ORDER BY occurrence NULLS LAST, length(run) DESC NULLS FIRST, run DESC)
        AS longest_isbn,
    first_isbn IS DISTINCT FROM longest_isbn AS differs
FROM runs
GROUP BY record_id
