WITH words AS (
    SELECT DISTINCT record_id, word
    FROM (
        SELECT
            record_id,
            unnest(string_split(
                concat_ws(' ', bib_property.best_title_norm, bib_property.best_author_norm), ' '
            )) AS word
        FROM bib_record
    )
    WHERE word <> ''
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY record_id) AS size FROM words QUALIFY size >= 4
)
SELECT
    a.record_id AS bib_a,
    b.record_id AS bib_b,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a
JOIN sized b ON a.word = b.word AND a.record_id < b.record_id
GROUP BY a.record_id, b.record_id, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
