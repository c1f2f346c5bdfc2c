-- uses: title_requests
WITH RECURSIVE neighbours AS (
    SELECT *, count(*) OVER (PARTITION BY from_bib, here) AS degree
    FROM (
        SELECT
            unnest([true, false]) AS from_bib,
            unnest([record_id, patron_record_id]) AS here,
            unnest([patron_record_id, record_id]) AS there
        FROM title_requests
    )
),
scores(iteration, is_bib, node, patrons, score) AS (
    SELECT DISTINCT 0, from_bib, here, degree, 1::DOUBLE FROM neighbours
    UNION ALL
    SELECT iteration + 1, NOT is_bib, there, count(*), 0.15 + 0.85 * sum(score / degree)
    FROM scores
    JOIN neighbours ON from_bib = is_bib AND here = node
    WHERE iteration < 10
    GROUP BY iteration, is_bib, there
)
SELECT node AS bib_record_id, patrons, score FROM scores WHERE iteration = 10 AND is_bib
