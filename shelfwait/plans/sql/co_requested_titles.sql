-- uses: title_requests
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY record_id) AS patrons FROM title_requests
)
SELECT
    a.record_id AS bib_a,
    b.record_id AS bib_b,
    count(*) AS both_patrons,
    a.patrons AS patrons_a,
    b.patrons AS patrons_b,
    count(*) * (SELECT count(DISTINCT patron_record_id) FROM title_requests)
        / (a.patrons * b.patrons) AS lift
FROM counted a
JOIN counted b ON a.patron_record_id = b.patron_record_id AND a.record_id < b.record_id
GROUP BY a.record_id, b.record_id, a.patrons, b.patrons
HAVING both_patrons >= 3
