-- uses: isbn_validation
WITH RECURSIVE numbers AS (
    SELECT DISTINCT record_id, isbn13
    FROM isbn_validation
    SEMI JOIN bib_record USING (record_id)
    WHERE isbn13 <> '9780000000002'
),
bonds AS (
    SELECT a.record_id AS here, b.record_id AS there FROM numbers a JOIN numbers b USING (isbn13)
),
reach(origin, there) AS (
    SELECT here, there FROM bonds
    UNION
    SELECT origin, bonds.there FROM reach JOIN bonds ON here = reach.there
)
SELECT
    origin AS bib_record_id,
    min(there) AS cluster_id,
    count(*) AS cluster_size,
    coalesce(sum(queue), 0)::BIGINT AS cluster_holds
FROM reach
LEFT JOIN (SELECT record_id, count(*) AS queue FROM holds GROUP BY ALL) ON record_id = there
GROUP BY origin
HAVING cluster_size > 1
