WITH RECURSIVE links AS (
    FROM record_link WHERE link_type IN ('bib_item', 'bib_volume', 'volume_item')
),
bibs AS (SELECT DISTINCT parent_record_id AS id FROM links WHERE link_type <> 'volume_item'),
copies AS (SELECT DISTINCT child_record_id AS id FROM links WHERE link_type <> 'bib_volume'),
bonds AS (
    SELECT DISTINCT
        unnest([parent_record_id, child_record_id]) AS here,
        unnest([child_record_id, parent_record_id]) AS there
    FROM links
),
reach(origin, there) AS (
    SELECT id, id FROM bibs
    UNION
    SELECT origin, bonds.there FROM reach JOIN bonds ON here = reach.there
)
SELECT
    origin AS bib_record_id,
    min(bibs.id) AS group_id,
    count(bibs.id) AS group_bibs,
    count(copies.id) AS group_copies
FROM reach
LEFT JOIN bibs ON bibs.id = there
LEFT JOIN copies ON copies.id = there
GROUP BY origin
HAVING group_bibs > 1
