"""DuckDB SQL reference implementations used to validate the operators. Not designed to scale."""

from __future__ import annotations

SIMILAR_DOCUMENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM worded
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM placed
    QUALIFY place = 0 OR place + 5 <= n_words
),
sizes AS (SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))
),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reach.doc_id, links.other FROM reach JOIN links ON links.doc_id = reach.reached
)
SELECT
    doc_id,
    coalesce(any_value(n_shingles), 0) AS n_shingles,
    min(reached) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = reach.doc_id) AS n_links
FROM reach LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
"""

SIMILAR_EMBEDDINGS_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(part), false) FOR part IN embedding])
        AND list_bool_or([part != 0 FOR part IN embedding])
),
links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id != b.vec_id
    WHERE CASE
        WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.98
    END
),
reach AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION
    SELECT reach.vec_id, links.other FROM reach JOIN links ON links.vec_id = reach.reached
)
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE links.vec_id = reach.vec_id) AS n_links,
    min(reached) AS component_id,
    vec_id = min(reached) AS kept
FROM reach
GROUP BY vec_id
"""

_NEAREST_CENTROIDS_SQL = """(
    SELECT vec_id, part, min((distance, entry))[2] AS entry, min(distance) AS error
    FROM (
        SELECT vec_id, part, entry, sum((level - value) * (level - value)) AS distance
        FROM levels JOIN {codebooks} USING (part, place)
        GROUP BY ALL
    )
    GROUP BY ALL
)"""

_UPDATED_CENTROIDS_SQL = f"""(
    SELECT part, entry, place, coalesce(mean, value) AS value
    FROM {{codebooks}}
    LEFT JOIN (
        SELECT part, entry, place, floor(sum(level) / count(*))::BIGINT AS mean
        FROM levels JOIN {_NEAREST_CENTROIDS_SQL} USING (vec_id, part)
        GROUP BY ALL
    ) USING (part, entry, place)
)"""

COMPRESSED_EMBEDDINGS_SQL = f"""
WITH placed AS (
    SELECT vec_id, len(embedding) // 16 AS width, unnest(range(len(embedding))) AS place,
        unnest(embedding)::DOUBLE AS component
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(part), false) FOR part IN embedding])
),
levels AS MATERIALIZED (
    SELECT vec_id, place // width AS part, place, floor(256 * component)::BIGINT AS level
    FROM placed
),
seeded AS (
    SELECT part, dense_rank() OVER (ORDER BY vec_id) - 1 AS entry, place, level AS value
    FROM levels
    QUALIFY entry < 64
),
moved_once AS {_UPDATED_CENTROIDS_SQL.format(codebooks="seeded")},
moved_twice AS {_UPDATED_CENTROIDS_SQL.format(codebooks="moved_once")},
coded AS (
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(error) AS error
    FROM {_NEAREST_CENTROIDS_SQL.format(codebooks="moved_twice")}
    GROUP BY ALL
)
SELECT
    vec_id,
    code,
    error::BIGINT AS error,
    (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(value, ',' ORDER BY part, entry, place)) FROM moved_twice)
        AS codebooks_sha256
FROM coded JOIN (SELECT vec_id, label FROM embeddings) USING (vec_id)
"""
