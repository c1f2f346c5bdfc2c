"""PageRank on a bipartite graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwait.distributed.skew import find_hot_keys, salted_join
from shelfwait.storage.scratch import materialize

# Iterations between lineage truncations. Iterations in one query plan reuse its two edge shuffles,
# but more would make the plan too large.
ITERATIONS_PER_PLAN = 10


def bipartite_page_rank(
    edges: DataFrame, node_col: str, other_col: str, iterations: int, damping: float
) -> DataFrame:
    """Return the ``degree`` and PageRank ``score`` of each node in ``node_col``.

    Scores are initialized to 1. Each side's scores depend only on the other side's, so each
    iteration computes only the side that affects the result. ``edges`` must be materialized and
    deduplicated.
    """
    # Filter nulls up front so all scans are identical and reused. Otherwise each join would infer
    # its own null filters.
    edges = edges.filter(F.isnotnull(node_col) & F.isnotnull(other_col))
    hot = {column: find_hot_keys(edges, column) for column in (node_col, other_col)}
    src_col, dst_col = (
        (other_col, node_col) if iterations % 2 else (node_col, other_col)
    )
    scores = edges.groupBy(src_col).agg(
        F.count("*").alias("degree"), F.lit(1.0).alias("score")
    )
    for iteration in range(iterations):
        if iteration and iteration % ITERATIONS_PER_PLAN == 0:
            scores = materialize(scores, "scores")
        contributions = scores.select(
            src_col, (F.col("score") / F.col("degree")).alias("share")
        )
        scores = (
            salted_join(
                edges, contributions, src_col, spread_by=dst_col, hot=hot[src_col]
            )
            .groupBy(dst_col)
            .agg(
                F.count("*").alias("degree"),
                (1 - damping + damping * F.sum("share")).alias("score"),
            )
        )
        src_col, dst_col = dst_col, src_col
    return scores
