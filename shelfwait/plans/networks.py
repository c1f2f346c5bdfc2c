"""Graph and similarity jobs relating titles by ISBN, shared copies, text and common patrons."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwait.distributed.components import connected_components, build_star_edges
from shelfwait.distributed.cooccurrence import frequent_pairs
from shelfwait.distributed.page_rank import bipartite_page_rank
from shelfwait.distributed.similarity import find_similar_pairs
from shelfwait.distributed.skew import add_group_aggregates
from shelfwait.functions.evaluation import with_pushdown_barrier
from shelfwait.functions.text import word_set
from shelfwait.operators import titles
from shelfwait.operators.demand import count_holds_per_record, get_title_requests
from shelfwait.operators.joins import join_child
from shelfwait.operators.supply import get_weighted_links
from shelfwait.policy import BIB_ITEM, BIB_VOLUME, VOLUME_ITEM
from shelfwait.sources.catalog import Source, open_catalog
from shelfwait.storage.scratch import materialize


def duplicate_title_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster titles that share a valid ISBN, directly or transitively, and sum their holds.

    Equivalent ISBN-10 and ISBN-13 values match. The cluster ID is its smallest ``bib_record_id``.
    """
    catalog = open_catalog(spark, source)
    isbns = materialize(titles.get_valid_title_isbns(catalog), "isbns")
    clusters = connected_components(
        build_star_edges(isbns, ["isbn13"], "bib_record_id")
    )
    hold_counts = count_holds_per_record(catalog["holds"]).withColumnRenamed(
        "record_id", "node"
    )
    members = add_group_aggregates(
        materialize(clusters.join(hold_counts, "node", "left"), "clusters"),
        "component",
        F.min("node").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        F.zeroifnull(F.sum("hold_count")).alias("cluster_holds"),
        spread_by="node",
    )
    return members.select(
        F.col("node").alias("bib_record_id"),
        "cluster_id",
        "cluster_size",
        "cluster_holds",
    )


def shared_copy_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Find groups of titles that share copies or volumes, whose supply the reports double-count.

    Each child is first contracted into its parent with the smallest ID. The resulting graph has
    only title and volume nodes, with edges only where a child has multiple parents or is itself
    a parent.
    """
    catalog = open_catalog(spark, source)
    links = get_weighted_links(catalog, BIB_ITEM, BIB_VOLUME, VOLUME_ITEM)
    children = links.groupBy("child_record_id").agg(
        F.min("parent_record_id").alias("node"),
        (F.min("parent_record_id") < F.max("parent_record_id")).alias("shared"),
        F.bool_or(F.col("link_type") != BIB_VOLUME).alias("is_copy"),
    )
    children = materialize(children, "children")
    parents = links.groupBy(F.col("parent_record_id").alias("node")).agg(
        F.bool_or(F.col("link_type") != VOLUME_ITEM).alias("is_bib")
    )
    shared_links = join_child(links, children.filter("shared"), catalog)
    nested = children.join(
        parents.withColumnRenamed("node", "child_record_id"), "child_record_id"
    )
    edges = shared_links.select("node", "parent_record_id").toDF("a", "b")
    edges = edges.union(nested.select("node", "child_record_id"))

    copy_counts = children.groupBy("node").agg(F.count_if("is_copy").alias("copies"))
    components = connected_components(edges)
    members = add_group_aggregates(
        materialize(
            components.join(parents, "node").join(copy_counts, "node", "left"), "groups"
        ),
        "component",
        F.min(F.when(F.col("is_bib"), F.col("node"))).alias("group_id"),
        F.count_if("is_bib").alias("group_bibs"),
        F.sum("copies").alias("group_copies"),
        spread_by="node",
    )
    return members.filter("is_bib AND group_bibs > 1").select(
        F.col("node").alias("bib_record_id"), "group_id", "group_bibs", "group_copies"
    )


def near_duplicate_titles(
    spark: SparkSession,
    source: Source,
    *,
    min_similarity: Fraction = Fraction(4, 5),
    min_words: int = 4,
) -> DataFrame:
    """Find all pairs of titles with near-identical title and author words, as pooling candidates.

    ``similarity`` is the Jaccard similarity of the two word sets. There are no false negatives.
    """
    words = word_set(F.col("best_title_norm"), F.col("best_author_norm"))
    tokenized_titles = (
        titles.bibs(open_catalog(spark, source))
        .select(
            F.col("bib_record_id").alias("id"),
            with_pushdown_barrier(words).alias("words"),
        )
        .filter(F.size("words") >= min_words)
    )
    return find_similar_pairs(tokenized_titles, min_similarity).toDF(
        "bib_a", "bib_b", "similarity"
    )


def co_requested_titles(
    spark: SparkSession, source: Source, *, min_patrons: int = 3
) -> DataFrame:
    """Find pairs of titles requested by the same patrons, to suggest alternatives for long waits.

    ``lift`` is the number of patrons requesting both, divided by the number expected by chance.
    """
    requests = _materialize_requests(spark, source)
    num_patrons = requests.agg(F.count_distinct("patron_record_id")).scalar()
    pairs = frequent_pairs(requests.toDF("basket", "item"), min_patrons).toDF(
        "bib_a", "bib_b", "both_patrons", "patrons_a", "patrons_b"
    )
    support_product = F.col("patrons_a").cast("double") * F.col("patrons_b")
    return pairs.withColumn(
        "lift", F.col("both_patrons").cast("double") * num_patrons / support_product
    )


def title_demand_rank(
    spark: SparkSession, source: Source, *, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Score titles by PageRank on the bipartite graph of patrons and requested titles.

    A patron's weight is divided among their titles, so bulk requesters count for less than they do
    in raw totals.
    """
    requests = _materialize_requests(spark, source)
    scores = bipartite_page_rank(
        requests, "bib_record_id", "patron_record_id", iterations, damping
    )
    return scores.withColumnRenamed("degree", "patrons")


def _materialize_requests(spark: SparkSession, source: Source) -> DataFrame:
    requests = get_title_requests(open_catalog(spark, source))
    return materialize(requests.select("patron_record_id", "bib_record_id"), "requests")
