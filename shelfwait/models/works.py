"""Entity resolution for title records that describe the same work.

Two titles match when the total weight of their matching fields reaches a threshold, with common
values down-weighted. Instead of scoring pairs, each field combination that reaches the threshold
becomes a match key, and all titles with that key are linked to one representative. This gives the
same result as an all-pairs comparison using only a few aggregations.

Matching is transitive but never merges different authors. Records without an author are merged
into an author's work only if all their matches resolve to that work.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwait.distributed.components import connected_components, build_star_edges
from shelfwait.distributed.similarity import assign_set_ids, find_similar_sets
from shelfwait.distributed.skew import find_hot_keys_of, salted_join
from shelfwait.functions.evaluation import with_pushdown_barrier
from shelfwait.functions.numbers import holds_ratio
from shelfwait.functions.text import word_set
from shelfwait.operators import titles
from shelfwait.operators.demand import (
    count_holds_per_record,
    get_volume_parents,
    filter_waiting_holds,
)
from shelfwait.operators.joins import join_parent
from shelfwait.operators.supply import get_weighted_links
from shelfwait.policy import BIB_ITEM
from shelfwait.session import run_steps_concurrently
from shelfwait.sources.catalog import Catalog, Source, open_catalog
from shelfwait.storage.scratch import materialize

# Match weight of each field. No single field is sufficient: titles recur, and identifiers are
# mistyped or reused across a series. The same title by the same author always matches.
FIELD_WEIGHTS = {"title": 5, "isbn": 6, "author": 3, "call_number": 2}
MATCH_THRESHOLD = 7

# Titles by the same author also match when they share at least this fraction of their words and
# have identical numerals.
TITLE_SIMILARITY_THRESHOLD = Fraction(4, 5)


def catalog_work_matching(spark: SparkSession, source: Source) -> DataFrame:
    """Group title records into works and aggregate their waiting holds and linked copies.

    Returns one row per title. ``work_id`` is the smallest ``bib_record_id`` in the work. Volume
    holds roll up to the parent title, and copies are deduplicated within each work. A record with a
    blank title forms its own work.
    """
    catalog = open_catalog(spark, source)
    match_keys, similarity_edges = run_steps_concurrently(
        spark,
        lambda: materialize(_build_match_keys(catalog), "match-keys"),
        lambda: _find_similar_title_edges(catalog),
    )
    matches = _find_match_components(match_keys, similarity_edges)
    members = materialize(
        titles.get_best_titles(catalog)
        .join(matches, "bib_record_id", "left")
        .withColumn("component", F.coalesce("component", "bib_record_id"))
        .join(_count_holds_per_title(catalog), "bib_record_id", "left")
        .fillna(0, "title_holds"),
        "works",
    )

    parents = members.select(
        F.col("bib_record_id").alias("parent_record_id"), "component"
    )
    copy_counts = (
        join_parent(get_weighted_links(catalog, BIB_ITEM), parents, catalog)
        .groupBy("component")
        .agg(F.count_distinct("child_record_id").alias("work_copies"))
    )
    works = (
        members.groupBy("component")
        .agg(
            F.min("bib_record_id").alias("work_id"),
            F.count("*").alias("work_titles"),
            F.sum("title_holds").alias("work_holds"),
        )
        .join(copy_counts, "component", "left")
        .fillna(0, "work_copies")
    )
    return salted_join(members, works, "component", spread_by="bib_record_id").select(
        "bib_record_id",
        "best_title",
        "title_holds",
        "work_id",
        "work_titles",
        "work_holds",
        "work_copies",
        holds_ratio(F.col("work_holds"), F.col("work_copies")).alias("work_ratio"),
    )


def _find_match_components(
    match_keys: DataFrame, similarity_edges: DataFrame
) -> DataFrame:
    """Return the ``component`` of each ``bib_record_id`` that may match another record."""
    author_keys = match_keys.withColumn("author", F.coalesce("author", F.lit("")))
    edges = build_star_edges(author_keys, ["key", "author"], "bib_record_id").union(
        similarity_edges
    )
    components = connected_components(edges).withColumnRenamed("node", "bib_record_id")
    component_id = F.coalesce("component", "bib_record_id")
    component_keys = materialize(
        match_keys.filter("NOT names_author")
        .join(components, "bib_record_id", "left")
        .withColumn("component", component_id),
        "grouped-keys",
    )
    without_author = component_keys.filter(F.isnull("author"))
    authored_by_key = component_keys.filter(F.isnotnull("author")).groupBy("key")
    component_bounds = authored_by_key.agg(
        F.min("component").alias("first"), F.max("component").alias("last")
    )
    merge_targets = (
        salted_join(without_author, component_bounds, "key", spread_by="bib_record_id")
        .groupBy("component")
        .agg(F.min("first").alias("home"), F.max("last").alias("last"))
        .filter("home = last")
    )
    # A component ID is the ID of one of its records, so this also recovers singleton components.
    representatives = merge_targets.select(
        F.col("component").alias("bib_record_id"), "component"
    )
    members = materialize(components.unionByName(representatives).distinct(), "groups")
    merged = salted_join(
        members, merge_targets, "component", "left", spread_by="bib_record_id"
    )
    return merged.select(
        "bib_record_id", F.coalesce("home", "component").alias("component")
    )


def _get_titles_and_authors(catalog: Catalog) -> DataFrame:
    """Return ``title`` and ``author`` for records with a title, treating blank values as null."""
    fields = [F.trim(f"best_{name}_norm").alias(name) for name in ("title", "author")]
    records = titles.bibs(catalog).select("bib_record_id", *fields).replace("", None)
    return records.dropna(subset="title")


def _build_match_keys(catalog: Catalog) -> DataFrame:
    """Build a ``key`` for each combination of a title's fields that is sufficient for a match."""
    call_number = F.regexp_replace(F.lower("bib_call_number"), r"[^\p{L}\p{N}]", "")
    with_call_numbers = (
        _get_titles_and_authors(catalog)
        .join(titles.get_bib_call_numbers(catalog), "bib_record_id", "left")
        .withColumn("call_number", F.nullif(call_number, F.lit("")))
        .drop("bib_call_number")
    )
    isbns = titles.get_valid_title_isbns(catalog).withColumnRenamed("isbn13", "isbn")
    hot_keys = catalog.hot_keys("phrase_entry", "record_id")
    with_isbns = salted_join(
        isbns, with_call_numbers, "bib_record_id", spread_by="isbn", hot=hot_keys
    )
    records = _add_field_weights(
        materialize(
            with_call_numbers.unionByName(with_isbns, allowMissingColumns=True), "facts"
        )
    )

    def build_key(fields: tuple[str, ...]) -> Column:
        weight = sum(
            F.when(F.isnotnull(name), F.col(f"{name}_weight")) for name in fields
        )
        is_sufficient = (
            weight.isNotNull()
            if fields == ("title", "author")
            else weight >= MATCH_THRESHOLD
        )
        digest = F.when(is_sufficient, F.md5(F.to_json(F.struct(*fields))))
        return F.struct(
            digest.alias("key"), F.lit("author" in fields).alias("names_author")
        )

    # Supersets of title and author are redundant, since that pair always matches.
    subsets = [*combinations(FIELD_WEIGHTS, 2), *combinations(FIELD_WEIGHTS, 3)]
    keys = [
        build_key(fields) for fields in subsets if not {"title", "author"} < set(fields)
    ]
    return (
        records.select("bib_record_id", "author", F.inline(F.array(*keys)))
        .dropna(subset="key")
        .distinct()
    )


def _add_field_weights(records: DataFrame) -> DataFrame:
    """Add each field's weight, divided by log2 of the value's frequency when that exceeds two.

    Frequency is the number of distinct titles for an ISBN or call number, and the number of
    distinct authors for a title. Each record without an author counts as a distinct author.
    """
    author_key = F.coalesce("author", F.col("bib_record_id").cast("string"))
    weighted = records.withColumn("author_weight", F.lit(FIELD_WEIGHTS["author"]))
    distinct_cols = {
        "title": author_key,
        "isbn": F.col("title"),
        "call_number": F.col("title"),
    }
    hot_keys = find_hot_keys_of(records, *distinct_cols)
    for field, distinct_col in distinct_cols.items():
        frequent_values = (
            records.groupBy(field)
            .agg(F.count_distinct(distinct_col).alias("uses"))
            .filter("uses > 2")
        )
        weighted = (
            salted_join(
                weighted,
                frequent_values,
                field,
                "left",
                spread_by="bib_record_id",
                hot=hot_keys[field],
            )
            .withColumn(
                f"{field}_weight",
                FIELD_WEIGHTS[field] / F.log2(F.nvl("uses", F.lit(2))),
            )
            .drop("uses")
        )
    return weighted


def _find_similar_title_edges(catalog: Catalog) -> DataFrame:
    """Return edges (``a``, ``b``) between same-author titles with equal or similar word sets."""
    # Hash each word with the author and numerals, so titles that differ in either share no tokens.
    numerals = F.regexp_extract_all("title", F.lit("[0-9]+"), 0)
    tokens = F.transform(
        word_set(F.col("title")), lambda word: F.xxhash64("mark", word)
    )
    tokenized = (
        _get_titles_and_authors(catalog)
        .dropna(subset="author")
        .withColumn("mark", with_pushdown_barrier(F.xxhash64("author", numerals)))
        .select("bib_record_id", with_pushdown_barrier(tokens))
        .toDF("id", "words")
    )
    members = assign_set_ids(tokenized.filter(F.size("words") > 0))
    similar_pairs = find_similar_sets(members, TITLE_SIMILARITY_THRESHOLD).select(
        "set_id", "other_set_id"
    )
    return members.select("set_id", "id").union(similar_pairs).toDF("a", "b")


def _count_holds_per_title(catalog: Catalog) -> DataFrame:
    return (
        count_holds_per_record(filter_waiting_holds(catalog["holds"]))
        .join(get_volume_parents(catalog), "record_id", "left")
        .groupBy(F.coalesce("parent_bib", "record_id").alias("bib_record_id"))
        .agg(F.sum("hold_count").alias("title_holds"))
    )
