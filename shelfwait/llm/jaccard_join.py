"""An exact self-join of documents on the Jaccard similarity of their word shingles.

This is a prefix-filter join that uses relations between sets to prune work (Wang, Qin, Lin, Zhang
and Chang, "Leveraging set relations in exact set similarity join", 2017):

- Posting lists are sorted by each entry's position in its set and split into blocks. A probe
  skips a whole block when even the block's first entry fails the positional filter.
- Highly similar sets form a family. Only leaders are intersected, and the results for the other
  members are derived from the leaders' results (:mod:`shelfwait.llm.families`).

Candidate pairs from the index then go through a bitmap filter. Every filter only prunes pairs
that provably cannot match, so there are no false negatives.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwait.distributed.skew import broadcast_if_few, expanding_join, salted_join
from shelfwait.functions.numbers import ceil_div, floor_div
from shelfwait.llm import families, shingles
from shelfwait.llm.batches import map_text_batches, make_text_udf
from shelfwait.llm.corpus import deduplicate_by_id
from shelfwait.llm.links import (
    group_exact_duplicates,
    add_component_labels,
    link_tiles,
    screen_pairs,
    tile_key,
)
from shelfwait.storage.scratch import Materializer, materialize, workspace

# Maximum number of entries per posting list block.
BLOCK_ENTRIES = 128
# The prefilter samples this multiple of the fraction of a set needed to prove it has no match.
PREFILTER_MARGIN = 1.5
# Number of smallest hashes in the MinHash sketch used to co-locate similar sets.
SKETCH_SHINGLES = 8


def jaccard_join(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles are at least ``percent`` similar.

    Returns one row per ``doc_id``: ``n_shingles``, ``component_id`` (the smallest id in its
    connected component) and ``n_links`` (the number of other documents linked directly).

    The threshold is inclusive. A ``text`` that is null or has no words has no shingles and no
    links; one of fewer than ``width`` words is a single shingle; texts are never truncated. Rows
    with a null id are dropped, and rows that share an id are deduplicated, keeping the maximum
    text. Other columns are ignored, and empty input gives an empty result.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive and percent from 1 to 100")
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    texts = deduplicate_by_id(texts, "id")
    fingerprint_udf = make_text_udf(
        spark, partial(shingles.fingerprints, width=width), "size long, digest binary"
    )
    with workspace(spark, "jaccard") as store:
        fingerprints = store(
            texts.select("id", fingerprint_udf("text").alias("set")).select(
                "id", "set.*"
            )
        )
        distinct_sets = store(group_exact_duplicates(fingerprints, "size"))
        candidates = store(prefilter_sets(texts, distinct_sets, width, percent))
        ranked = store(rank_shingles(texts, candidates, width, percent, store))
        tiles = store(build_families(ranked))
        bitmap_filter = partial(_may_be_similar, percent=percent)
        links = link_tiles(
            tiles.select("tile", *families.TILE_FIELDS),
            screen_pairs(
                find_candidate_family_pairs(tiles, percent),
                _sketches(tiles),
                bitmap_filter,
                store,
            ),
            partial(families.similar_members, percent=percent),
            store,
        )
        labelled = add_component_labels(fingerprints, distinct_sets, links).select(
            "id", "size", "component_id", "n_links"
        )
        renamed = labelled.withColumnsRenamed({"id": "doc_id", "size": "n_shingles"})
        return materialize(renamed, "similar")


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest id in each connected component, with all its columns.

    Edge cases are handled as in :func:`jaccard_join`, so each id appears at most once.
    """
    columns = [f"`{name}`" for name in documents.columns]
    other_columns = [name for name in columns if name not in ("`doc_id`", "`text`")]
    deduplicated = deduplicate_by_id(
        documents.select("doc_id", "text", *other_columns), "doc_id"
    )
    duplicate_ids = (
        jaccard_join(deduplicated, width, percent)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return deduplicated.join(
        broadcast_if_few(duplicate_ids), "doc_id", "left_anti"
    ).select(*columns)


def prefilter_sets(
    texts: DataFrame, distinct_sets: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return the candidate sets, dropping those with too many unique shingles to match another.

    A set has no match if more than ``100 - percent`` percent of it occurs nowhere else. For most
    sets the shingles in one hash range prove that, so only those are shuffled, from all documents.
    Sets that this sample cannot rule out are compared in full.
    """
    sample_fraction = PREFILTER_MARGIN * (100 - percent) / 100
    shingle_fn = partial(shingles.shingle_lists, width=width, share=sample_fraction)
    sampled_shingles = make_text_udf(texts.sparkSession, shingle_fn, "array<long>")(
        "text"
    )
    unique_counts = (
        texts.select("id", F.explode(sampled_shingles).alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("id").alias("id"), F.count("*").alias("documents"))
        .filter("documents = 1")
        .groupBy("id")
        .agg(F.count("*").alias("own"))
    )
    max_overlap = F.col("size") - F.coalesce("own", F.lit(0))
    return (
        distinct_sets.join(unique_counts, "id", "left")
        .filter(max_overlap >= _min_overlap(percent))
        .select("id", "copies", "size")
    )


def rank_shingles(
    texts: DataFrame,
    candidates: DataFrame,
    width: int,
    percent: int,
    store: Materializer,
) -> DataFrame:
    """Add each candidate's shared ``shingles``, rarest first, and their ``prefix_length``.

    The prefixes of two matching sets share at least one shingle. Common passages sort last, so they
    stay out of the index however many documents quote them.
    """
    shingle_fn = partial(shingles.shingle_lists, width=width)
    all_shingles = make_text_udf(texts.sparkSession, shingle_fn, "array<long>")("text")
    candidate_texts = texts.join(
        broadcast_if_few(candidates.select("id")), "id", "left_semi"
    )
    shingle_sets = store(candidate_texts.select("id", all_shingles.alias("shingles")))
    postings = shingle_sets.select("id", F.explode("shingles").alias("shingle"))
    shared_shingles = (
        postings.groupBy("shingle").agg(F.count("*").alias("sets")).filter("sets > 1")
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("sets", "shingle")))["shingle"]
    return (
        salted_join(postings, shared_shingles, "shingle", spread_by="id")
        .repartition("id")
        .groupBy("id")
        .agg(rarest_first.alias("shingles"))
        .join(candidates, "id")
        .withColumn("prefix_length", F.size("shingles") - _min_overlap(percent) + 1)
        .filter("prefix_length > 0")
    )


def build_families(ranked: DataFrame) -> DataFrame:
    """Sort the sets to co-locate similar ones, and pack each family into one tile.

    The sort key is a MinHash sketch that excludes the prefix, where near-duplicates differ.
    Range partitions have equal sizes, so a huge near-duplicate group is spread over many tasks.
    """
    suffix = F.slice("shingles", F.col("prefix_length").cast("int"), F.size("shingles"))
    sorted_sets = (
        ranked.withColumn("sketch", F.slice(F.sort_array(suffix), 1, SKETCH_SHINGLES))
        .repartitionByRange("sketch", "id")
        .sortWithinPartitions("sketch", "id")
        .drop("sketch")
    )
    tiles = map_text_batches(
        sorted_sets, families.form_families, families.FAMILY_SCHEMA
    )
    return tiles.withColumn("tile", tile_key())


def find_candidate_family_pairs(tiles: DataFrame, percent: int) -> DataFrame:
    """Return the (``tile``, ``other``) pairs whose shared shingle passes the positional filter."""
    matching_entries = F.filter(
        "block", lambda entry: _passes_positional_filter(entry["size"], entry["reach"])
    )
    scanned_blocks = probe_blocks(tiles, percent).filter("NOT skipped")
    return scanned_blocks.select(
        "tile", F.explode(matching_entries["tile"]).alias("other")
    )


def probe_blocks(tiles: DataFrame, percent: int) -> DataFrame:
    """Join each prefix entry to each ``block`` for its shingle, flagging pruned ones ``skipped``.

    An entry's position is expressed as its ``reach``: the size of the largest set that its own set
    can still match if they share no earlier shingle. This lets all set sizes share a posting list.
    """
    size = F.col("size")
    remaining = F.col("size") - F.col("position")
    max_match_size = floor_div(remaining * (100 + percent), F.lit(percent)) - size
    entries = tiles.select("tile", F.inline(F.arrays_zip(*families.INDEX_FIELDS)))
    entries = entries.select("shingle", max_match_size.alias("reach"), "size", "tile")
    joined = expanding_join(
        entries, build_index_blocks(entries), "shingle", spread_by="tile"
    )
    return joined.withColumn(
        "skipped", ~_passes_positional_filter(F.col("least_size"), F.col("first_reach"))
    )


def build_index_blocks(entries: DataFrame) -> DataFrame:
    """Split each shingle's posting list into sorted blocks, range-partitioned to allow any length.

    An entry is only probed by sets at least as large as its own, so entries positioned too late to
    match even a set of equal size are not indexed.
    """
    sort_keys = ("shingle", F.desc("reach"), "size", "tile")
    block_id = floor_div(F.monotonically_increasing_id(), F.lit(BLOCK_ENTRIES))
    return (
        entries.filter("reach >= size")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("stretch", block_id)
        .groupBy("shingle", "stretch")
        .agg(
            F.max("reach").alias("first_reach"),
            F.min("size").alias("least_size"),
            F.collect_list(F.struct("reach", "size", "tile")).alias("block"),
        )
        .drop("stretch")
    )


def _passes_positional_filter(size: Column, max_match_size: Column) -> Column:
    """Check that the indexed set is no larger than the probe and each fits the other's bound."""
    return (size <= F.least("size", "reach")) & (F.col("size") <= max_match_size)


def _sketches(tiles: DataFrame) -> DataFrame:
    num_words = (F.size("bitmaps") / F.size("sketch_size")).cast("int")
    bitmaps = F.transform(
        "sketch_size", lambda _, i: F.slice("bitmaps", i * num_words + 1, num_words)
    )
    sketches = F.arrays_zip(*families.SKETCH_FIELDS).alias("sketches")
    return tiles.withColumn("bitmaps", bitmaps).select("tile", sketches)


def _may_be_similar(left: Column, right: Column, percent: int) -> Column:
    def passes_bitmap_filter(a: Column, b: Column) -> Column:
        min_distance = (
            _hamming_distance(a["bitmaps"], b["bitmaps"])
            - a["sketch_error"]
            - b["sketch_error"]
        )
        return min_distance * (100 + percent) <= (
            a["sketch_size"] + b["sketch_size"]
        ) * (100 - percent)

    return F.exists(
        left["sketches"],
        lambda a: F.exists(right["sketches"], lambda b: passes_bitmap_filter(a, b)),
    )


def _hamming_distance(a: Column, b: Column) -> Column:
    """Count differing bits after XOR-folding the longer bitmap to the length of the shorter.

    Folding works because the lengths are powers of two.
    """
    num_words = F.least(F.size(a), F.size(b))
    zero = F.lit(0).cast("long")

    def xor_fold(bitmap: Column, word_index: Column) -> Column:
        indices = F.sequence(word_index, F.size(bitmap) - 1, num_words)
        return F.aggregate(indices, zero, lambda acc, i: acc.bitwiseXOR(bitmap[i]))

    return F.aggregate(
        F.sequence(F.lit(0), num_words - 1),
        F.lit(0),
        lambda acc, i: acc + F.bit_count(xor_fold(a, i).bitwiseXOR(xor_fold(b, i))),
    )


def _min_overlap(percent: int) -> Column:
    """Return the minimum number of shingles that a set of ``size`` must share with any match."""
    return ceil_div(percent * F.col("size"), F.lit(100))
