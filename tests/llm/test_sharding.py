"""Tests for sharding by extendible hashing, checked against recursive bucket splitting."""

from __future__ import annotations

from random import Random

from pyspark.sql import functions as F

from shelfwait.llm import sharding
from shelfwait.llm.queries import document_shards
from shelfwait.llm.sharding import assign_shards
from tests.llm.brute_force import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    create_documents_df,
    create_df,
)
from tests.support.compare import collect_tuples


def split(rows, max_bytes, prefix=""):
    """Recursively shard ``(doc_id, hash bits, bytes)`` rows; return each id and its shard columns."""
    total_bytes = sum(size for *_, size in rows)
    if total_bytes <= max_bytes or len({bits for _, bits, _ in rows}) == 1:
        return [
            (row[0], f"s{prefix}", len(prefix), total_bytes, total_bytes > max_bytes)
            for row in rows
        ]
    buckets = {bit: [row for row in rows if row[1][len(prefix)] == bit] for bit in "01"}
    return [
        row
        for bit, bucket in buckets.items()
        for row in split(bucket, max_bytes, prefix + bit)
    ]


def compute_expected_shards(df, max_bytes):
    hashed_rows = collect_tuples(
        df.select("doc_id", F.xxhash64("doc_id", "text"), F.octet_length("text"))
    )
    rows = [
        (doc_id, f"{row_hash % 2**64:064b}", size or 0)
        for doc_id, row_hash, size in hashed_rows
    ]
    return sorted(split(rows, max_bytes), key=str)


def run_sharding(df, max_bytes):
    sharded_df = assign_shards(df, max_bytes).select("doc_id", *sharding.SHARD_COLUMNS)
    return sorted(collect_tuples(sharded_df), key=str)


def test_splits_only_oversized_buckets_including_beyond_first_page(
    cluster, monkeypatch
):
    rng = Random(1)
    rows = [(n, "é" * rng.randrange(60)) for n in range(6_000)]
    rows += [(-1, "long" * 50_000), (None, None), *[(-2, "repeated")] * 3_000]
    documents_df = create_documents_df(cluster, rows + list(enumerate(EDGE_CASE_TEXTS)))
    monkeypatch.setattr(sharding, "MAX_BROADCAST_KEYS", 1_000)

    actual = run_sharding(documents_df, 300)
    assert actual == compute_expected_shards(documents_df, 300)
    assert max(depth for _, _, depth, _, _ in actual) > sharding.PAGE_BITS
    assert {doc_id for doc_id, *_, oversized in actual if oversized} == {-1, -2}


def test_appending_data_moves_rows_only_to_child_shards(spark):
    rows = [(n, "x" * 50) for n in range(600)]
    before, after = (
        {
            row[0]: row[1]
            for row in run_sharding(create_documents_df(spark, input_rows), 2_000)
        }
        for input_rows in (rows[:500], rows)
    )
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert (
        0
        < sum(after[doc_id] != shard for doc_id, shard in before.items())
        < len(before)
    )


def test_preserves_extra_columns_and_uses_no_python_udfs(spark):
    schema = "doc_id long, text string, hash int, slot int, row int, shard int"
    sharded_df = assign_shards(create_df(spark, schema, [(1, "abc", 2, 3, 4, 5)]), 3)
    assert collect_tuples(sharded_df) == [(1, "abc", 2, 3, 4, 3, "s", 0, 3, False)]
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "InArrow", "Pandas"))


def test_empty_input_produces_no_shards(spark, tmp_path):
    sharded_df = assign_shards(create_documents_df(spark, []), 10)
    assert (
        collect_tuples(sharding.write_shards(sharded_df, str(tmp_path / "shards")))
        == []
    )


def test_writes_one_file_per_shard_within_size_limit(spark, sample, tmp_path):
    assignments = collect_tuples(
        document_shards(spark, sample, 200_000, str(tmp_path / "shards"))
    )
    texts = read_column_by_id(sample, "documents", "text")
    assert sorted(row[:2] for row in assignments) == [
        (n, len(texts[n].encode())) for n in sorted(texts)
    ]
    assert max(row[4] for row in assignments) <= 200_000
    partition_dirs = [file.parent.name for file in tmp_path.glob("shards/*/*.parquet")]
    assert sorted(partition_dirs) == sorted({f"shard={row[2]}" for row in assignments})
