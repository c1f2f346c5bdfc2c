"""Tests for atomic publication, batched tables and scratch storage."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelfwait.session import create_literal_df
from shelfwait.storage.publication import Publication
from shelfwait.storage.scratch import get_checkpoint_root, materialize, workspace
from shelfwait.storage.tables import BatchedTable, upsert_by_key
from tests.support.compare import collect_tuples
from tests.support.files import unreadable

SCHEMA = "key bigint, value bigint"


def create_key_value_df(spark, *rows):
    keys, values = zip(*rows, strict=True)
    return create_literal_df(spark, key=keys, value=values)


def test_outputs_are_published_atomically_at_end_of_run(spark, tmp_path):
    publication = Publication(spark, str(tmp_path))
    with publication.publish() as draft:
        first_paths = {name: draft.path_for(name) for name in ("a", "b", "c")}
    with publication.publish() as draft:
        second_paths = {name: draft.path_for(name) for name in ("a", "b")}
        assert publication.current() == first_paths
    assert Publication(spark, str(tmp_path)).current() == first_paths | second_paths


def test_superseded_and_aborted_runs_are_listed_but_not_deleted(spark, tmp_path):
    publication = Publication(spark, str(tmp_path))
    original_df = publication.replace_table("numbers", spark.range(2))
    with pytest.raises(KeyboardInterrupt), publication.publish() as draft:
        draft.write_table("numbers", spark.range(3))
        raise KeyboardInterrupt
    assert spark.read.parquet(publication.path_of("numbers")).count() == 2

    publication.replace_table("numbers", spark.range(4))
    assert original_df.count() == 2
    assert spark.read.parquet(publication.path_of("numbers")).count() == 4
    assert [Path(path).name[:4] for path in publication.superseded()] == [
        "run-",
        "run-",
        "0000",
    ]
    assert not publication.path_of("numbers").startswith(
        tuple(publication.superseded())
    )


def test_path_of_raises_for_unpublished_output(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="numbers"):
        Publication(spark, str(tmp_path)).path_of("numbers")


@pytest.mark.parametrize(("fold_ratio", "parts"), [(1, 1), (8, 3)])
def test_upsert_replaces_all_rows_per_key_and_is_idempotent(
    spark, tmp_path, fold_ratio, parts
):
    table = BatchedTable(spark, str(tmp_path), SCHEMA, upsert_by_key("key"))
    table.fold_ratio = fold_ratio
    assert collect_tuples(table.read()) == []

    table.add(
        create_key_value_df(spark, (10, 1), (10, 2), (20, 3), (None, 4)), "first/one_"
    )
    table.add(create_key_value_df(spark, (10, 5), (30, 6), (30, 7)), 2)
    table.add(create_key_value_df(spark, (10, 0)), "first/one_")
    table.add(create_key_value_df(spark, (None, 8), (40, 9)), 3)

    rows = collect_tuples(table.read().orderBy("value"))
    assert rows == [(20, 3), (10, 5), (30, 6), (30, 7), (None, 8), (40, 9)]
    assert collect_tuples(
        table.read(keys=create_literal_df(spark, key=[10, 10, 99]))
    ) == [(10, 5)]
    assert table.batches() == ["first/one_", "2", "3"]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == parts


def test_compaction_merges_small_batches_and_skips_large_part(spark, tmp_path):
    table = BatchedTable(
        spark, str(tmp_path), SCHEMA, upsert_by_key("key"), numbered=True
    )
    table.fold_ratio = 3
    table.add(spark.range(10_000).selectExpr("id AS key", "id AS value"), 0)
    with unreadable(tmp_path):
        for batch_id in (*range(1, 13), 2):
            table.add(create_key_value_df(spark, (7, -batch_id)), batch_id)

    assert dict(collect_tuples(table.read())) == {n: n for n in range(10_000)} | {
        7: -12
    }
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 4
    assert table.batches() == ["12"]


def test_failed_batch_write_leaves_table_unchanged(spark, tmp_path):
    table = BatchedTable(spark, str(tmp_path), SCHEMA, upsert_by_key("key"))
    table.add(create_key_value_df(spark, (0, 1)), 1)
    value = F.when(F.col("id") < 99, F.col("id")).otherwise(
        F.raise_error("lost executor")
    )
    failing_df = spark.range(100).select(F.col("id").alias("key"), value.alias("value"))

    with pytest.raises((Py4JJavaError, PySparkException), match="lost executor"):
        table.add(failing_df, 2)
    assert collect_tuples(table.read()) == [(0, 1)]
    assert 2 not in table


def test_each_batch_is_appended_once_by_default(spark, tmp_path):
    table = BatchedTable(spark, str(tmp_path), SCHEMA)
    table.add(create_key_value_df(spark, (10, 1)), 0)
    table.add(create_key_value_df(spark, (10, 2), (20, 3)), 1)
    table.add(create_key_value_df(spark, (30, 4)), 1)
    assert sorted(collect_tuples(table.read())) == [(10, 1), (10, 2), (20, 3)]


def test_scratch_tables_are_written_under_checkpoint_dir(spark):
    root = Path(get_checkpoint_root(spark).removeprefix("file:"))
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files
    assert all(Path(file.removeprefix("file:")).is_relative_to(root) for file in files)


def test_workspace_cleans_up_tables_on_failure(spark):
    with pytest.raises(OSError, match="stopped"), workspace(spark, "numbers") as store:
        files = [
            Path(file.removeprefix("file:"))
            for file in store(spark.range(3)).inputFiles()
        ]
        assert all(file.exists() for file in files)
        raise OSError("stopped")
    assert not any(file.exists() for file in files)


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))
