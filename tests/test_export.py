"""Tests for loading a snapshot from a raw export of the source system's relations."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from datetime import date

import pyarrow.parquet as pq
import pytest
from shelfwait.plans.stages import hold_triage
from shelfwait.sources.export import RELATIONS, ValidatedExport
from shelfwait.storage.scratch import MAX_FILE_WRITERS_KEY
from tests.support.compare import collect_tuples
from tests.support.files import unreadable
from tests.support.library import LibraryBuilder


def load_row_by_row(source):
    """Count parent and child rows per table and key, and rejected rows per relation."""
    export, accepted = pq.read_table(f"{source}/source_export.parquet"), {}
    counts = defaultdict(lambda: [0, 0])
    for name, relation in RELATIONS.items():
        fields = relation.schema.names
        rows = [
            tuple(map(row.get, fields)) for row in export[name].drop_null().to_pylist()
        ]
        version_counts = Counter(row[0] for row in set(rows))
        valid_rows = [
            row for row in rows if None not in row[: 1 + name.endswith("_link")]
        ]
        if relation.single:
            valid_rows = [row for row in valid_rows if version_counts[row[0]] == 1]
        if relation.owner:
            valid_rows = [
                row for row in valid_rows if row[0] in accepted[relation.owner]
            ]
        accepted |= {
            f"{name}.{field}": {row[n] for row in valid_rows}
            for n, field in enumerate(fields)
        }
        if len(valid_rows) < len(rows):
            counts["rejected", name][0] = len(rows) - len(valid_rows)
        for row in (
            (set(valid_rows) if relation.single else valid_rows)
            if relation.table
            else ()
        ):
            counts[relation.table, str(row[0])][bool(relation.owner)] += 1
    return counts


@pytest.mark.parametrize("session", ["spark", "cluster"])
def test_rows_differing_only_in_null_position_are_rejected_as_conflicts(
    request, session, tmp_path
):
    library = LibraryBuilder()
    for row in (
        ("bib_record", 1),
        ("bib_record", 2),
        ("bib_record_property", 1, 1999, "Emma", None),
        ("bib_record_property", 1, 1999, None, "Emma"),
        *[("bib_record_property", 2, 1999, None, "Emma")] * 2,
    ):
        library.export(*row)
    export_path = f"{library.write(tmp_path)}/source_export.parquet"
    validated = ValidatedExport(
        request.getfixturevalue(session).read.parquet(export_path)
    )
    assert collect_tuples(validated.accepted("bib_record_property")) == [
        (2, 1999, None, "Emma", None, None)
    ]
    rejected = sorted(collect_tuples(validated.rejected))
    assert [(row[2], json.loads(row[3])["best_title"]) for row in rejected] == [
        ("conflicting_rows", "Emma"),
        ("conflicting_rows", None),
    ]


def test_relations_are_read_without_rescanning_export(spark, tmp_path):
    library = LibraryBuilder()
    for row in (("checkout", 1), ("checkout", None), ("order_record", 5, "o")):
        library.export(*row)
    original_max_writers = spark.conf.get(MAX_FILE_WRITERS_KEY)
    export_path = f"{library.write(tmp_path)}/source_export.parquet"
    validated = ValidatedExport(spark.read.parquet(export_path))
    with unreadable(tmp_path):
        assert collect_tuples(validated.accepted("checkout")) == [(1, None)]
        assert collect_tuples(validated.accepted("order_record")) == [(5, "o")]
        assert collect_tuples(validated.accepted("hold")) == []
    assert +Counter(validated.row_counts) == {"checkout": 2, "order_record": 1}
    assert spark.conf.get(MAX_FILE_WRITERS_KEY) == original_max_writers
