"""Tests for schema validation, snapshots and JDBC reads (using a test-only embedded Derby DB)."""

from __future__ import annotations

import os
from datetime import UTC, date, datetime
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfwait import Catalog
from shelfwait.plans.nightly import nightly_holds_run
from shelfwait.plans.reports import locations_by_branch, no_copies_report
from shelfwait.plans.stages import target_counts
from shelfwait.session import create_literal_df
from shelfwait.sources.jdbc import JdbcSource
from shelfwait.sources.schemas import SCHEMAS, SchemaMismatchError, conform_table
from tests.support.compare import (
    assert_same_rows,
    run_duckdb_query,
    run_reference_query,
    collect_tuples,
)
from tests.support.library import LibraryBuilder

LINKS = (("bib", "item"), ("bib", "volume"), ("volume", "item"), ("bib", "order"))

# Queries that normalize the twelve tables back into the circulation database's relations.
RELATIONS = {
    "hold": "FROM holds",
    "record_metadata": "FROM record_metadata",
    "patron_record": "FROM patron_record",
    "checkout": "FROM checkout",
    "varfield": "FROM varfield",
    "phrase_entry": "FROM phrase_entry",
    "bib_record": "SELECT record_id, bcode2, cataloging_date_gmt FROM bib_record",
    "bib_record_property": """SELECT record_id AS bib_record_id, unnest(bib_property)
        FROM bib_record WHERE bib_property IS NOT NULL""",
    "bib_record_location": """SELECT record_id AS bib_record_id,
        unnest(locations, recursive := true) FROM bib_record""",
    "item_record": "SELECT * EXCLUDE item_property FROM item_record",
    "item_record_property": """SELECT record_id AS item_record_id, unnest(item_property)
        FROM item_record WHERE item_property IS NOT NULL""",
    "order_record": "SELECT record_id, order_status_code FROM order_record",
    "order_record_cmf": """SELECT record_id AS order_record_id,
        unnest(cmf_lines, recursive := true) FROM order_record""",
    "order_record_received": """SELECT unnest(received_ids) AS id, record_id AS order_record_id
        FROM order_record""",
    **{
        f"{parent}_record_{child}_record_link": f"""SELECT parent_record_id AS {parent}_record_id,
            child_record_id AS {child}_record_id, display_order AS items_display_order
            FROM record_link WHERE link_type = '{parent}_{child}'"""
        for parent, child in LINKS
    },
    "material_property": "SELECT ascii(code) AS id, code FROM material_property",
    "material_property_name": """SELECT ascii(code) AS material_property_id, material_name AS name
        FROM material_property WHERE material_name IS NOT NULL""",
    "user_defined_bcode2_myuser": "SELECT code, user_label AS name FROM material_property",
    "location": "SELECT code, branch_code_num, is_public FROM branch_location",
    "branch": """SELECT DISTINCT branch_code_num AS code_num FROM branch_location
        WHERE branch_name IS NOT NULL""",
}


@pytest.fixture
def database_url(spark):
    spark._jvm.java.lang.System.setProperty("derby.stream.error.file", os.devnull)
    return f"jdbc:derby:memory:{uuid4().hex};create=true"


@pytest.mark.parametrize("job", [nightly_holds_run])
@pytest.mark.parametrize(
    ("table", "change", "complaint"),
    [
        ("holds", "* EXCLUDE is_frozen", "holds.is_frozen is missing"),
        (
            "checkout",
            "* REPLACE (due_gmt::VARCHAR AS due_gmt)",
            "checkout.due_gmt is string",
        ),
        (
            "varfield",
            "* REPLACE (occ_num::BIGINT AS occ_num)",
            "varfield.occ_num is bigint",
        ),
        (
            "bib_record",
            "* REPLACE ([{'display_order': 1}] AS locations)",
            "bib_record.locations.location_code is missing",
        ),
    ],
)
def test_schema_mismatch_reports_column_and_publishes_nothing(
    spark, tmp_path, job, table, change, complaint
):
    source = LibraryBuilder().write(tmp_path / "in")
    pq.write_table(
        run_duckdb_query(source, f"SELECT {change} FROM {table}"),
        f"{source}/{table}.parquet",
    )
    with pytest.raises(SchemaMismatchError, match=complaint):
        job(spark, source, output_dir=str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_conform_table_widens_integers_and_converts_timestamps_to_local_time(cluster):
    utc_timestamps = [
        datetime(2025, 1, 1, 3, tzinfo=UTC),
        datetime(2024, 11, 3, 9, 30, 0, 7, tzinfo=UTC),
    ]
    checkouts_df = create_literal_df(
        cluster,
        note=["x", "y"],
        due_gmt=utc_timestamps,
        item_record_id=pa.array([1, 2], pa.int16()),
    )
    conformed_df = conform_table(checkouts_df, "checkout", "America/New_York")
    assert conformed_df.dtypes == [
        ("item_record_id", "bigint"),
        ("due_gmt", "timestamp_ntz"),
    ]
    assert collect_tuples(conformed_df) == [
        (1, datetime(2024, 12, 31, 22)),
        (2, datetime(2024, 11, 3, 4, 30, 0, 7)),
    ]


def test_jobs_accept_dataframe_sources(spark, messy):
    tables = {
        table: spark.read.parquet(f"{messy}/{table}.parquet") for table in SCHEMAS
    }
    counts_df = target_counts(spark, Catalog.of(spark, tables))
    assert_same_rows(counts_df, run_reference_query(messy, "target_counts"))


def test_jdbc_source_loads_settings_and_omits_connection_details_from_repr():
    # The URL and password are dummy test values.
    jdbc_source = JdbcSource.from_settings(
        {
            "spark.shelfwait.jdbc.url": "jdbc:postgresql://db.example/circulation",
            "spark.shelfwait.jdbc.fetchSize": "100",
            "spark.shelfwait.jdbc.password": "not-a-secret",
            "spark.app.name": "other",
        }
    )
    assert jdbc_source.options == {"password": "not-a-secret"}
    assert repr(jdbc_source) == "Database(fetch_size=100, connections=8)"
    with pytest.raises(ValueError, match="url is not set"):
        JdbcSource.from_settings({})


def test_jdbc_partitions_are_balanced_with_skewed_ids(spark, database_url):
    ids = [None, -(2**63), *range(-50, 350), *range(10**12, 10**12 + 1_600), 2**63 - 1]
    create_literal_df(spark, id=ids).write.jdbc(database_url, "records")
    df = JdbcSource(database_url, fetch_size=10, connections=4).read(
        spark, "records", "id"
    )

    assert sorted(collect_tuples(df), key=repr) == sorted(
        ((record_id,) for record_id in ids), key=repr
    )
    partition_sizes = [
        size for _, size in collect_tuples(df.groupBy(F.spark_partition_id()).count())
    ]
    assert len(partition_sizes) == 4
    assert max(partition_sizes) < 1.3 * len(ids) / 4
