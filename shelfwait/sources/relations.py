"""Assemble the twelve source tables from the circulation database's 23 normalized relations."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwait.policy import BIB_ITEM, BIB_ORDER, BIB_VOLUME, VOLUME_ITEM
from shelfwait.sources.catalog import Catalog
from shelfwait.sources.jdbc import JdbcSource
from shelfwait.sources.schemas import SCHEMAS, conform_table

# Reads a relation by name. The second argument is an optional ID column to partition large reads.
ReadRelation = Callable[[str, str | None], DataFrame]

# Maps each link type to its source relation, parent column and child column.
LINK_RELATIONS = {
    BIB_ITEM: ("bib_record_item_record_link", "bib_record_id", "item_record_id"),
    BIB_VOLUME: ("bib_record_volume_record_link", "bib_record_id", "volume_record_id"),
    VOLUME_ITEM: (
        "volume_record_item_record_link",
        "volume_record_id",
        "item_record_id",
    ),
    BIB_ORDER: ("bib_record_order_record_link", "bib_record_id", "order_record_id"),
}


def open_database_catalog(
    spark: SparkSession,
    database: JdbcSource,
    schema: str | None = None,
    time_zone: str = "UTC",
) -> Catalog:
    """Open the circulation database as a catalog.

    Every scan queries the database again, so persist it with ``snapshot_load`` and run other jobs
    against the snapshot.
    """

    def read(relation: str, partition_column: str | None) -> DataFrame:
        return database.read(
            spark, f"{schema}.{relation}" if schema else relation, partition_column
        )

    return assemble_catalog(spark, read, time_zone)


def assemble_catalog(
    spark: SparkSession, read: ReadRelation, time_zone: str = "UTC"
) -> Catalog:
    """Denormalize the relations into a catalog: union the links and join child rows to parents."""

    def open_table(table: str) -> DataFrame:
        if table in _ASSEMBLERS:
            df = _ASSEMBLERS[table](read)
        else:
            df = read("hold" if table == "holds" else table, SCHEMAS[table].names[0])
        return conform_table(df, table, time_zone)

    return Catalog(spark, open_table)


def read_material_names(read: ReadRelation) -> DataFrame:
    """Return one row per material ``code``, with its ``material_name`` if it has one.

    Raises:
        ValueError: If a code has conflicting names, which would duplicate its rows in the reports.
            The message includes the code.
    """
    names_df = read("material_property_name", None).select(
        "material_property_id", "name"
    )
    materials_df = (
        read("material_property", None)
        .select("id", "code")
        .join(names_df.toDF("id", "name"), "id", "left")
        .groupBy("code")
        .agg(F.min("name").alias("material_name"), F.max("name").alias("last_name"))
    )
    if (
        conflict := materials_df.filter(
            "code IS NOT NULL AND material_name != last_name"
        )
        .sort("code")
        .first()
    ):
        raise ValueError(
            "material code {!r} has two names: {!r} and {!r}".format(*conflict)
        )
    return materials_df.drop("last_name")


def _assemble_bib_record(read: ReadRelation) -> DataFrame:
    location = F.struct("display_order", "location_code")
    properties_df = _read_child_struct(
        read, "bib_record_property", "bib_record_id", "bib_record", "bib_property"
    )
    locations_df = _read_child_array(
        read, "bib_record_location", "bib_record_id", location, "locations"
    )
    bibs_df = read("bib_record", "record_id")
    return _join_child_array(
        bibs_df.join(properties_df, "record_id", "left"), locations_df
    )


def _assemble_item_record(read: ReadRelation) -> DataFrame:
    properties_df = _read_child_struct(
        read, "item_record_property", "item_record_id", "item_record", "item_property"
    )
    return read("item_record", "record_id").join(properties_df, "record_id", "left")


def _assemble_order_record(read: ReadRelation) -> DataFrame:
    order_line = F.struct("location_code", "copies")
    foreign_key = "order_record_id"
    lines_df = _read_child_array(
        read, "order_record_cmf", foreign_key, order_line, "cmf_lines"
    )
    receipts_df = _read_child_array(
        read, "order_record_received", foreign_key, F.col("id"), "received_ids"
    )
    return _join_child_array(
        _join_child_array(read("order_record", "record_id"), lines_df), receipts_df
    )


def _record_link(read: ReadRelation) -> DataFrame:
    def read_links(link_type: str) -> DataFrame:
        relation, parent, child = LINK_RELATIONS[link_type]
        display_order = (
            F.col("items_display_order") if link_type == BIB_ITEM else F.lit(None)
        )
        links_df = read(relation, child).select(
            parent, child, F.lit(link_type), display_order
        )
        return links_df.toDF(*SCHEMAS["record_link"].names)

    return reduce(DataFrame.union, map(read_links, LINK_RELATIONS))


def _assemble_material_property(read: ReadRelation) -> DataFrame:
    labels_df = read("user_defined_bcode2_myuser", None).select(
        "code", F.col("name").alias("user_label")
    )
    return read_material_names(read).join(labels_df, "code", "full")


def _assemble_branch_location(read: ReadRelation) -> DataFrame:
    branches_df = read("branch", None)
    # Jobs only check that a branch exists, so fall back to its number if there is no name column.
    branch_name = F.col("name" if "name" in branches_df.columns else "code_num").cast(
        "string"
    )
    names_df = branches_df.select("code_num", branch_name).toDF(
        "branch_code_num", "branch_name"
    )
    return read("location", None).join(names_df, "branch_code_num", "left")


def _read_child_struct(
    read: ReadRelation, relation: str, foreign_key: str, table: str, column: str
) -> DataFrame:
    """Read a one-to-one child relation as the struct-typed ``column`` of ``table``."""
    fields = SCHEMAS[table][column].dataType.names
    return (
        read(relation, foreign_key)
        .select(foreign_key, F.struct(*fields))
        .toDF("record_id", column)
    )


def _read_child_array(
    read: ReadRelation, relation: str, foreign_key: str, value: Column, column: str
) -> DataFrame:
    """Collect each record's child rows, such as its locations, into a sorted array ``column``.

    Assumes that each record has only a few child rows.
    """
    grouped = read(relation, foreign_key).groupBy(F.col(foreign_key).alias("record_id"))
    # Wrap each value in a struct so that collect_list preserves nulls.
    sorted_values = F.sort_array(F.collect_list(F.struct(value.alias("value"))))[
        "value"
    ]
    return grouped.agg(sorted_values.alias(column))


def _join_child_array(parent_df: DataFrame, child_df: DataFrame) -> DataFrame:
    """Left join the array column from :func:`_read_child_array`, defaulting to an empty array."""
    column = child_df.columns[-1]
    return parent_df.join(child_df, "record_id", "left").withColumn(
        column, F.coalesce(column, F.array())
    )


_ASSEMBLERS = {
    "bib_record": _assemble_bib_record,
    "item_record": _assemble_item_record,
    "order_record": _assemble_order_record,
    "record_link": _record_link,
    "material_property": _assemble_material_property,
    "branch_location": _assemble_branch_location,
}
