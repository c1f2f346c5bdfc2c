"""Expose a snapshot of the circulation system as a catalog of twelve DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwait.distributed.key_filter import KeyFilter
from shelfwait.distributed.skew import HotKeys, find_hot_keys_of
from shelfwait.session import run_concurrently
from shelfwait.sources.schemas import (
    DECLARED_SCHEMAS,
    SchemaMismatchError,
    conform_table,
)
from shelfwait.storage.folder import Folder

# Join keys used by nearly every job. Hot keys for a table's columns are detected in a single pass.
COMPOSITE_LOOKUP_KEYS = {
    "holds": ("record_id", "patron_record_id"),
    "record_link": ("parent_record_id", "child_record_id"),
}


class Catalog:
    """Lazily loaded source tables, accessed by name: ``catalog["holds"]``."""

    def __init__(
        self, spark: SparkSession, open_table: Callable[[str], DataFrame]
    ) -> None:
        self.spark = spark
        self._open_table = cache(open_table)
        self._whole = self
        self._hot_keys: dict[str, dict[str, HotKeys]] = {
            table: {} for table in DECLARED_SCHEMAS
        }

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        tables: Mapping[str, DataFrame],
        time_zone: str = "UTC",
    ) -> Catalog:
        """Create a catalog from DataFrames, validating each against its declared schema."""
        return cls(spark, lambda name: conform_table(tables[name], name, time_zone))

    @classmethod
    def in_namespace(
        cls, spark: SparkSession, namespace: str, time_zone: str = "UTC"
    ) -> Catalog:
        """Create a catalog of the metastore tables in ``namespace``; joins use their bucketing."""
        return cls(
            spark,
            lambda name: conform_table(
                spark.table(f"{namespace}.{name}"), name, time_zone
            ),
        )

    def __getitem__(self, table: str) -> DataFrame:
        return self._open_table(table)

    def replace(self, **overrides: DataFrame) -> Catalog:
        """Return a copy with the given tables replaced, e.g. ``holds`` with a single batch."""
        catalog = Catalog(
            self.spark,
            lambda name: overrides[name] if name in overrides else self[name],
        )
        catalog._hot_keys = self._hot_keys | {name: {} for name in overrides}
        return catalog

    def sifted(self, key_filter: KeyFilter, keys: Mapping[str, str]) -> Catalog:
        """Return a copy with the tables in ``keys`` prefiltered on their key column.

        Hot keys still come from the unfiltered tables.
        """

        def open_table(name: str) -> DataFrame:
            return (
                key_filter.sift(self[name], keys[name]) if name in keys else self[name]
            )

        catalog = Catalog(self.spark, open_table)
        catalog._hot_keys, catalog._whole = self._hot_keys, self._whole
        return catalog

    def links(self, *link_types: str) -> DataFrame:
        """Return ``record_link`` filtered to the given link types."""
        return self["record_link"].filter(F.col("link_type").isin(*link_types))

    def hot_keys(self, table: str, column: str) -> HotKeys:
        """Return a column's hot keys, caching them for reuse across joins."""
        cached = self._hot_keys[table]
        if column not in cached:
            join_keys = COMPOSITE_LOOKUP_KEYS.get(table, ())
            columns = join_keys if column in join_keys else [column]
            cached.update(find_hot_keys_of(self._whole[table], *columns))
        return cached[column]


# A job's input: a folder with one ``<table>.parquet`` file or folder per table, or a catalog.
Source = str | Catalog


def get_table_filename(table: str) -> str:
    """Return the name of a table's file or folder within a source folder."""
    return f"{table}.parquet"


def read_with_inferred_schema(
    spark: SparkSession, folder: str, table: str
) -> DataFrame:
    """Read a table with the schema inferred from its files, so that it can be validated."""
    if get_table_filename(table) not in Folder(spark, folder):
        raise SchemaMismatchError(f"table {table} is missing from {folder}")
    return spark.read.parquet(f"{folder}/{get_table_filename(table)}")


def open_catalog(spark: SparkSession, source: Source) -> Catalog:
    """Read ``source`` with the declared schemas."""
    if isinstance(source, Catalog):
        return source

    def open_table(name: str) -> DataFrame:
        return spark.read.schema(DECLARED_SCHEMAS[name]).parquet(
            f"{source}/{get_table_filename(name)}"
        )

    return Catalog(spark, open_table)


def open_validated_catalog(
    spark: SparkSession, source: Source, *tables: str, time_zone: str = "UTC"
) -> Catalog:
    """Like :func:`open_catalog`, but first validate the file schemas of ``tables``.

    A missing Parquet column is read as nulls, which could be mistaken for a day of low activity.
    Jobs that publish results therefore accept the cost of reading the footers.

    Raises:
        SchemaMismatchError: If a table or column is missing or incompatible. The message names it.
    """
    if isinstance(source, Catalog):
        return source

    def open_table(name: str) -> DataFrame:
        return conform_table(
            read_with_inferred_schema(spark, source, name), name, time_zone
        )

    validated_tables = dict(
        zip(tables, run_concurrently(spark, open_table, tables), strict=True)
    )
    return open_catalog(spark, source).replace(**validated_tables)
