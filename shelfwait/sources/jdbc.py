"""Read tables from the relational source database over JDBC."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

SETTINGS_PREFIX = "spark.shelfwait.jdbc."

# Histogram buckets of IDs are at least this many times finer than the resulting partition ranges.
BUCKETS_PER_RANGE = 4


class _KeyRange(NamedTuple):
    low: int
    high: int
    rows: int


@dataclass(frozen=True)
class JdbcSource:
    """A JDBC source, which must be reachable from every executor.

    Attributes:
        fetch_size: Number of rows fetched per database round trip.
        connections: Number of parallel reads per table.
        options: Additional JDBC options, such as ``user`` and ``password``.
    """

    url: str = field(repr=False)
    fetch_size: int = 5_000
    connections: int = 8
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_settings(cls, settings: Mapping[str, str]) -> JdbcSource:
        """Create a source from the ``spark.shelfwait.jdbc.*`` settings.

        Settings other than ``url``, ``fetchSize`` and ``connections`` are passed as JDBC options.
        """
        jdbc_settings = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in settings.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        if "url" not in jdbc_settings:
            raise ValueError(f"{SETTINGS_PREFIX}url is not set")
        return cls(
            url=jdbc_settings.pop("url"),
            fetch_size=int(jdbc_settings.pop("fetchSize", cls.fetch_size)),
            connections=int(jdbc_settings.pop("connections", cls.connections)),
            options=jdbc_settings,
        )

    def read(
        self, spark: SparkSession, table: str, partition_column: str | None = None
    ) -> DataFrame:
        """Read ``table``, range-partitioned on the integer ``partition_column`` if one is given.

        Partitions have roughly equal row counts regardless of gaps in the column's values. The
        outer ranges are unbounded and nulls are included, so every row is read exactly once.
        """
        column = f'"{partition_column}"'
        bounds = (
            self._even_cuts(spark, table, column)
            if partition_column and self.connections > 1
            else []
        )
        if not bounds:
            return self._load(spark, table)
        predicates = [
            f"{column} < {bounds[0]} OR {column} IS NULL",
            *(
                f"{column} >= {low} AND {column} < {high}"
                for low, high in pairwise(bounds)
            ),
            f"{column} >= {bounds[-1]}",
        ]
        return self._load(spark, table, predicates)

    def _load(
        self, spark: SparkSession, table: str, predicates: list[str] | None = None
    ) -> DataFrame:
        options = {
            "fetchsize": str(self.fetch_size),
            "preferTimestampNTZ": "true",
            **self.options,
        }
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=options
        )

    def _even_cuts(self, spark: SparkSession, table: str, column: str) -> list[int]:
        """Compute balanced partition bounds from a database-side histogram, refined where dense."""
        aggregates = f"MIN({column}) AS low_id, MAX({column}) AS high_id, COUNT({column}) AS row_total"

        def query_ranges(source: str) -> list[_KeyRange]:
            rows = self._load(
                spark, f"(SELECT {aggregates} FROM {source}) spans"
            ).collect()
            return sorted(_KeyRange(*map(int, row)) for row in rows if row[-1])

        table_ranges = query_ranges(table)
        total_rows = sum(key_range.rows for key_range in table_ranges)
        num_buckets = BUCKETS_PER_RANGE * self.connections

        def split_range(key_range: _KeyRange) -> list[_KeyRange]:
            if (
                key_range.rows <= max(total_rows // num_buckets, self.fetch_size)
                or key_range.low == key_range.high
            ):
                return [key_range]
            width = (key_range.high - key_range.low) // (2 * num_buckets) + 1
            subranges = query_ranges(
                f"(SELECT {column}, {column} - MOD({column}, {width}) AS bucket FROM {table} "
                f"WHERE {column} BETWEEN {key_range.low} AND {key_range.high}) ids GROUP BY bucket"
            )
            return [
                bucket for subrange in subranges for bucket in split_range(subrange)
            ]

        bounds, cumulative_rows = [], 0
        for key_range in split_range(table_ranges[0]) if table_ranges else []:
            if cumulative_rows * self.connections >= total_rows * (len(bounds) + 1):
                bounds.append(key_range.low)
            cumulative_rows += key_range.rows
        return bounds
