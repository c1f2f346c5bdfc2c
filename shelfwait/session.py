"""Helpers for creating Spark sessions, running concurrent actions and building literal tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

Argument = TypeVar("Argument")
Result = TypeVar("Result")

# These settings only improve performance or reduce skew; they do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The jobs share most of their generated code, which does not fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Spark regenerates the plan description after every stage; simple mode is much cheaper.
    "spark.sql.ui.explainMode": "simple",
    # Capturing the Python call site of every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("shelfwait")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Argument], Result],
    arguments: Iterable[Argument],
) -> list[Result]:
    """Call ``action`` on each argument in a thread pool so the Spark jobs share the cluster.

    All calls finish before this returns or raises, so callers can safely clean up after a failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), arg)
            for arg in arguments
        ]
    return [future.result() for future in futures]


def run_steps_concurrently(
    spark: SparkSession, *steps: Callable[[], Result]
) -> list[Result]:
    """Run independent zero-argument callables with :func:`run_concurrently`."""
    return run_concurrently(spark, lambda step: step(), steps)


def create_literal_df(spark: SparkSession, **columns: Sequence[object]) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so scans need no Python worker."""
    table = pa.table(columns)
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )
