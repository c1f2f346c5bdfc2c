"""Helpers for running this package's Python functions on executors that may not have it installed."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from io import BytesIO
from pathlib import Path
from threading import Lock
from uuid import uuid4
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfwait.storage.folder import Folder
from shelfwait.storage.scratch import create_scratch_dir

Batches = Iterator[pa.RecordBatch]

PACKAGE_DIR = Path(__file__).resolve().parents[1]

_ship_lock = Lock()
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Add the package to the Python path of all current and future executors, once per application.

    A package that runs from an archive has already been shipped by ``spark-submit``.
    """
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not PACKAGE_DIR.is_dir():
            return
        buffer = BytesIO()
        with ZipFile(buffer, "w") as archive:
            for module in sorted(PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    module.relative_to(PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = Folder(spark, create_scratch_dir(spark, "code"))
        filename = f"shelfwait-{uuid4().hex}.zip"
        folder.add_bytes(filename, buffer.getvalue())
        sc.addPyFile(folder / filename)
        _shipped_app_ids.add(sc.applicationId)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``df.mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(lambda batches: func(batches), schema)


def find_run_starts(
    table: pa.Table | pa.RecordBatch, key_cols: Sequence[str]
) -> np.ndarray:
    """Return the start index of each run of equal keys. Key columns must be non-null integers."""
    is_start = np.arange(len(table)) == 0
    for name in key_cols:
        values = table[name].to_numpy()
        is_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def rebatch_by_group(batches: Batches, key_cols: Sequence[str]) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key_cols`` into tables so that no group spans two tables.

    A table holds at most one batch plus one group, so many small groups share a single call.
    """
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_start = find_run_starts(batch, key_cols)[-1]
        if last_start or (
            buffered
            and not buffered[-1]
            .select(key_cols)[-1:]
            .equals(batch.select(key_cols)[:1])
        ):
            yield pa.Table.from_batches([*buffered, batch[:last_start]])
            buffered = []
        buffered.append(batch[last_start:])
    if buffered:
        yield pa.Table.from_batches(buffered)
