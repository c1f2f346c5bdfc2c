"""Export staff reports as sheets of sorted rows with column headers, in CSV or Parquet."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwait.distributed.ordering import SLICE_COL
from shelfwait.distributed.skew import is_broadcastable, get_shuffle_partitions
from shelfwait.functions.evaluation import with_pushdown_barrier
from shelfwait.session import run_concurrently
from shelfwait.storage.folder import Folder

SHEET_COLUMN = "sheet"

# RFC 4180 quoting without whitespace trimming, so that every non-empty string round-trips.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Supported file formats and their options. Parquet preserves types and empty strings.
FILE_FORMATS = {"csv": CSV_OPTIONS, "parquet": {}}

# Multiline CSV files are not splittable, and spreadsheet row limits are only slightly higher.
MAX_ROWS_PER_FILE = 1_000_000


@dataclass(frozen=True)
class Workbook:
    """A report stored as a directory with one ``sheet=<name>`` partition per sheet.

    Attributes:
        name: the name of the published output.
        sheets: all sheet names, including sheets that may be empty.
        rows: the report data, with each row's sheet in the ``sheet`` column. If it already has
            range slices over ``order`` and ``labels``, the global sort is skipped.
        order: the sort order within each sheet.
        labels: column names mapped to their headers, in output order.
    """

    name: str
    sheets: Sequence[str]
    rows: DataFrame
    order: Sequence[Column]
    labels: Mapping[str, str]

    def write(self, path: str, file_format: str = "csv") -> None:
        """Write all sheets in one sorted pass. Within a sheet, filename order matches row order."""
        spark = self.rows.sparkSession
        options = _get_format_options(file_format)
        columns = [F.col(name).alias(label) for name, label in self.labels.items()]
        (
            self._in_order()
            .select(SHEET_COLUMN, *columns)
            .write.partitionBy(SHEET_COLUMN)
            .save(path, file_format, **options, maxRecordsPerFile=MAX_ROWS_PER_FILE)
        )
        folder = Folder(spark, path)
        missing_partitions = {
            f"{SHEET_COLUMN}={sheet}" for sheet in self.sheets
        }.difference(folder.names())
        empty_df = self.rows.select(*columns).filter(F.lit(False))
        run_concurrently(
            spark,
            lambda name: empty_df.write.save(folder / name, file_format, **options),
            missing_partitions,
        )

    def read(self, path: str, file_format: str = "csv") -> DataFrame:
        """Read the written sheets back with the report's original column names and types."""
        schema = (
            self.rows.select(*self.labels, SHEET_COLUMN)
            .toDF(*self.labels.values(), SHEET_COLUMN)
            .schema
        )
        reader = self.rows.sparkSession.read.options(
            **_get_format_options(file_format), multiLine=True
        )
        sheets_df = reader.load(path, file_format, schema).toDF(
            *self.labels, SHEET_COLUMN
        )
        return sheets_df.select(SHEET_COLUMN, *self.labels)

    def _in_order(self) -> DataFrame:
        # Break ties on the output columns so reruns are deterministic and skewed keys can be split.
        sort_cols = (SHEET_COLUMN, *self.order, *self.labels)
        if SLICE_COL not in self.rows.columns:
            return self.rows.orderBy(*sort_cols)
        if is_broadcastable(self.rows):
            partitioned_df = self.rows.coalesce(1)
        else:
            num_partitions = get_shuffle_partitions(self.rows.sparkSession)
            partitioned_df = self.rows.repartitionById(
                num_partitions, F.least(F.col(SLICE_COL), F.lit(num_partitions - 1))
            )
        # Without the barrier, a constant sheet column would be optimized out of the sort order. The
        # writer would then add its own sort by sheet, replacing this one.
        return partitioned_df.withColumn(
            SHEET_COLUMN, with_pushdown_barrier(F.col(SHEET_COLUMN))
        ).sortWithinPartitions(*sort_cols)


def _get_format_options(file_format: str) -> Mapping[str, object]:
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"sheets are written as {' or '.join(FILE_FORMATS)}, not {file_format!r}"
        )
    return FILE_FORMATS[file_format]
