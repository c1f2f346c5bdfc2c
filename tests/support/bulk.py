"""Generate large, uniform synthetic test tables with Spark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwait.functions.times import timestamp_ntz_literal
from shelfwait.sources.catalog import Catalog
from shelfwait.sources.schemas import SCHEMAS
from tests.support.library import RECENT_TIMESTAMP

# ID offsets: title n has copy n + COPY_IDS and is requested by patron n + PATRON_IDS.
COPY_IDS, PATRON_IDS = 10**9, 2 * 10**9


def generate_holds(spark: SparkSession, num_titles: int) -> DataFrame:
    """Generate one standard hold for each of the first ``num_titles`` titles."""
    title_id = F.col("id")
    now = timestamp_ntz_literal(RECENT_TIMESTAMP)
    return _generate_table(
        spark,
        "holds",
        num_titles,
        title_id,
        title_id,
        title_id + PATRON_IDS,
        now,
        0,
        "an",
        False,
        False,
        False,
    )


def generate_catalog(spark: SparkSession, num_titles: int) -> Catalog:
    """Generate ``num_titles`` books, each with one available copy, one patron and no holds."""
    title_id = F.col("id")
    now = timestamp_ntz_literal(RECENT_TIMESTAMP)
    item_metadata_df = _generate_table(
        spark, "record_metadata", num_titles, title_id + COPY_IDS, "i"
    )
    tables = {name: _generate_table(spark, name, 0) for name in SCHEMAS} | {
        "record_metadata": _generate_table(
            spark, "record_metadata", num_titles, title_id, "b"
        ).union(item_metadata_df),
        "patron_record": _generate_table(
            spark, "patron_record", num_titles, title_id + PATRON_IDS, 0
        ),
        "bib_record": _generate_table(
            spark, "bib_record", num_titles, title_id, "a", now
        ),
        "item_record": _generate_table(
            spark, "item_record", num_titles, title_id + COPY_IDS, "-"
        ),
        "record_link": _generate_table(
            spark, "record_link", num_titles, title_id, title_id + COPY_IDS, "bib_item"
        ),
    }
    return Catalog(spark, tables.__getitem__)


def _generate_table(
    spark: SparkSession,
    table_name: str,
    num_rows: int,
    *leading_values: Column | object,
) -> DataFrame:
    values = dict(zip(SCHEMAS[table_name].names, leading_values, strict=False))
    return spark.range(num_rows).select(
        *[
            F.lit(values.get(f.name)).cast(f.dataType).alias(f.name)
            for f in SCHEMAS[table_name]
        ]
    )
