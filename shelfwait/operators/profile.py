"""Profile a set of tables by column or by key."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BooleanType,
    IntegralType,
    StructField,
    TimestampNTZType,
)

from shelfwait.session import create_literal_df

VALUE_SLOT_TYPES = {"number": "bigint", "time": "timestamp_ntz", "text": "string"}

# The human-readable column that staff use to identify a row, for tables that have one.
LABEL_COLUMNS = {
    "bib_record": "bib_property.best_title",
    "item_record": "item_property.call_number_norm",
    "material_property": "material_name",
    "branch_location": "branch_name",
}


def profile_keys(table: str, df: DataFrame) -> DataFrame:
    """Return the row count, nested row count and label per value of a table's first column."""
    key = F.col(df.columns[0]).cast("string").alias("row_key")
    return df.groupBy(F.lit(table).alias("table_name"), key).agg(
        F.count("*").alias("row_count"),
        F.sum(_count_nested_rows(df)).alias("side_rows"),
        (
            F.max(LABEL_COLUMNS[table])
            if table in LABEL_COLUMNS
            else F.lit(None).cast("string")
        ).alias("label"),
    )


def count_with_nested_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count rows plus nested rows for each non-empty table, without shuffling row keys."""
    row_counts = (
        df.select(
            F.lit(table).alias("table_name"), (1 + _count_nested_rows(df)).alias("rows")
        )
        for table, df in tables.items()
    )
    return dict(
        reduce(DataFrame.union, row_counts).groupBy("table_name").sum("rows").collect()
    )


def profile_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and exact distinct counts per column.

    Arrays and structs get no distinct count. All cells go through one two-stage aggregation, so
    each table is scanned once.
    """
    fields = [(table, field) for table, df in tables.items() for field in df.schema]

    def unpivot_table(table: str) -> DataFrame:
        cells = [
            _encode_cell(i, field)
            for i, (field_table, field) in enumerate(fields)
            if field_table == table
        ]
        return tables[table].select(F.inline(F.array(*cells)))

    counts = (
        reduce(DataFrame.union, map(unpivot_table, tables))
        .groupBy("column", *VALUE_SLOT_TYPES)
        .count()
        .withColumn("is_null", F.isnull("number") & F.isnull("time") & F.isnull("text"))
        .groupBy("column")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.col("is_null"), F.col("count"))).alias("null_count"),
            F.count_if(~F.col("is_null")).alias("distinct_count"),
        )
    )
    column_metadata = create_literal_df(
        spark,
        column=range(len(fields)),
        table_name=[table for table, _ in fields],
        column_name=[field.name for _, field in fields],
        plain=[_is_atomic(field) for _, field in fields],
    )
    return (
        column_metadata.join(counts, "column", "left")
        .fillna(0)
        .withColumn("distinct_count", F.when(F.col("plain"), F.col("distinct_count")))
        .drop("column", "plain")
    )


def _count_nested_rows(df: DataFrame) -> Column:
    """Count the non-null structs plus the array elements in each row."""
    counts = (
        (
            F.zeroifnull(F.array_size(field.name))
            if isinstance(field.dataType, ArrayType)
            else F.isnotnull(field.name).cast("int")
        )
        for field in df.schema
        if not _is_atomic(field)
    )
    return sum(counts, F.lit(0))


def _is_atomic(field: StructField) -> bool:
    return isinstance(field.dataType, AtomicType)


def _encode_cell(column_index: int, field: StructField) -> Column:
    """Encode a value in a struct schema shared by all columns, using a compact, lossless slot."""
    value = F.col(field.name)
    if isinstance(field.dataType, IntegralType | BooleanType):
        slot_values = {"number": value}
    elif isinstance(field.dataType, TimestampNTZType):
        slot_values = {"time": value}
    elif _is_atomic(field):
        slot_values = {"text": value}
    else:
        slot_values = {"number": F.when(value.isNotNull(), 0)}
    slots = [
        slot_values.get(slot, F.lit(None)).cast(dtype).alias(slot)
        for slot, dtype in VALUE_SLOT_TYPES.items()
    ]
    return F.struct(F.lit(column_index).alias("column"), *slots)
