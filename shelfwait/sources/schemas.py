"""Declared schemas for the twelve source tables, and schema validation for incoming data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    NullType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from shelfwait.functions.times import EPOCH, timestamp_ntz_literal

ID = LongType()
INT = IntegerType()
STRING = StringType()
BOOLEAN = BooleanType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_struct_type(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


SCHEMAS = {
    "holds": build_struct_type(
        id=ID,
        record_id=ID,
        patron_record_id=ID,
        placed_gmt=TIMESTAMP_NTZ,
        delay_days=INT,
        pickup_location_code=STRING,
        is_ir=BOOLEAN,
        is_ill=BOOLEAN,
        is_frozen=BOOLEAN,
    ),
    "record_metadata": build_struct_type(
        id=ID,
        record_type_code=STRING,
        record_num=ID,
        record_last_updated_gmt=TIMESTAMP_NTZ,
    ),
    "patron_record": build_struct_type(
        record_id=ID,
        ptype_code=INT,
        home_library_code=STRING,
        expiration_date_gmt=TIMESTAMP_NTZ,
        block_until_date_gmt=TIMESTAMP_NTZ,
        owed_amt=DecimalType(30, 6),
        activity_gmt=TIMESTAMP_NTZ,
    ),
    "bib_record": build_struct_type(
        record_id=ID,
        bcode2=STRING,
        cataloging_date_gmt=TIMESTAMP_NTZ,
        bib_property=build_struct_type(
            publish_year=INT,
            best_title=STRING,
            best_title_norm=STRING,
            best_author=STRING,
            best_author_norm=STRING,
        ),
        locations=ArrayType(build_struct_type(display_order=INT, location_code=STRING)),
    ),
    "item_record": build_struct_type(
        record_id=ID,
        item_status_code=STRING,
        itype_code_num=INT,
        is_suppressed=BOOLEAN,
        item_property=build_struct_type(call_number_norm=STRING),
    ),
    "record_link": build_struct_type(
        parent_record_id=ID, child_record_id=ID, link_type=STRING, display_order=INT
    ),
    "checkout": build_struct_type(item_record_id=ID, due_gmt=TIMESTAMP_NTZ),
    "order_record": build_struct_type(
        record_id=ID,
        order_status_code=STRING,
        cmf_lines=ArrayType(build_struct_type(location_code=STRING, copies=INT)),
        received_ids=ArrayType(ID),
    ),
    "varfield": build_struct_type(
        record_id=ID, varfield_type_code=STRING, occ_num=INT, field_content=STRING
    ),
    "phrase_entry": build_struct_type(
        record_id=ID, index_tag=STRING, occurrence=INT, index_entry=STRING
    ),
    "material_property": build_struct_type(
        code=STRING, material_name=STRING, user_label=STRING
    ),
    "branch_location": build_struct_type(
        code=STRING, branch_code_num=INT, is_public=BOOLEAN, branch_name=STRING
    ),
}

# Optional tables stored alongside the snapshot, required only by the jobs that use them.
OPTIONAL_SCHEMAS = {
    "item_location": build_struct_type(item_record_id=ID, location_code=STRING)
}

DECLARED_SCHEMAS = SCHEMAS | OPTIONAL_SCHEMAS

# Integer types, ordered from narrowest to widest.
_INTEGER_TYPES = [ByteType(), ShortType(), INT, ID]


class SchemaMismatchError(ValueError):
    """A source table or column is missing, or a column has an incompatible type."""


def conform_table(df: DataFrame, table: str, time_zone: str = "UTC") -> DataFrame:
    """Select the declared columns of ``table`` from ``df`` and cast them to the declared types.

    Only lossless conversions are applied: numeric types are widened, and timezone-aware timestamps
    become wall-clock times in ``time_zone``. Undeclared columns are dropped.

    Raises:
        SchemaMismatchError: If a column is missing or has an incompatible type. The message names
            the table and column.
    """
    return conform_to_schema(df, DECLARED_SCHEMAS[table], table, time_zone)


def conform_to_schema(
    df: DataFrame, schema: StructType, table: str, time_zone: str
) -> DataFrame:
    """Like :func:`conform_table`, but for any ``schema``. ``table`` is used in error messages."""
    if df.schema == schema:
        return df
    return df.select(*_conform_fields(df, df.schema, schema, table, time_zone))


def _conform_fields(
    parent: DataFrame | Column,
    actual: StructType,
    expected: StructType,
    path: str,
    time_zone: str,
) -> list[Column]:
    columns = []
    for field in expected:
        name = field.name
        if name not in actual.names:
            raise SchemaMismatchError(f"column {path}.{name} is missing")
        data_types = actual[name].dataType, field.dataType
        columns.append(
            _conform_value(
                parent[name], *data_types, f"{path}.{name}", time_zone
            ).alias(name)
        )
    return columns


def _conform_value(
    value: Column, actual: DataType, expected: DataType, path: str, time_zone: str
) -> Column:
    if actual == expected:
        return value
    match actual, expected:
        case StructType(), StructType():
            fields = _conform_fields(value, actual, expected, path, time_zone)
            return F.when(value.isNotNull(), F.struct(*fields))
        case ArrayType(), ArrayType():
            element_types = actual.elementType, expected.elementType
            return F.transform(
                value, lambda x: _conform_value(x, *element_types, path, time_zone)
            )
        case TimestampType(), TimestampNTZType():
            utc_time = timestamp_ntz_literal(EPOCH) + F.unix_micros(value) * F.expr(
                "INTERVAL 1 MICROSECOND"
            )
            return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_time)
    if not _can_widen(actual, expected):
        raise SchemaMismatchError(
            f"column {path} is {actual.simpleString()}, not {expected.simpleString()}"
        )
    return value.cast(expected)


def _can_widen(actual: DataType, expected: DataType) -> bool:
    if actual in _INTEGER_TYPES and expected in _INTEGER_TYPES:
        return _INTEGER_TYPES.index(actual) <= _INTEGER_TYPES.index(expected)
    if isinstance(actual, DecimalType) and isinstance(expected, DecimalType):
        integer_digits_fit = (
            actual.precision - actual.scale <= expected.precision - expected.scale
        )
        return integer_digits_fit and actual.scale <= expected.scale
    return isinstance(actual, NullType)
