"""Validate a raw export of the 23 relations: ``row_id`` plus one struct column per relation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from shelfwait.distributed.key_filter import KeyFilter
from shelfwait.distributed.skew import is_broadcastable, salted_join
from shelfwait.sources.schemas import (
    BOOLEAN,
    ID,
    INT,
    SCHEMAS,
    STRING,
    TIMESTAMP_NTZ,
    build_struct_type,
)
from shelfwait.storage.scratch import materialize, materialize_partitioned

EXPORT_TABLE = "source_export"

MERGED = "merged"
LOSSLESS_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}


@dataclass(frozen=True)
class Relation:
    """A relation in the source system, keyed by the first field of its ``schema``.

    Attributes:
        table: Target table, where each source row becomes a row, a struct or an array element.
            ``None`` for a lookup relation that only provides a name for its parent rows.
        single: Whether the key is expected to be unique.
        owner: The parent ``relation.field`` that the key references as a foreign key.
    """

    table: str | None
    schema: StructType
    single: bool = False
    owner: str | None = None

    @property
    def is_checked(self) -> bool:
        """Whether the relation has a uniqueness or foreign key constraint."""
        return self.single or self.owner is not None


def _whole(table: str, single: bool = False) -> Relation:
    return Relation(table, SCHEMAS[table], single)


def _records(
    table: str | None, parent: str | None = None, **fields: DataType
) -> Relation:
    return Relation(table, build_struct_type(**fields), True, parent)


def _build_list_relation(
    table: str, parent: str | None = None, **fields: DataType
) -> Relation:
    return Relation(table, build_struct_type(**fields), False, parent)


RELATIONS = {
    "hold": _whole("holds", single=True),
    "record_metadata": _whole("record_metadata", single=True),
    "patron_record": _whole("patron_record", single=True),
    "bib_record": _records(
        "bib_record", record_id=ID, bcode2=STRING, cataloging_date_gmt=TIMESTAMP_NTZ
    ),
    "bib_record_property": _records(
        "bib_record",
        "bib_record.record_id",
        bib_record_id=ID,
        publish_year=INT,
        best_title=STRING,
        best_title_norm=STRING,
        best_author=STRING,
        best_author_norm=STRING,
    ),
    "bib_record_location": _build_list_relation(
        "bib_record",
        "bib_record.record_id",
        bib_record_id=ID,
        display_order=INT,
        location_code=STRING,
    ),
    "item_record": _records(
        "item_record",
        record_id=ID,
        item_status_code=STRING,
        itype_code_num=INT,
        is_suppressed=BOOLEAN,
    ),
    "item_record_property": _records(
        "item_record",
        "item_record.record_id",
        item_record_id=ID,
        call_number_norm=STRING,
    ),
    "bib_record_item_record_link": _build_list_relation(
        "record_link", bib_record_id=ID, item_record_id=ID, items_display_order=INT
    ),
    "bib_record_volume_record_link": _build_list_relation(
        "record_link", bib_record_id=ID, volume_record_id=ID
    ),
    "volume_record_item_record_link": _build_list_relation(
        "record_link", volume_record_id=ID, item_record_id=ID
    ),
    "bib_record_order_record_link": _build_list_relation(
        "record_link", bib_record_id=ID, order_record_id=ID
    ),
    "checkout": _whole("checkout"),
    "order_record": _records("order_record", record_id=ID, order_status_code=STRING),
    "order_record_cmf": _build_list_relation(
        "order_record",
        "order_record.record_id",
        order_record_id=ID,
        location_code=STRING,
        copies=INT,
    ),
    "order_record_received": _build_list_relation(
        "order_record", "order_record.record_id", order_record_id=ID, id=ID
    ),
    "varfield": _whole("varfield"),
    "phrase_entry": _whole("phrase_entry"),
    "material_property": _records("material_property", code=STRING, id=ID),
    "material_property_name": _records(
        None, "material_property.id", material_property_id=ID, name=STRING
    ),
    "user_defined_bcode2_myuser": _records(
        None, "material_property.code", code=STRING, name=STRING
    ),
    "location": _records(
        "branch_location", code=STRING, branch_code_num=INT, is_public=BOOLEAN
    ),
    "branch": _records(None, "location.branch_code_num", code_num=INT, name=STRING),
}

EXPORT_SCHEMA = build_struct_type(
    row_id=ID, **{name: relation.schema for name, relation in RELATIONS.items()}
)


def select_relation_rows(export_df: DataFrame, name: str) -> DataFrame:
    """Return ``row_id`` and the flattened fields of all exported rows of one relation."""
    return export_df.filter(F.isnotnull(name)).select("row_id", f"{name}.*")


class ValidatedExport:
    """An export split into accepted and excluded rows.

    A single pass counts the rows and materializes them partitioned by relation, so reading one
    relation does not scan the other 22. Validation shuffles only keys and row hashes. Full rows
    are shuffled only if they pass a prefilter on the excluded row IDs.

    Attributes:
        row_counts: Number of exported rows per relation.
        set_aside: ``row_id``, ``relation`` and ``reason`` of each excluded row. The reason is
            ``merged`` for a duplicate in a relation with a unique key, or a rejection reason:
            ``null_key``, ``null_child``, ``conflicting_rows`` or ``no_owner``.
        rejected: Excluded rows other than merged duplicates, with their ``content`` as JSON.
    """

    def __init__(self, export_df: DataFrame) -> None:
        self._by_relation, self.row_counts = _partition_by_relation(export_df)
        self.set_aside = materialize(
            _find_excluded_rows(self._by_relation), "set-aside"
        )
        self._suspects = KeyFilter(self.set_aside.select("row_id"))
        candidates_df = self._suspects.sift(export_df, "row_id")
        json_columns = [
            F.when(F.col("relation") == name, F.to_json(name, LOSSLESS_JSON_OPTIONS))
            for name in RELATIONS
        ]
        self.rejected = (
            self.set_aside.filter(F.col("reason") != MERGED)
            .join(candidates_df, "row_id")
            .select(*self.set_aside.columns, F.coalesce(*json_columns).alias("content"))
        )

    def exported(self, name: str, _partition_column: str | None = None) -> DataFrame:
        """Return ``row_id`` and the fields of a relation's rows, including excluded rows."""
        return select_relation_rows(
            self._by_relation.filter(F.col("relation") == name), name
        )

    def accepted(self, name: str, _partition_column: str | None = None) -> DataFrame:
        """Return a relation's accepted rows, without ``row_id``."""
        excluded_df = self.set_aside.filter(F.col("relation") == name)
        return self._suspects.without(self.exported(name), excluded_df, "row_id").drop(
            "row_id"
        )


def _partition_by_relation(export_df: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Materialize the rows and their summaries by relation, and return them with row counts.

    A row that populates several relations is written to the partition of each one.
    """
    observation = Observation()
    observed_df = export_df.observe(
        observation, *[F.count(name).alias(name) for name in RELATIONS]
    )
    df = observed_df.select(
        "*", F.inline(F.array_compact(F.array(*map(_build_row_summary, RELATIONS))))
    )
    return (
        materialize_partitioned(df, "relations", "relation", len(RELATIONS)),
        observation.get,
    )


def _find_excluded_rows(df: DataFrame) -> DataFrame:
    constrained_relations = [
        name for name, relation in RELATIONS.items() if relation.is_checked
    ]
    well_formed_df = df.filter(
        F.col("relation").isin(constrained_relations) & F.isnull("flaw")
    )
    violations_df = materialize(
        _find_invalid_or_duplicate_keys(well_formed_df), "faulty-keys"
    )
    hot_keys = {} if is_broadcastable(violations_df) else None
    flagged_df = salted_join(
        well_formed_df,
        violations_df,
        ["relation", "key"],
        spread_by="row_id",
        hot=hot_keys,
    )
    return (
        flagged_df.filter(
            F.isnotnull("fault") | (F.col("row_id") != F.col("first_row"))
        )
        .select(
            "row_id", "relation", F.coalesce("fault", F.lit(MERGED)).alias("reason")
        )
        .union(df.dropna(subset="flaw").select("row_id", "relation", "flaw"))
    )


def _build_row_summary(name: str) -> Column:
    """Build a struct of the values needed to validate a row, with one schema for all relations."""
    relation = RELATIONS[name]
    fields = [F.col(name)[field] for field in relation.schema.names]
    key, child_key = fields[:2]
    is_link = relation.table == "record_link"
    null_error = F.when(key.isNull(), "null_key").when(
        child_key.isNull() & is_link, "null_child"
    )
    # The values in this row that child rows may reference as foreign keys.
    referenced_fields = sorted(
        {child.owner for child in RELATIONS.values() if child.owner}
    )
    parent_keys = [
        F.struct(F.lit(field).alias("owner"), F.col(field).cast("string").alias("key"))
        for field in referenced_fields
        if field.startswith(f"{name}.")
    ]
    # xxhash64 skips nulls, so include null flags to capture their positions.
    row_hash = F.xxhash64(*map(F.isnull, fields), *fields)
    summary = F.struct(
        F.lit(name).alias("relation"),
        (key if relation.is_checked else F.lit(None)).cast("string").alias("key"),
        null_error.alias("flaw"),
        F.array(*parent_keys)
        .cast("array<struct<owner: string, key: string>>")
        .alias("offers"),
        (row_hash if relation.single else F.lit(None).cast("long")).alias("digest"),
    )
    return F.when(F.isnotnull(name), summary)


def _find_invalid_or_duplicate_keys(df: DataFrame) -> DataFrame:
    """Return keys whose rows are all rejected with a ``fault`` or deduplicated to ``first_row``."""
    requires_unique_key = F.col("relation").isin(
        [name for name, relation in RELATIONS.items() if relation.single]
    )
    parents = {
        name: relation.owner for name, relation in RELATIONS.items() if relation.owner
    }
    parent = F.map_from_arrays(F.lit([*parents]), F.lit([*parents.values()]))[
        F.col("relation")
    ]
    key_stats_df = df.groupBy("relation", "key").agg(
        F.min("row_id").alias("first_row"),
        (requires_unique_key & (F.count("*") > 1)).alias("is_repeated"),
        (requires_unique_key & (F.min("digest") != F.max("digest"))).alias("conflicts"),
        F.first("offers").alias("offers"),
    )
    is_relevant = F.col("is_repeated") | parent.isNotNull() | (F.size("offers") > 0)
    keys_df = materialize(key_stats_df.filter(is_relevant), "keys")
    parent_keys_df = keys_df.filter("NOT conflicts").select(
        F.inline("offers"), F.lit(True).alias("is_owned")
    )
    is_orphan = F.isnotnull("owner") & F.isnull("is_owned")
    rejection_reason = F.when(F.col("conflicts"), "conflicting_rows").when(
        is_orphan, "no_owner"
    )
    return (
        keys_df.withColumn("owner", parent)
        .filter("is_repeated OR owner IS NOT NULL")
        .join(parent_keys_df.distinct(), ["owner", "key"], "left")
        .filter(F.col("is_repeated") | is_orphan)
        .select("relation", "key", "first_row", rejection_reason.alias("fault"))
    )
