"""Data quality jobs that detect source rows the reports would silently drop."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwait.operators.joins import join_patron, join_pickup, join_record
from shelfwait.policy import BIB_ITEM, BIB_ORDER, VOLUME_ITEM
from shelfwait.session import create_literal_df, run_concurrently
from shelfwait.sources.catalog import (
    Catalog,
    Source,
    open_catalog,
    open_validated_catalog,
)
from shelfwait.storage.publication import Publication
from shelfwait.storage.scratch import create_scratch_dir

ACCEPTED_OUTPUT = "accepted_holds"
QUARANTINE_OUTPUT = "quarantined_holds"


class ForeignKey(NamedTuple):
    """A foreign key from ``table.column`` to the first column of the ``target`` table."""

    name: str
    table: str
    column: str
    target: str
    link_types: tuple[str, ...] = ()


FOREIGN_KEYS = (
    ForeignKey("hold_record", "holds", "record_id", "record_metadata"),
    ForeignKey("hold_patron", "holds", "patron_record_id", "patron_record"),
    ForeignKey("hold_pickup", "holds", "pickup_location_code", "branch_location"),
    ForeignKey("link_parent", "record_link", "parent_record_id", "record_metadata"),
    ForeignKey(
        "link_item",
        "record_link",
        "child_record_id",
        "item_record",
        (BIB_ITEM, VOLUME_ITEM),
    ),
    ForeignKey(
        "link_order", "record_link", "child_record_id", "order_record", (BIB_ORDER,)
    ),
    ForeignKey("checkout_item", "checkout", "item_record_id", "item_record"),
    ForeignKey("varfield_record", "varfield", "record_id", "record_metadata"),
    ForeignKey("phrase_record", "phrase_entry", "record_id", "record_metadata"),
    ForeignKey("bib_metadata", "bib_record", "record_id", "record_metadata"),
    ForeignKey("bib_material", "bib_record", "bcode2", "material_property"),
)


def orphan_references(spark: SparkSession, source: Source) -> DataFrame:
    """Audit referential integrity by counting null and orphaned values for each foreign key.

    Referencing rows are pre-aggregated by value, and each target table is read once.
    """
    catalog = open_catalog(spark, source)
    target_tables = dict.fromkeys(fk.target for fk in FOREIGN_KEYS)
    value_counts = reduce(
        DataFrame.union,
        (_check_foreign_key_values(catalog, target) for target in target_tables),
    )
    reference_names = create_literal_df(
        spark, reference_name=[fk.name for fk in FOREIGN_KEYS]
    )
    row_count = F.col("count")
    is_orphaned = F.col("orphaned")
    return (
        value_counts.unionByName(reference_names, allowMissingColumns=True)
        .groupBy("reference_name")
        .agg(
            F.sum(row_count).alias("checked_rows"),
            F.sum(F.when(F.col("is_null"), row_count)).alias("null_rows"),
            F.sum(F.when(is_orphaned, row_count)).alias("orphan_rows"),
            F.count_if(is_orphaned).alias("orphan_values"),
        )
        .fillna(0)
    )


def _check_foreign_key_values(catalog: Catalog, target: str) -> DataFrame:
    """Count rows per foreign key value referencing ``target``, flagging nulls and orphans."""

    def select_fk_values(fk: ForeignKey) -> DataFrame:
        df = catalog.links(*fk.link_types) if fk.link_types else catalog[fk.table]
        return df.select(F.lit(fk.name), fk.column).toDF("reference_name", "value")

    fk_value_dfs = (select_fk_values(fk) for fk in FOREIGN_KEYS if fk.target == target)
    return (
        reduce(DataFrame.union, fk_value_dfs)
        .groupBy("reference_name", "value")
        .count()
        .join(
            _select_keys_with_marker(catalog, target, "value", "found"), "value", "left"
        )
        .select(
            "reference_name",
            "count",
            F.isnull("value").alias("is_null"),
            (F.isnotnull("value") & F.isnull("found")).alias("orphaned"),
        )
    )


def hold_quarantine(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Write valid holds to an accepted table and quarantine those with missing or invalid values.

    Both tables are replaced atomically, and only if their row counts reconcile with the input.
    Returns the failed checks for each quarantined hold.
    """
    catalog = open_validated_catalog(
        spark, source, "holds", "record_metadata", "patron_record", "branch_location"
    )
    holds = catalog["holds"]
    with Publication(
        spark, output_dir or create_scratch_dir(spark, "quarantine")
    ).publish() as draft:
        quarantined_df = draft.write_table(
            QUARANTINE_OUTPUT, _find_invalid_holds(catalog)
        )
        accepted_df = draft.write_table(
            ACCEPTED_OUTPUT, holds.join(quarantined_df, "id", "left_anti")
        )
        accepted_count, quarantined_count, input_count = run_concurrently(
            spark, lambda df: df.count(), (accepted_df, quarantined_df, holds)
        )
        if accepted_count + quarantined_count != input_count:
            raise ValueError(
                f"{accepted_count} accepted and {quarantined_count} quarantined, but {input_count} arrived"
            )
    return quarantined_df.select("id", "faults", "fault_count")


def _find_invalid_holds(catalog: Catalog) -> DataFrame:
    holds = catalog["holds"]
    records = _select_keys_with_marker(
        catalog, "record_metadata", "record_id", "has_record"
    )
    patrons = _select_keys_with_marker(
        catalog, "patron_record", "patron_record_id", "has_patron"
    )
    joined_df = join_patron(
        join_record(holds, records, catalog, "left"), patrons, catalog, "left"
    )
    checks = {
        "no_record": F.isnull("has_record"),
        "no_patron": F.isnull("has_patron"),
        "no_time": F.isnull("placed_gmt"),
        "bad_delay": F.isnull("delay_days") | (F.col("delay_days") < 0),
        "bad_pickup": F.isnull("code"),
        "null_flag": F.isnull("is_ir") | F.isnull("is_ill") | F.isnull("is_frozen"),
    }
    faults = F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in checks.items()]
    )
    fault_count = sum(condition.cast("int") for condition in checks.values())
    return (
        join_pickup(joined_df, catalog)
        .select(
            *holds.columns, faults.alias("faults"), fault_count.alias("fault_count")
        )
        .filter("fault_count > 0")
    )


def _select_keys_with_marker(
    catalog: Catalog, table: str, key_alias: str, marker_col: str
) -> DataFrame:
    """Select a table's key plus a marker column that is null for unmatched outer join rows."""
    return catalog[table].select(
        catalog[table][0].alias(key_alias), F.lit(True).alias(marker_col)
    )
