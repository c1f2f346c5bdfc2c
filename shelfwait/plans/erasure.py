"""Erase expired patrons from a stored snapshot while preserving report counts."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce
from itertools import count
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwait.functions.times import timestamp_ntz_literal
from shelfwait.operators.joins import join_patron
from shelfwait.policy import PATRON
from shelfwait.session import run_steps_concurrently, run_concurrently
from shelfwait.sources.catalog import (
    Catalog,
    Source,
    open_validated_catalog,
    get_table_filename,
)
from shelfwait.sources.schemas import ID, SCHEMAS
from shelfwait.storage.publication import COMMIT_SUFFIX, Draft, Publication
from shelfwait.storage.scratch import create_scratch_dir

# Tables that contain patron data.
PATRON_TABLES = ("holds", "patron_record", "record_metadata")

DEFAULT_CUTOFF = date(2025, 1, 1)

# Anonymous patrons use a reserved id range: one id per possible patron type, plus one for null.
FIRST_ANONYMOUS_ID_KEY = "first_anonymous_id"
ANONYMOUS_ID_COUNT = 2**32 + 1


class IncompleteErasureError(RuntimeError):
    """Erased rows are gone from the current tables but remain in ``folders`` from earlier runs."""

    def __init__(self, folders: list[str]) -> None:
        super().__init__(
            f"clear these folders to finish the erasure: {', '.join(folders)}"
        )
        self.folders = folders


def patron_data_erasure(
    spark: SparkSession,
    source: Source,
    *,
    expired_before: date = DEFAULT_CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Erase patrons whose membership expired before the cutoff from the ``output_dir`` snapshot.

    If no snapshot exists, one is created from the source's holds, patrons and record metadata.
    The source is never modified. Expired patrons' patron and metadata rows are deleted, and their
    holds are reassigned to one anonymous patron per patron type, preserving all active hold counts.
    The three tables are validated and then replaced together. If no patrons have expired, the
    snapshot is unchanged.

    Returns one row per stored row, excluding anonymous patrons, with its patron and patron type.

    Raises:
        IncompleteErasureError: if versions from earlier runs remain in ``output_dir``. A run
            deletes only its own output, so the directory's owner must remove those versions.
    """
    store = Publication(
        spark, f"{output_dir or create_scratch_dir(spark, 'erasure')}/patron_snapshot"
    )
    initial_draft = None
    if not store.current():
        catalog = open_validated_catalog(spark, source, *PATRON_TABLES)
        with store.publish() as initial_draft:
            _write_tables(
                spark, initial_draft, {table: catalog[table] for table in PATRON_TABLES}
            )
            initial_draft.notes = {
                FIRST_ANONYMOUS_ID_KEY: _find_unused_id_range_start(catalog)
            }
    if _erase_expired_patrons(spark, store, expired_before) and initial_draft:
        initial_draft.folder.discard()
    if stale_paths := [
        path for path in store.superseded() if not path.endswith(COMMIT_SUFFIX)
    ]:
        raise IncompleteErasureError(stale_paths)
    return _build_inventory(
        _load_stored_catalog(spark, store), store.notes()[FIRST_ANONYMOUS_ID_KEY]
    )


def _erase_expired_patrons(
    spark: SparkSession, store: Publication, expired_before: date
) -> bool:
    """Publish the tables without expired patrons and return whether any were erased."""
    before = _load_stored_catalog(spark, store)
    is_expired = (
        F.col("expiration_date_gmt") < timestamp_ntz_literal(expired_before)
    ).eqNullSafe(True)
    id_offset = F.coalesce(F.col("ptype_code").cast("long") + 2**31 + 1, F.lit(0))
    expired_patrons = (
        before["patron_record"]
        .filter(is_expired)
        .select(
            F.col("record_id").alias("patron_record_id"),
            (store.notes()[FIRST_ANONYMOUS_ID_KEY] + id_offset).alias("anonymous_id"),
            "ptype_code",
        )
    )
    if expired_patrons.isEmpty():
        return False

    updated_holds = join_patron(
        before["holds"], expired_patrons, before, "left"
    ).withColumn("patron_record_id", F.coalesce("anonymous_id", "patron_record_id"))
    is_anonymous = _is_anonymous("record_id", store.notes()[FIRST_ANONYMOUS_ID_KEY])
    existing_anonymous = (
        before["patron_record"].filter(is_anonymous).select("record_id", "ptype_code")
    )
    anonymous_patrons = existing_anonymous.union(
        expired_patrons.select("anonymous_id", "ptype_code")
    ).distinct()
    retained_patrons = before["patron_record"].filter(~is_expired & ~is_anonymous)
    delete_keys = expired_patrons.select("patron_record_id", F.lit(PATRON)).toDF(
        "id", "record_type_code"
    )
    tables = {
        "holds": updated_holds.select(*SCHEMAS["holds"].names),
        "patron_record": retained_patrons.unionByName(
            anonymous_patrons, allowMissingColumns=True
        ),
        "record_metadata": before["record_metadata"].join(
            delete_keys, delete_keys.columns, "left_anti"
        ),
    }
    with store.publish() as draft:
        draft.notes = store.notes()
        _verify_erasure(before, _write_tables(spark, draft, tables), expired_patrons)
    return True


def _verify_erasure(
    before: Catalog, after: Catalog, expired_patrons: DataFrame
) -> None:
    checksum_columns = [
        name for name in SCHEMAS["holds"].names if name != "patron_record_id"
    ]
    checksum_aggs = F.count("*"), F.bit_xor(F.xxhash64(*checksum_columns))
    expected, actual, is_fully_erased = run_steps_concurrently(
        after.spark,
        before["holds"].agg(*checksum_aggs).first,
        after["holds"].agg(*checksum_aggs).first,
        join_patron(after["holds"], expired_patrons, after, "left_semi").isEmpty,
    )
    if expected != actual:
        raise RuntimeError(
            f"the erasure would lose or change holds: {actual[0]} of {expected[0]} are left"
        )
    if not is_fully_erased:
        raise RuntimeError("a hold would still point to an erased patron")


def _find_unused_id_range_start(catalog: Catalog) -> int:
    """Return the start of a negative id range that none of the patron tables use.

    File statistics are usually enough to rule out a match.
    """

    def is_range_unused(first: int, table: str) -> bool:
        id_columns = (field.name for field in SCHEMAS[table] if field.dataType == ID)
        return (
            catalog[table]
            .filter(reduce(or_, (_is_anonymous(name, first) for name in id_columns)))
            .isEmpty()
        )

    starts = count(-2 * ANONYMOUS_ID_COUNT, -ANONYMOUS_ID_COUNT)
    return next(
        first
        for first in starts
        if all(is_range_unused(first, table) for table in PATRON_TABLES)
    )


def _is_anonymous(column: str, first: int) -> Column:
    return F.col(column).between(first, first + ANONYMOUS_ID_COUNT - 1)


def _build_inventory(catalog: Catalog, first_anonymous_id: int) -> DataFrame:
    patrons = catalog["patron_record"]
    patron_types = patrons.selectExpr("record_id AS patron_record_id", "ptype_code")
    is_anonymised = _is_anonymous("patron_record_id", first_anonymous_id).eqNullSafe(
        True
    )

    def to_inventory(
        table: str, df: DataFrame, *extra_columns: Column | str
    ) -> DataFrame:
        row_id = F.col(SCHEMAS[table].names[0]).alias("row_id")
        return df.select(F.lit(table).alias("table_name"), row_id, *extra_columns)

    holds = to_inventory(
        "holds",
        join_patron(catalog["holds"], patron_types, catalog, "left"),
        F.when(~is_anonymised, F.col("patron_record_id")).alias("patron_record_id"),
        is_anonymised.alias("anonymised"),
        "ptype_code",
    )
    retained_patrons = patrons.filter(~_is_anonymous("record_id", first_anonymous_id))
    return holds.unionByName(
        to_inventory("patron_record", retained_patrons, "ptype_code"),
        allowMissingColumns=True,
    ).unionByName(
        to_inventory("record_metadata", catalog["record_metadata"]),
        allowMissingColumns=True,
    )


def _write_tables(
    spark: SparkSession, draft: Draft, tables: Mapping[str, DataFrame]
) -> Catalog:
    written_dfs = run_concurrently(
        spark,
        lambda name: draft.write_table(get_table_filename(name), tables[name]),
        tables,
    )
    return Catalog.of(spark, dict(zip(tables, written_dfs, strict=True)))


def _load_stored_catalog(spark: SparkSession, store: Publication) -> Catalog:
    paths = store.current()
    return Catalog(
        spark,
        lambda name: spark.read.schema(SCHEMAS[name]).parquet(
            paths[get_table_filename(name)]
        ),
    )
