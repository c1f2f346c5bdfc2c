"""Report history: daily snapshots, turnover, report intervals and cumulative demand."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwait.operators.demand import filter_waiting_holds
from shelfwait.operators.timeline import (
    get_listed_targets_by_date,
    build_triage_timeline,
)
from shelfwait.operators.triage import TRIAGE_TABLES
from shelfwait.policy import DEFAULT_REPORT_DATE, REPORTS, RUNNING_POLICY, Policy
from shelfwait.session import run_concurrently
from shelfwait.sources.catalog import Source, open_catalog, open_validated_catalog
from shelfwait.storage.publication import Publication
from shelfwait.storage.scratch import materialize, create_scratch_dir
from shelfwait.storage.tables import BatchedTable

# Default backfill dates: the first day of three months, up to the default report date.
DEFAULT_HISTORY_DATES = (date(2025, 1, 1), date(2025, 2, 1), date(2025, 3, 1))

LISTED_OUTPUT = "listed_targets"
OPEN_INTERVALS = "open"
LISTED_SCHEMA = (
    "report_date date, record_id bigint, report string, count_active_holds bigint, "
    "count_active_copies bigint, count_copies_on_order bigint, aged_holds bigint"
)
INTERVALS_SCHEMA = (
    "record_id bigint, valid_from date, report string, valid_to date, runs int, "
    "peak_active_holds bigint, next_report string"
)
DEMAND_SCHEMA = (
    "record_id bigint, hold_count bigint, oldest_placed timestamp_ntz, "
    "newest_placed timestamp_ntz, batches int"
)


def report_history_backfill(
    spark: SparkSession,
    source: Source,
    *,
    report_dates: Sequence[date] = DEFAULT_HISTORY_DATES,
    redo: bool = False,
    policy: Policy = RUNNING_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill each report's targets for past dates, using the holds placed before each date.

    Each date is a separately committed partition. Existing dates are skipped, so an interrupted
    backfill resumes where it stopped; ``redo`` recomputes them. The source is read once regardless
    of how many dates are missing. Returns the history for all ``report_dates``.
    """
    output_dir = output_dir or create_scratch_dir(spark, "history")
    snapshots = _backfill(spark, source, report_dates, policy, output_dir, redo=redo)
    return reduce(DataFrame.union, snapshots.values())


def daily_list_turnover(
    spark: SparkSession,
    source: Source,
    *,
    first_date: date | None = None,
    last_date: date = DEFAULT_REPORT_DATE,
    policy: Policy = RUNNING_POLICY,
) -> DataFrame:
    """Compute daily turnover of the three reports by material type, from currently open holds.

    Each day's reports use the holds placed before that day. Returns one row per day, report and
    material type found on any target, with the number of listed ``targets``, how many entered and
    left since the previous day, and their hold and copy totals. The range defaults to 365 days.
    The source is read once for the whole range.
    """
    first_date = first_date or last_date - timedelta(days=364)
    num_days = (last_date - first_date).days + 1
    if num_days < 1:
        raise ValueError(f"the first date, {first_date}, is after the last")
    days = [first_date + timedelta(days=n) for n in range(-1, num_days)]
    catalog = open_catalog(spark, source)

    record_window = Window.partitionBy("record_id").orderBy("step")
    report = F.col("report")
    metrics = {
        "targets": F.lit(1),
        "active_holds": F.col("count_active_holds"),
        "active_copies": F.col("count_active_copies"),
        "aged_holds": F.col("aged_holds"),
    }
    # Each interval emits a positive delta on its first day and a negative delta after its last.
    boundaries = F.posexplode(F.array("step", "until")).alias("is_over", "day")
    deltas = (
        build_triage_timeline(catalog, days, policy)
        .withColumn("enters", ~report.eqNullSafe(F.lag(report).over(record_window)))
        .withColumn("leaves", ~report.eqNullSafe(F.lead(report).over(record_window)))
        .select("*", boundaries)
        .groupBy("bcode2", "report", "day")
        .agg(
            F.count_if(F.expr("enters AND is_over = 0")).alias("targets_entered"),
            F.count_if(F.expr("leaves AND is_over = 1")).alias("targets_left"),
            *[
                F.sum((1 - 2 * F.col("is_over")) * value).alias(n)
                for n, value in metrics.items()
            ],
        )
    )
    deltas = materialize(deltas, "turnover")
    date_spine = (
        deltas.select("bcode2")
        .distinct()
        .withColumn("report", F.explode(F.lit(list(REPORTS))))
        .withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(num_days))))
    )
    cumulative_window = Window.partitionBy("bcode2", "report").orderBy("day")
    return (
        date_spine.join(deltas, date_spine.columns, "left")
        .fillna(0)
        .withColumns({name: F.sum(name).over(cumulative_window) for name in metrics})
        .filter("day > 0")
        .select(
            F.date_add(F.lit(days[0]), "day").alias("report_date"),
            "bcode2",
            "report",
            "targets",
            "targets_entered",
            "targets_left",
            "active_holds",
            "active_copies",
            "aged_holds",
        )
    )


def report_spells_merge(
    spark: SparkSession,
    source: Source,
    *,
    report_dates: Sequence[date] = DEFAULT_HISTORY_DATES,
    policy: Policy = RUNNING_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge each date's snapshot into an SCD Type 2 table of when targets entered and left reports.

    An interval covers consecutive report dates on the same report. ``valid_to`` is the first report
    date after the interval, or null while it is open. Returns the full table.
    """
    output_dir = output_dir or create_scratch_dir(spark, "history")
    history = IntervalHistory(spark, f"{output_dir}/spells")
    for day, snapshot in _backfill(
        spark, source, report_dates, policy, output_dir
    ).items():
        history.merge(snapshot, day)
    return history.read()


class IntervalHistory:
    """Persisted report intervals. Each merge overwrites open ones and appends newly closed ones."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._reader = spark.read.schema(INTERVALS_SCHEMA)
        self._publication = Publication(spark, path)
        if self._publication.current() and not self._publication.notes():
            raise ValueError(f"{path} does not hold open and closed spells apart")

    def read(self) -> DataFrame:
        """Return all open and closed intervals."""
        return self._reader.parquet(*self._publication.current().values())

    def merge(self, snapshot: DataFrame, report_date: date) -> None:
        """Extend, close and open intervals from one date's ``snapshot`` of listed targets.

        Previously closed intervals are neither read nor rewritten. Merging the same date again is
        a no-op.

        Raises:
            ValueError: if a later date has been merged but this one has not.
        """
        merged_dates = self._publication.notes().get("dates", [])
        day = report_date.isoformat()
        if day in merged_dates:
            return
        if merged_dates and day < merged_dates[-1]:
            raise ValueError(f"cannot merge {day} after {merged_dates[-1]}")
        open_paths = [self._publication.path_of(OPEN_INTERVALS)] if merged_dates else []
        existing = self._reader.parquet(*open_paths)
        updated = materialize(
            _advance_intervals(existing, snapshot, report_date).to(existing.schema),
            "spells",
        )
        with self._publication.publish() as draft:
            draft.write_table(OPEN_INTERVALS, updated.filter(F.isnull("valid_to")))
            draft.write_table(f"closed-{day}", updated.filter(F.isnotnull("valid_to")))
            draft.notes = {"dates": [*merged_dates, day]}


def _advance_intervals(
    open_intervals: DataFrame, snapshot: DataFrame, report_date: date
) -> DataFrame:
    """Apply one date's snapshot and return the extended, closed and newly opened intervals."""
    incoming = snapshot.select(
        "record_id", F.col("report").alias("now_on"), "count_active_holds"
    )
    old_report = F.col("report")
    new_report = F.col("now_on")
    holds = F.col("count_active_holds")
    is_unchanged = old_report.eqNullSafe(new_report)
    day = F.lit(report_date)
    updated_interval = F.struct(
        "valid_from",
        "report",
        F.when(~is_unchanged, day).alias("valid_to"),
        (F.col("runs") + is_unchanged.cast("int")).alias("runs"),
        F.greatest("peak_active_holds", F.when(is_unchanged, holds)).alias(
            "peak_active_holds"
        ),
        F.when(~is_unchanged, new_report).alias("next_report"),
    )
    new_interval = F.struct(
        day.alias("valid_from"),
        F.when(~is_unchanged, new_report).alias("report"),
        F.lit(None).alias("valid_to"),
        F.lit(1).alias("runs"),
        holds.alias("peak_active_holds"),
        F.lit(None).alias("next_report"),
    )
    return (
        open_intervals.join(incoming, "record_id", "full")
        .select("record_id", F.inline(F.array(updated_interval, new_interval)))
        .filter(F.isnotnull("report"))
    )


def merge_hold_batches(
    spark: SparkSession,
    batches: Iterable[tuple[str, DataFrame]],
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the table of waiting holds per record from batches of new holds.

    ``batches`` yields ``(batch_id, holds)`` pairs; each hold belongs to one batch. Batches may
    arrive out of order or be replayed: each is committed atomically, and committed batches are
    skipped, even after a restart. Each batch stores only its own partial aggregates, which the
    table combines, so the cost per batch is independent of table size. Returns the table.
    """
    root = output_dir or create_scratch_dir(spark, "demand")
    table = BatchedTable(
        spark, f"{root}/target_demand", DEMAND_SCHEMA, _aggregate_demand
    )
    for batch_id, holds in batches:
        batch_demand = (
            filter_waiting_holds(holds)
            .groupBy("record_id")
            .agg(
                F.count("*").alias("hold_count"),
                F.min("placed_gmt").alias("oldest_placed"),
                F.max("placed_gmt").alias("newest_placed"),
                F.lit(1).alias("batches"),
            )
        )
        table.add(batch_demand, batch_id)
    return table.read()


def _aggregate_demand(batches: DataFrame) -> DataFrame:
    return batches.groupBy("record_id").agg(
        F.sum("hold_count").alias("hold_count"),
        F.min("oldest_placed").alias("oldest_placed"),
        F.max("newest_placed").alias("newest_placed"),
        F.sum("batches").cast("int").alias("batches"),
    )


def _backfill(
    spark: SparkSession,
    source: Source,
    report_dates: Sequence[date],
    policy: Policy,
    output_dir: str,
    redo: bool = False,
) -> dict[date, DataFrame]:
    """Compute any missing snapshots and return the stored snapshot for each date, oldest first."""
    if not report_dates:
        raise ValueError("give at least one report date")
    catalog = open_validated_catalog(spark, source, *TRIAGE_TABLES)
    days = sorted(set(report_dates))
    publications = {
        day: Publication(spark, f"{output_dir}/history/report_date={day}")
        for day in days
    }
    reader = spark.read.schema(LISTED_SCHEMA)
    if pending := [
        day for day in days if redo or LISTED_OUTPUT not in publications[day].current()
    ]:
        staging_dir = create_scratch_dir(spark, "lists")
        snapshots = get_listed_targets_by_date(catalog, pending, policy).select(
            *reader.parquet().columns
        )
        snapshots.hint("rebalance", "report_date").write.parquet(
            staging_dir, "append", "report_date"
        )
        snapshots = reader.parquet(staging_dir)

        def publish_snapshot(day: date) -> None:
            publications[day].replace_table(
                LISTED_OUTPUT, snapshots.filter(F.col("report_date") == day)
            )

        run_concurrently(spark, publish_snapshot, pending)
    return {
        day: reader.parquet(pub.path_of(LISTED_OUTPUT))
        for day, pub in publications.items()
    }
