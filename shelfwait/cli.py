"""CLI to load a snapshot, run the nightly pipeline, refresh the targets, or run a single job."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from fractions import Fraction
from typing import get_args, get_type_hints

from pyspark.sql import SparkSession

from shelfwait.functions.sorting import DISPLAY_COLLATION
from shelfwait.jobs import JOBS
from shelfwait.plans.ingest import snapshot_load, stored_snapshot
from shelfwait.plans.nightly import REPORT_OUTPUTS, nightly_holds_run
from shelfwait.plans.refresh import Snapshot, refresh_targets
from shelfwait.plans.workbooks import get_report_publication
from shelfwait.policy import Policy, load_policy
from shelfwait.session import build_session
from shelfwait.sources.jdbc import SETTINGS_PREFIX, JdbcSource
from shelfwait.sources.relations import open_database_catalog
from shelfwait.storage.sheets import FILE_FORMATS
from shelfwait.streaming.feed import FeedConfig

USAGE_ERROR = 2

# Maps the declared type of a job option to the parser for its command-line value.
OPTION_PARSERS: dict[object, Callable[[str], object]] = {
    str: str,
    int: int,
    float: float,
    Fraction: Fraction,
    bool: {"true": True, "false": False}.__getitem__,
    date: date.fromisoformat,
    Sequence[date]: lambda text: [date.fromisoformat(day) for day in text.split(",")],
    Mapping[str, object]: json.loads,
    Policy: load_policy,
    FeedConfig: lambda text: FeedConfig(**json.loads(text)),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code. Job failures propagate as exceptions."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return 0
    if options.command == "run":
        try:
            options.settings = dict(
                _parse_job_option(options.job, text) for text in options.settings
            )
        except ValueError as error:
            parser.error(str(error))
    return options.action(spark or build_session(options.master), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfwait", description="Hold-queue analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of the environment"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    common_args = argparse.ArgumentParser(add_help=False)
    common_args.add_argument(
        "--output", required=True, help="folder that keeps the results"
    )
    common_args.add_argument(
        "--date", type=date.fromisoformat, default=date.today(), help="or today"
    )

    snapshot = subparsers.add_parser(
        "snapshot", parents=[common_args], help="check and store the tables"
    )
    snapshot.add_argument(
        "--source", help=f"Parquet folder; or else {SETTINGS_PREFIX}url is read"
    )
    snapshot.add_argument("--schema", help="database schema of the source relations")
    snapshot.add_argument("--time-zone", default="UTC", help="the library's time zone")
    snapshot.set_defaults(action=_snapshot_command)

    triage_args = argparse.ArgumentParser(add_help=False, parents=[common_args])
    triage_args.add_argument("--source", required=True, help="folder of source tables")
    triage_args.add_argument(
        "--policy",
        type=load_policy,
        default="running",
        help="running, documented or a TOML file",
    )

    nightly = subparsers.add_parser(
        "nightly", parents=[triage_args], help="publish the three reports"
    )
    nightly.add_argument("deliver", nargs="?", help=" | ".join(REPORT_OUTPUTS))
    nightly.add_argument(
        "--format", choices=FILE_FORMATS, default="csv", help="of the sheets"
    )
    nightly.add_argument(
        "--collation", help=f"such as {DISPLAY_COLLATION}; or else by code point"
    )
    nightly.set_defaults(action=_nightly_command)

    refresh = subparsers.add_parser(
        "refresh", parents=[triage_args], help="update the stored targets"
    )
    refresh.add_argument(
        "--previous", required=True, help="the snapshot that they stand at"
    )
    refresh.add_argument("--previous-date", required=True, type=date.fromisoformat)
    refresh.set_defaults(action=_refresh_command)

    run = subparsers.add_parser("run", help="run one job and show or save its result")
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument(
        "settings", nargs="*", metavar="option=value", help="the job's own options"
    )
    run.add_argument("--source", required=True, help="folder of source tables")
    run.add_argument("--save", help="new folder for the whole result, as Parquet")
    run.set_defaults(action=_run_command)

    subparsers.add_parser("jobs", help="list the jobs")
    return parser


def _snapshot_command(spark: SparkSession, options: argparse.Namespace) -> int:
    source = options.source or open_database_catalog(
        spark,
        JdbcSource.from_settings(spark.conf.getAll),
        options.schema,
        options.time_zone,
    )
    profile = snapshot_load(
        spark,
        source,
        snapshot_date=options.date,
        time_zone=options.time_zone,
        output_dir=options.output,
    )
    profile.orderBy("table_name", "column_name").show(100, truncate=False)
    print(stored_snapshot(spark, options.output, options.date))
    return 0


def _nightly_command(spark: SparkSession, options: argparse.Namespace) -> int:
    """Print the manifest, followed by the requested report's directory on the last line."""
    manifest = nightly_holds_run(
        spark,
        options.source,
        deliver=options.deliver,
        report_date=options.date,
        policy=options.policy,
        collation=options.collation,
        file_format=options.format,
        output_dir=options.output,
    )
    manifest.orderBy("output_name", "sheet").show(100, truncate=False)
    if options.deliver not in REPORT_OUTPUTS:
        return USAGE_ERROR
    print(
        get_report_publication(spark, options.output, options.date).path_of(
            REPORT_OUTPUTS[options.deliver]
        )
    )
    return 0


def _refresh_command(spark: SparkSession, options: argparse.Namespace) -> int:
    """Refresh the targets and print how many moved between reports."""
    old = Snapshot(options.previous, options.previous_date)
    new = Snapshot(options.source, options.date)
    changes = refresh_targets(
        spark, old, new, policy=options.policy, output_dir=options.output
    )
    group_cols = ["change", "old_report", "report"]
    changes.groupBy(*group_cols).count().orderBy(*group_cols).show(100)
    return 0


def _run_command(spark: SparkSession, options: argparse.Namespace) -> int:
    result = JOBS[options.job](spark, options.source, **options.settings)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=40)
    return 0


def get_option_parsers(job_name: str) -> dict[str, Callable[[str], object]]:
    """Return a mapping from each of the job's option names to its string parser."""
    types = get_type_hints(JOBS[job_name])
    return {
        name: OPTION_PARSERS.get(types[name])
        or OPTION_PARSERS[get_args(types[name])[0]]
        for name in inspect.getfullargspec(JOBS[job_name]).kwonlyargs
    }


def _parse_job_option(job_name: str, setting: str) -> tuple[str, object]:
    name, _, raw_value = setting.partition("=")
    parsers = get_option_parsers(job_name)
    if name not in parsers:
        raise ValueError(
            f"{job_name} has no option {name!r}; it has: {', '.join(parsers) or 'none'}"
        )
    try:
        return name, parsers[name](raw_value)
    except (KeyError, OSError, TypeError, ValueError) as error:
        raise ValueError(f"cannot read {setting!r}: {error}") from error
