"""End-to-end CLI tests, from source tables to output files."""

from __future__ import annotations

from pathlib import Path

import pytest

from shelfwait.cli import main, get_option_parsers
from shelfwait.jobs import JOBS
from tests.support.compare import assert_same_rows, run_reference_query


def test_nightly_run_reads_snapshot_output(spark, messy, tmp_path, capsys):
    def run_and_get_output_path(*args):
        assert (
            main([*args, "--date", "2025-03-01", "--output", str(tmp_path)], spark) == 0
        )
        return capsys.readouterr().out.splitlines()[-1]

    snapshot_dir = run_and_get_output_path("snapshot", "--source", messy)
    report_dir = Path(
        run_and_get_output_path("nightly", "system-wide", "--source", snapshot_dir)
    )
    assert report_dir.name == "system_wide_holds"
    assert list(report_dir.glob("sheet=2025-03-01/*.csv"))


def test_empty_nightly_run_publishes_sheets_and_returns_exit_code_2(
    spark, empty, tmp_path
):
    assert main(["nightly", "--source", empty, "--output", str(tmp_path)], spark) == 2
    assert len(list(tmp_path.rglob("sheet=*"))) == 11


def test_run_command_parses_job_options(spark, messy, tmp_path):
    result_path = str(tmp_path / "result")
    options = [
        "report_dates=2025-02-01,2025-01-01,2025-03-01",
        "redo=true",
        "policy=running",
    ]
    command = ["run", "report_history_backfill", *options, f"output_dir={tmp_path}"]
    assert main([*command, "--source", messy, "--save", result_path], spark) == 0
    assert_same_rows(
        spark.read.parquet(result_path),
        run_reference_query(messy, "report_history_backfill"),
    )
    assert (tmp_path / "history" / "report_date=2025-01-01").is_dir()


@pytest.mark.parametrize(
    ("option", "complaint"),
    [("colour=red", "has no option 'colour'"), ("report_date=soon", "cannot read")],
)
def test_invalid_option_is_rejected_before_spark_starts(capsys, option, complaint):
    with pytest.raises(SystemExit):
        main(["run", "hold_triage", option, "--source", "nowhere"])
    assert complaint in capsys.readouterr().err


def test_every_job_option_has_a_parser():
    for name, job in JOBS.items():
        assert set(get_option_parsers(name)) == set(job.__kwdefaults__ or ())


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(JOBS)
