"""Tests for staff SQL scripts: statement splitting, stages, parameters and SQL functions."""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shelfwait.functions.text import record_key, strip_subfields
from shelfwait.functions.times import calendar_age
from shelfwait.plans.stages import staff_sql_script, staged_sql_report
from shelfwait.scripts.runner import register_sql_functions
from shelfwait.scripts.splitting import split_statements
from shelfwait.session import create_literal_df
from shelfwait.storage.publication import Publication
from tests.support.compare import collect_tuples
from tests.support.library import LibraryBuilder
from tests.support.messy import BOUNDARY_TIMESTAMPS, TEXTS


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that saves a script with a BOM and runs it on one title with three holds."""
    library = LibraryBuilder()
    library.title(3, 0)
    source = library.write(tmp_path / "in")

    def run_script(script, job=staff_sql_script, **options):
        (sql_path := tmp_path / "script.sql").write_text(script, encoding="utf-8-sig")
        return collect_tuples(
            job(
                spark,
                source,
                sql_path=str(sql_path),
                output_dir=str(tmp_path),
                **options,
            )
        )

    return run_script


def test_splits_statements_only_on_top_level_semicolons():
    statements = [
        r"""SELECT 'a;\';', 'it''s;', r'\', ";", `;` /*+ COALESCE(1) */""",
        "SELECT '--', '/*' AS begin",
        "BEGIN IF true THEN SELECT CASE 1 WHEN 1 THEN 1 END; END IF; BEGIN END; "
        "CASE WHEN true THEN SELECT 1; END CASE; END",
        "SELECT 4",
    ]
    script = (
        "-- it's; first\n"
        + ";; /* one; /* two; */ it's; */\n".join(statements)
        + " -- last;"
    )
    actual = split_statements(script)
    assert [(stmt.line, stmt.text) for stmt in actual] == list(enumerate(statements, 2))
    with pytest.raises(ValueError, match="line 2 never ends"):
        split_statements("SELECT 1;\n/* /* */")


def test_script_creates_modifies_and_drops_stages(spark, run, tmp_path):
    script = """
        CREATE TEMP TABLE numbers AS SELECT id FROM range(5) UNION ALL SELECT NULL;
        create or replace temporary table `Numbers` as (SELECT id * 10 AS id FROM numbers);
        DELETE FROM numbers n WHERE n.id > :most;
        CREATE TEMP TABLE emptied AS SELECT * FROM numbers;
        DELETE FROM emptied;
        CREATE TEMP TABLE dropped AS SELECT 1 AS one;
        DROP TABLE IF EXISTS dropped;
        BEGIN
            DECLARE next_id BIGINT DEFAULT 1;
            WHILE next_id <= month(:report_date) DO
                INSERT INTO numbers SELECT next_id;
                SET next_id = next_id + 1;
            END WHILE;
        END;
        SELECT id, 'é;' AS id FROM numbers;
    """
    rows = run(script, report_date=date(2025, 2, 1), parameters={"most": 20})
    assert set(rows) == {(n, "é;") for n in (None, 0, 1, 2, 10, 20)}
    stage_paths = Publication(spark, f"{tmp_path}/script").current()
    row_counts = {
        name: spark.read.parquet(path).count() for name, path in stage_paths.items()
    }
    assert row_counts == {"numbers": 6, "emptied": 0}
    assert spark.table("numbers").count() == 6
    assert len(list(tmp_path.glob("script/run-*/stage-*"))) == 2


@pytest.mark.parametrize(
    "faulty",
    [
        "SELEKT 1",
        "SELECT * FROM left_over",
        "CREATE TEMP TABLE kept AS SELECT 3 AS n",
        "SELECT raise_error('bad row') FROM kept",
        "INSERT OVERWRITE checkout SELECT 1, NULL",
    ],
)
def test_failed_statement_preserves_previous_run_stages(spark, run, tmp_path, faulty):
    run(
        "CREATE TEMP TABLE kept AS SELECT 1 AS n; CREATE TEMP TABLE left_over AS TABLE kept"
    )
    publication = Publication(spark, f"{tmp_path}/script")
    paths_before = publication.current()
    with pytest.raises(Exception, match="starts on line 2"):
        run(f"CREATE TEMP TABLE kept AS SELECT 2 AS n;\n{faulty}")
    assert publication.current() == paths_before
    assert publication.superseded() == []
    assert (
        collect_tuples(spark.table("kept"))
        == collect_tuples(spark.table("left_over"))
        == [(1,)]
    )


def test_new_run_replaces_all_previous_stages(spark, run):
    run("CREATE TEMP TABLE first_stage AS SELECT 1 AS n")
    assert (
        run(
            "CREATE TEMP TABLE second_stage AS TABLE target_counts; DROP VIEW IF EXISTS x"
        )
        == []
    )
    assert not spark.catalog.tableExists("first_stage")
    assert collect_tuples(spark.table("second_stage").select("count_active_holds")) == [
        (3,)
    ]


def test_single_query_supports_report_date_and_sql_functions(run):
    query = "SELECT max(age_days(placed_gmt, :report_date)) FROM eligible_holds"
    assert run(query, staged_sql_report, report_date=date(2025, 2, 27)) == [(7,)]


@pytest.mark.parametrize(
    "day", [date(2025, 3, 1), date(2024, 2, 29), date(2024, 12, 31)]
)
def test_sql_age_functions_match_column_expressions_and_are_inlined(
    cluster, capsys, day
):
    register_sql_functions(cluster)
    timestamps = [datetime(2023, 1, 1) + timedelta(hours=6 * n) for n in range(5_000)]
    df = create_literal_df(
        cluster, moment=[None, *BOUNDARY_TIMESTAMPS, *timestamps]
    ).repartition(2)
    sql_exprs = [f"{name}(moment, DATE '{day}')" for name in ("age_months", "age_days")]
    actual_df = df.selectExpr("moment", *sql_exprs)
    expected_df = df.select("moment", *calendar_age(F.col("moment"), day))
    assert set(collect_tuples(actual_df)) == set(collect_tuples(expected_df))
    actual_df.explain()
    assert re.findall("Python|Join|Subquery", capsys.readouterr().out) == []


def test_sql_text_functions_match_column_expressions(spark):
    register_sql_functions(spark)
    texts_df = create_literal_df(spark, text=[*TEXTS, None])
    stripped_df = texts_df.select(strip_subfields(F.col("text")))
    assert collect_tuples(
        texts_df.selectExpr("strip_subfields(text)")
    ) == collect_tuples(stripped_df)
    assert set(collect_tuples(texts_df.selectExpr("record_number(text)"))) == {(None,)}

    records_df = create_literal_df(
        spark, kind=["b", "j", None, "b"], number=[2**62, 0, 7, None]
    )
    keys_df = records_df.selectExpr("record_key(kind, number) AS key")
    assert collect_tuples(keys_df) == collect_tuples(
        records_df.select(record_key(F.col("kind"), F.col("number")))
    )
    assert collect_tuples(keys_df.selectExpr("record_number(key)")) == [
        (2**62,),
        (0,),
        (None,),
        (None,),
    ]
