"""Run a SQL script in an isolated session and publish its staging tables on success."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from importlib.resources import files
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shelfwait.scripts.splitting import Statement, split_statements
from shelfwait.storage.folder import OwnedFolder
from shelfwait.storage.publication import Draft, Publication
from shelfwait.storage.scratch import materialize

# Spark supports these two statements only for catalog tables, so they are emulated for stages.
CREATE_STAGE_PATTERN = re.compile(
    r"create\s+(?P<replace>or\s+replace\s+)?temp(?:orary)?\s+table\s+`?(?P<name>\w+)`?\s+as\b",
    re.IGNORECASE,
)
DELETE_ROWS_PATTERN = re.compile(
    r"delete\s+from\s+(?P<table>`?(?P<name>\w+)`?(?:\s+(?:as\s+)?\w+)??)(?:\s+where\b|\Z)",
    re.IGNORECASE,
)


class _Stage(NamedTuple):
    folder: OwnedFolder
    rows: DataFrame


def register_sql_functions(spark: SparkSession) -> None:
    """Register the key, call number and age SQL functions defined in ``functions.sql``."""
    for statement in split_statements(
        (files(__package__) / "functions.sql").read_text("utf-8")
    ):
        spark.sql(statement.text)


def run_script(
    spark: SparkSession,
    statements: Sequence[Statement],
    inputs: Mapping[str, DataFrame],
    parameters: Mapping[str, object],
    publication: Publication,
) -> DataFrame:
    """Execute the statements in order against the read-only ``inputs`` and return the last result.

    ``CREATE [OR REPLACE] TEMP TABLE name AS query`` materializes a staging table (stage); the query
    may read the stage it replaces. ``INSERT INTO``, ``DELETE FROM`` and ``DROP TABLE`` work on
    stages. Everything else runs as Spark SQL, including views, variables and ``BEGIN ... END``
    blocks with conditions and loops. A block can insert into a stage but cannot create one. Spark
    collects the result of a standalone query inside a block, so keep large queries outside blocks.

    The script cannot access views in ``spark`` or stages from previous runs. Once the final result
    is materialized, the remaining stages replace all previous ones, both in ``publication`` and as
    views in ``spark``. On failure, both are left unchanged and the exception is re-raised with a
    note giving the statement's line number.
    """
    if not statements:
        raise ValueError("the script has no statement")
    previous_stages = publication.current()
    with publication.publish() as draft:
        runner = _ScriptRunner(
            _create_session_with_views(spark, inputs), draft, dict(parameters)
        )
        for statement in statements:
            with _annotate_errors(statement):
                df = runner.run(statement.text)
        with _annotate_errors(statements[-1]):
            result_df = _materialize_any_schema(df)
        active_stages = runner.finish()
        draft.withdrawn = previous_stages.keys() - active_stages.keys()
    for name in draft.withdrawn:
        spark.catalog.dropTempView(name)
    for name, stage in active_stages.items():
        _rebind_to_session(spark, stage.rows).createOrReplaceTempView(name)
    return _rebind_to_session(spark, result_df)


class _ScriptRunner:
    """Executes statements and tracks stages. Each stage version has its own folder in the draft."""

    def __init__(
        self, session: SparkSession, draft: Draft, parameters: dict[str, object]
    ) -> None:
        self._session = session
        self._draft = draft
        self._parameters = parameters
        self._stages: dict[str, _Stage] = {}

    def run(self, sql: str) -> DataFrame:
        if create := CREATE_STAGE_PATTERN.match(sql):
            return self._stage(
                create["name"], sql[create.end() :], bool(create["replace"])
            )
        if (delete := DELETE_ROWS_PATTERN.match(sql)) and self._is_stage(
            delete["name"].lower()
        ):
            condition = sql[delete.end() :] or "true"
            remaining_query = (
                f"SELECT * FROM {delete['table']} WHERE ({condition}) IS NOT TRUE"
            )
            return self._stage(delete["name"], remaining_query, replace=True)
        return self._session.sql(sql, self._parameters)

    def finish(self) -> dict[str, _Stage]:
        """Register the stages that were not dropped as the draft's outputs and return them."""
        active = {
            name: stage for name, stage in self._stages.items() if self._is_stage(name)
        }
        for name, stage in self._stages.items():
            if name in active:
                self._draft.path_for(name, stage.folder.name)
            else:
                stage.folder.discard()
        return active

    def _stage(self, name: str, query: str, replace: bool) -> DataFrame:
        name = name.lower()
        if not replace and self._is_stage(name):
            raise ValueError(
                f"the stage {name} exists; drop it first, or say OR REPLACE"
            )
        df = self._session.sql(query, self._parameters)
        folder = OwnedFolder(self._session, self._draft.folder.path, f"stage-{name}")
        df.write.parquet(folder.path, "append")
        staged_df = self._session.read.schema(df.schema).parquet(folder.path)
        staged_df.createOrReplaceTempView(name)
        if name in self._stages:
            self._stages[name].folder.discard()
        self._stages[name] = _Stage(folder, staged_df)
        return staged_df

    def _is_stage(self, name: str) -> bool:
        exists = name in self._stages and self._session.catalog.tableExists(name)
        return exists and self._session.table(name).sameSemantics(
            self._stages[name].rows
        )


def _create_session_with_views(
    spark: SparkSession, inputs: Mapping[str, DataFrame]
) -> SparkSession:
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    register_sql_functions(session)
    for name, df in inputs.items():
        _rebind_to_session(session, df).createOrReplaceTempView(name)
    return session


def _rebind_to_session(session: SparkSession, df: DataFrame) -> DataFrame:
    """Bind the plan of ``df`` to another session, adding a projection to prevent inserts."""
    view_name = f"handed_{uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        shared_df = session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
        return shared_df.toDF(*df.columns)
    finally:
        session.catalog.dropGlobalTempView(view_name)


def _materialize_any_schema(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but also handle duplicate column names and empty schemas."""
    if not df.columns:
        return df
    renamed_df = df.toDF(*[f"column_{i}" for i in range(len(df.columns))])
    return materialize(renamed_df, "script-result").toDF(*df.columns)


@contextmanager
def _annotate_errors(statement: Statement) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        error.add_note(
            f"in the statement that starts on line {statement.line} of the script"
        )
        raise
