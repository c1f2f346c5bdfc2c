"""Atomic commits across multiple outputs, so that readers see all of a run or none of it.

Each run writes to its own directory and then adds one small commit file that records the location
of the current version of every output::

    <path>/_commits/00000002.json     {"outputs": {"holds": "run-9f.../holds"}, "notes": {}}
    <path>/run-9f.../holds/part-*.parquet

There are no bulk renames or overwrites, so commits are also atomic on object stores, an interrupted
run leaves the previous version readable, and in-flight reads are unaffected. Assumes a single
writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfwait.storage.folder import Folder, OwnedFolder

RUN_LABEL = "run"
COMMIT_SUFFIX = ".json"


class _Commit(NamedTuple):
    outputs: dict[str, str]
    notes: dict


class Draft:
    """The staged outputs of one run, not yet visible to readers.

    Attributes:
        withdrawn: names of the outputs to unpublish when this run commits.
        notes: small JSON-serializable metadata committed together with the outputs.
    """

    def __init__(self, folder: OwnedFolder) -> None:
        self.folder = folder
        self.outputs: dict[str, str] = {}
        self.withdrawn: set[str] = set()
        self.notes: dict = {}

    def path_for(self, name: str, subfolder: str | None = None) -> str:
        """Register the output ``name`` and return its path. ``subfolder`` defaults to ``name``."""
        self.outputs[name] = f"{self.folder.name}/{subfolder or name}"
        return self.folder / (subfolder or name)

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the Parquet output ``name`` and read it back."""
        path = self.path_for(name)
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)


class Publication:
    """A directory of named outputs, updated by one atomic commit per run."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._root = Folder(spark, path)
        self._commits = Folder(spark, self._root / "_commits")
        self._latest_number = max(self._commit_numbers(), default=0)

    def current(self) -> dict[str, str]:
        """Return the path of each published output, keyed by name."""
        return {
            name: self._root / rel_path
            for name, rel_path in self._latest().outputs.items()
        }

    def path_of(self, name: str) -> str:
        """Return the path of the published output ``name``."""
        outputs = self.current()
        if name not in outputs:
            raise FileNotFoundError(
                f"{name} has not been published in {self._root.path}"
            )
        return outputs[name]

    def notes(self) -> dict:
        """Return the metadata of the latest commit."""
        return self._latest().notes

    def superseded(self) -> list[str]:
        """List obsolete run directories and commit files. Delete them only while no job runs."""
        active_runs = {
            rel_path.partition("/")[0] for rel_path in self._latest().outputs.values()
        }
        runs = (name for name in self._root.names() if name.startswith(f"{RUN_LABEL}-"))
        old_commits = (
            number for number in self._commit_numbers() if number < self._latest_number
        )
        return [
            *(self._root / name for name in runs if name not in active_runs),
            *(self._commits / _commit_file(number) for number in old_commits),
        ]

    @contextmanager
    def publish(self) -> Iterator[Draft]:
        """Yield a draft and commit it if the block succeeds, replacing outputs of the same name.

        Outputs that the draft neither writes nor withdraws stay published.
        """
        draft = Draft(OwnedFolder(self._spark, self._root.path, RUN_LABEL))
        try:
            yield draft
        except Exception:
            draft.folder.discard()
            raise
        outputs = self._latest().outputs | draft.outputs
        active_outputs = {
            name: rel_path
            for name, rel_path in outputs.items()
            if name not in draft.withdrawn
        }
        commit = _Commit(active_outputs, draft.notes)
        self._commits.add_text(
            _commit_file(self._latest_number + 1), json.dumps(commit._asdict())
        )

    def replace_table(self, name: str, df: DataFrame) -> DataFrame:
        """Publish ``df`` as the Parquet output ``name`` and read it back."""
        with self.publish() as draft:
            return draft.write_table(name, df)

    def _commit_numbers(self) -> list[int]:
        files = (name for name in self._commits.names() if name.endswith(COMMIT_SUFFIX))
        return [int(name.removesuffix(COMMIT_SUFFIX)) for name in files]

    def _latest(self) -> _Commit:
        while _commit_file(self._latest_number + 1) in self._commits:
            self._latest_number += 1
        if not self._latest_number:
            return _Commit({}, {})
        commit = json.loads(self._commits.read_text(_commit_file(self._latest_number)))
        return _Commit(commit["outputs"], commit.get("notes", {}))


def _commit_file(number: int) -> str:
    return f"{number:08d}{COMMIT_SUFFIX}"
