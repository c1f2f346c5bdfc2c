"""A date-partitioned table in the session catalog, with atomic overwrite by date.

The files are stored as a publication with one output per partition. They are registered in the
external table ``<name>_versions``, whose last partition column identifies the run that wrote each
date. ``<name>`` itself is a view over the committed versions. Replacing the view is atomic, so a
query sees all of a run or none of it, even if the run empties a date. No data is ever deleted.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwait.storage.folder import Folder
from shelfwait.storage.publication import Publication

VERSION_COLUMN = "version"
# Spark's directory name for a null partition value.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
FOLDER_PROPERTY = "shelfwait.folder"


class DatePartitionedArchive:
    """An archive stored at ``path`` and registered in the session catalog as ``name`` when opened.

    Args:
        partition_by: the date column, followed by any other columns used for partition pruning.

    Raises:
        ValueError: if ``name`` is already used by a different table or view.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str,
        schema: str,
        partition_by: Sequence[str],
    ) -> None:
        self.name = name
        self._spark = spark
        self._publication = Publication(spark, path)
        self._versions = f"{name}_versions"
        self._schema = StructType.fromDDL(schema)
        self._partition_by = list(partition_by)

        table_uri = Folder(spark, path).uri()
        if not any(map(spark.catalog.tableExists, (name, self._versions))):
            spark.sql(
                f"CREATE TABLE {self._versions} ({schema}, {VERSION_COLUMN} string) USING parquet "
                f"PARTITIONED BY ({', '.join(partition_by)}, {VERSION_COLUMN}) LOCATION {_quote_sql_string(table_uri)} "
                f"TBLPROPERTIES ('{FOLDER_PROPERTY}' = {_quote_sql_string(table_uri)})"
            )
        elif self._registered_folder() != table_uri:
            raise ValueError(f"{name} is in use for something other than {table_uri}")
        self._register()

    def replace(self, df: DataFrame, dates: Collection[date]) -> None:
        """Overwrite all partitions for ``dates`` with the matching rows of ``df`` in one commit."""
        date_col = self._partition_by[0]
        date_prefixes = tuple(f"{date_col}={day}/" for day in dates)
        stale_partitions = {
            name
            for name in self._publication.current()
            if f"{name}/".startswith(date_prefixes)
        }
        with self._publication.publish() as draft:
            conformed_df = df.filter(F.col(date_col).isin(*dates)).to(self._schema)
            conformed_df.write.parquet(draft.folder.path, "append", self._partition_by)
            for partition in self._partitions(draft.folder.path, self._partition_by):
                draft.path_for(partition)
            draft.withdrawn = stale_partitions - draft.outputs.keys()
        self._register()

    def _register(self) -> None:
        """Sync the catalog with the latest commit, recovering from any interrupted update."""
        registered = {
            row[0]
            for row in self._spark.sql(f"SHOW PARTITIONS {self._versions}").collect()
        }
        versions, partition_clauses = set(), []
        for partition, path in self._publication.current().items():
            values = dict(segment.split("=") for segment in partition.split("/"))
            run_id = path.removesuffix(f"/{partition}").rpartition("/")[2]
            values[VERSION_COLUMN] = version = (
                f"{values[self._partition_by[0]]}-{run_id}"
            )
            versions.add(_quote_sql_string(version))
            if f"{partition}/{VERSION_COLUMN}={version}" not in registered:
                spec = ", ".join(
                    f"{column} = {_partition_value_to_sql(value)}"
                    for column, value in values.items()
                )
                location = _quote_sql_string(Folder(self._spark, path).uri())
                partition_clauses.append(f"PARTITION ({spec}) LOCATION {location}")
        if partition_clauses:
            self._spark.sql(
                f"ALTER TABLE {self._versions} ADD IF NOT EXISTS {' '.join(partition_clauses)}"
            )
        version_filter = (
            f"{VERSION_COLUMN} IN ({', '.join(sorted(versions))})"
            if versions
            else "false"
        )
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} AS "
            f"SELECT {', '.join(self._schema.names)} FROM {self._versions} WHERE {version_filter}"
        )

    def _registered_folder(self) -> str | None:
        if not self._spark.catalog.tableExists(self._versions):
            return None
        properties = self._spark.sql(f"SHOW TBLPROPERTIES {self._versions}").collect()
        return dict(properties).get(FOLDER_PROPERTY)

    def _partitions(self, path: str, columns: Sequence[str]) -> Iterator[str]:
        for name in Folder(self._spark, path).names():
            if name.startswith(f"{columns[0]}="):
                subpartitions = (
                    self._partitions(f"{path}/{name}", columns[1:])
                    if columns[1:]
                    else [""]
                )
                yield from (
                    f"{name}/{subpath}".rstrip("/") for subpath in subpartitions
                )


def _partition_value_to_sql(encoded_value: str) -> str:
    return (
        "NULL"
        if encoded_value == HIVE_DEFAULT_PARTITION
        else _quote_sql_string(unquote(encoded_value))
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
