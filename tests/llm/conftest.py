from __future__ import annotations

from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession


@pytest.fixture
def mounted(spark: SparkSession, tmp_path: Path) -> tuple[SparkSession, str]:
    """A new session and a ViewFs URI for ``tmp_path`` that resolves only with its configuration."""
    session = spark.newSession()
    mount_table = f"m{uuid4().hex}"
    session.conf.set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri()
    )
    return session, f"viewfs://{mount_table}/data"
