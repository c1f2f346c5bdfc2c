"""Helper for inspecting shuffle partitioning in a physical plan."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame


def shuffles(df: DataFrame) -> list[tuple[set[str], int]]:
    """Return the key columns and partition count of each hash shuffle in the plan for ``df``."""
    with redirect_stdout(StringIO()) as plan:
        df.explain()
    matches = re.findall(
        r"Exchange hashpartitioning\((.*), (\d+)\), [A-Z]", plan.getvalue()
    )
    return [
        (set(re.findall(r"(\w+)#\d+", keys)), int(partitions))
        for keys, partitions in matches
    ]
