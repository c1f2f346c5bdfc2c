"""Reference implementations of the jobs in plain DuckDB SQL.

Each statement is named after its job and stored in the adjacent ``sql`` folder. It reads the source
tables by name and assumes the default report date and policy. The statements are not designed to
scale and share no code with the jobs, so the tests use them as an independent check.

A ``-- uses: a, b`` directive makes the results of other statements available under their names.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

SQL_PACKAGES = ("shelfwait.plans", "shelfwait.streaming")
USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def statement_texts() -> dict[str, str]:
    """Return the SQL text of every statement file, keyed by name."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in SQL_PACKAGES
        for file in (files(package) / "sql").iterdir()
    }


def build_query(name: str) -> str:
    """Build a self-contained query for ``name``, with its dependencies included as CTEs."""
    sql_by_name = statement_texts()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for directive in USES_DIRECTIVE_PATTERN.findall(sql_by_name[cte_name]):
            for dependency in directive.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sql_by_name[cte_name]})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
