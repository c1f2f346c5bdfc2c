"""Helpers for avoiding repeated evaluation of expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap ``expr`` as a top-level column that downstream filters read instead of recomputing.

    Predicate pushdown inlines a projected expression once per reference in the filter, which
    multiplies the cost of text matching. Filters on a generator's output are not pushed down.
    """
    return F.explode(F.array(expr))
