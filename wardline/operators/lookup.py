"""Join hints for lookup tables (code dictionary, id lists, census patients).

A lookup side is broadcast only after its row count is checked against a
bound; above the bound the join is left to the planner, which shuffles both
sides (or still broadcasts if adaptive execution measures the side small at
run time).  The count reads at most ``bound + 1`` rows, so checking a small
table stays cheap and checking a large one stops early.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a lookup side that may be broadcast (about 100 bytes per dictionary row).
LOOKUP_MAX_ROWS = 500_000

# Ids that may be inlined into an expression as a literal set.
INLINE_MAX_IDS = 10_000


def row_count_at_most(df: DataFrame, bound: int) -> bool:
    return df.limit(bound + 1).count() <= bound


def lookup_hint(table: DataFrame, bound: int | None = None) -> Callable[[DataFrame], DataFrame]:
    """``F.broadcast`` when ``table`` holds at most ``bound`` rows, else the identity.

    Sides derived from ``table`` by filters, projections and aggregations hold
    at most as many rows, so one check covers all of them.
    """
    if row_count_at_most(table, LOOKUP_MAX_ROWS if bound is None else bound):
        return F.broadcast
    return _as_is


def _as_is(df: DataFrame) -> DataFrame:
    return df


def bounded_ids(df: DataFrame, column: str, bound: int | None = None) -> list[int] | None:
    """The distinct values of ``column`` as a sorted list, or None when there are more than ``bound``."""
    bound = INLINE_MAX_IDS if bound is None else bound
    rows = df.select(column).distinct().limit(bound + 1).collect()
    if len(rows) > bound:
        return None
    return sorted(int(r[column]) for r in rows)
