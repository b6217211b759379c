"""Joins of a large fact table with a dimension whose size is checked first.

A dimension (dictionary, per-song statistics, catalogue) is broadcast only when
its row count, read from a written table, is under a limit.  Above the limit the
join stays a shuffle join, where adaptive execution splits skewed partitions
(one song holds a large share of all listens).  Rows of numbers alone take less than
half the memory of rows with a text id, so twice as many of them may be broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

# Row limit for broadcasting a dimension; overridable per session with
# spark.conf.set("encore.broadcast.maxRows", ...).
DEFAULT_BROADCAST_MAX_ROWS = 500_000


def broadcast_limit(df: DataFrame) -> int:
    """Row limit for broadcasting a dimension in this session."""
    limit = int(df.sparkSession.conf.get("encore.broadcast.maxRows",
                                         str(DEFAULT_BROADCAST_MAX_ROWS)))
    numbers = all(isinstance(field.dataType, T.NumericType) for field in df.schema)
    return 2 * limit if numbers else limit


def row_count(dim: DataFrame) -> int | None:
    """Rows of a written table, from its files' metadata; None for any other plan.

    Counted anew each time, since a table may grow in place.
    """
    plan = dim._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return dim.count() if plan.nodeName().startswith(("LogicalRelation", "Relation")) else None


def fits_broadcast(dim: DataFrame, max_rows: int | None = None) -> bool:
    """True when ``dim`` is a written table of at most ``max_rows`` rows."""
    limit = broadcast_limit(dim) if max_rows is None else max_rows
    rows = row_count(dim)
    return rows is not None and rows <= limit


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "inner",
                   max_rows: int | None = None) -> DataFrame:
    """``fact`` joined to ``dim``, broadcasting ``dim`` only if its size is checked small."""
    if how in ("inner", "left", "left_outer", "left_semi", "left_anti") and fits_broadcast(dim, max_rows):
        dim = F.broadcast(dim)
    return fact.join(dim, on=on, how=how)
