"""Positions, ranks and running sums in a total order, without one hot task.

A window partitioned by a heavy key (or not partitioned at all, for a global
order) sends every row of that key to one task.  These operators instead
range-partition on ``(group, order)`` so a heavy group spreads over several
partitions, number rows inside each partition with a window keyed by
``(partition, group)``, and add a *carry*: the weight of the group's rows in
earlier partitions.  Rows with equal sort keys always land in the same range
partition, so ties are never split.

The carry table has at most one non-zero row per partition boundary, so it is
bounded by the number of partitions and is broadcast on that proven bound.
The staged rows are written to the run folder first: that fixes the
partition ids and cuts the lineage before the carry is joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from encore.session import shuffle_partitions
from encore.sources.tables import materialize

_PART = "_range_part"
_LOCAL = "_local_value"
_WEIGHT = "_local_weight"
_CARRY = "_carry"


def ordered_values(df: DataFrame, order: Sequence[Column], out: str, stage_path: str,
                   group: Sequence[str] = (), kind: str = "row_number",
                   value: str | None = None, partitions: int | None = None) -> DataFrame:
    """Add ``out``: a position, rank or running sum within ``group`` along ``order``.

    ``kind`` is ``"row_number"`` (1, 2, 3, ... in a total order), ``"rank"``
    (1 + rows of the group strictly before; ties share a rank) or ``"sum"``
    (running sum of ``value`` up to and including the row).
    """
    spark = df.sparkSession
    n = partitions or shuffle_partitions(spark)
    group_cols = [F.col(g) for g in group]
    ranged = (df.repartitionByRange(n, *group_cols, *order)
                .withColumn(_PART, F.spark_partition_id()))
    local_window = Window.partitionBy(_PART, *group).orderBy(*order)
    if kind == "row_number" and not group:
        # A global order: number rows inside each sorted range partition directly;
        # the id's low 33 bits are the row's index within its partition.
        index = F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33)
        ranged = ranged.sortWithinPartitions(*order)
        local, weight = index + 1, F.lit(1)
    elif kind == "row_number":
        local, weight = F.row_number().over(local_window), F.lit(1)
    elif kind == "rank":
        local, weight = F.rank().over(local_window), F.lit(1)
    elif kind == "sum":
        if value is None:
            raise ValueError("kind='sum' needs value")
        local = F.sum(value).over(local_window.rowsBetween(Window.unboundedPreceding,
                                                           Window.currentRow))
        weight = F.col(value)
    else:
        raise ValueError(f"unknown kind {kind!r}")
    staged = materialize(ranged.withColumn(_LOCAL, local).withColumn(_WEIGHT, weight),
                         stage_path)

    totals = staged.groupBy(_PART, *group).agg(F.sum(_WEIGHT).alias(_WEIGHT))
    by_part = Window.partitionBy(*group).orderBy(_PART) if group else Window.orderBy(_PART)
    before = by_part.rowsBetween(Window.unboundedPreceding, -1)
    carry = (totals.withColumn(_CARRY, F.sum(_WEIGHT).over(before))
             .where(F.col(_CARRY).isNotNull() & (F.col(_CARRY) != 0))
             .select(_PART, *group, _CARRY))
    # At most (partitions - 1) rows: one per range boundary a group crosses.
    joined = staged.join(F.broadcast(carry), on=[_PART, *group], how="left")
    return (joined.withColumn(out, F.col(_LOCAL) + F.coalesce(F.col(_CARRY), F.lit(0)))
            .drop(_PART, _LOCAL, _WEIGHT, _CARRY))
