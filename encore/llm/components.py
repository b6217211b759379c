"""Connected components of a graph given as links, in a few rounds of joins.

Each round points every node at the smallest node among its neighbours, first from
smaller to larger neighbours, then the other way, until every component is a star
around its smallest node.  Rounds grow with the logarithm of a component's size.  Links
stay in tables in the shared folder, so no round depends on an executor's memory.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from encore.session import run_folder
from encore.sources.tables import materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``id, component`` for every linked node: the smallest node it reaches.

    Links may repeat, point either way or to their own node; those with a null end
    are left out.  Unlinked nodes do not appear.
    """
    folder = run_folder(links.sparkSession, "components")
    stars = materialize(links.where(F.col(a) != F.col(b))
                        .select(F.greatest(a, b).alias("id"), F.least(a, b).alias("to")).distinct(),
                        f"{folder}/0")
    seen, step = None, 0
    while (state := _state(stars)) != seen:
        seen, step = state, step + 1
        stars = materialize(_round(stars), f"{folder}/{step}")
    return stars.select("id", F.col("to").alias("component"))


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("id", "to"))).first())


def _round(pairs: DataFrame) -> DataFrame:
    both = pairs.union(pairs.select("to", "id"))
    least = both.groupBy("id").agg(F.least("id", F.min("to")).alias("least"))
    larger = (both.where(F.col("to") > F.col("id")).join(least, "id")
              .select(F.col("to").alias("id"), F.col("least").alias("to")).distinct())
    least = larger.groupBy("id").agg(F.min("to").alias("least"))
    rest = (larger.join(least, "id").where(F.col("to") != F.col("least"))
            .select(F.col("to").alias("id"), F.col("least").alias("to")))
    return rest.union(least).distinct()


def local_labels(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0 to ``size`` - 1 of one task: the smallest node each is linked with."""
    labels = np.arange(size)
    while True:
        before = labels.copy()
        least = np.minimum(labels[left], labels[right])
        np.minimum.at(labels, left, least)
        np.minimum.at(labels, right, least)
        labels = labels[labels]
        if np.array_equal(before, labels):
            return labels
