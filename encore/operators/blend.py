"""Baseline estimates and their blend with model scores.

The unregularised global baseline of a (user, song) pair is
``GlobalBaseline = songavg + useravg - mu``: the song's mean play count, plus
the user's offset from the global mean.  Two blends are reported:

* ``FinalPredictions1 = GlobalBaseline + predictions``
* ``FinalPredictions2 = GlobalBaseline + predictions - useravg``

They differ by the user's mean, so both order one user's songs alike; ranking
uses the second.  Per-song and per-user tables hold one row per id and are
joined to candidates with a size check (broadcast when small).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from encore.operators.joins import join_dimension
from encore.sources.tables import materialize


@dataclass
class Baselines:
    """Per-song means, per-user means and the global mean of one set of listens."""

    song_means: DataFrame   # newsongid, songavg
    user_means: DataFrame   # newuserid, useravg
    mu: Column              # scalar subquery


def baseline_tables(coded_listens: DataFrame, path: str) -> Baselines:
    """Song, user and global mean play counts of ``coded_listens`` from one pass.

    A grouping-sets aggregation computes the three levels together; the small
    result is written once and split into the three views.
    """
    sets = (coded_listens.groupingSets([["newsongid"], ["newuserid"], []], "newsongid", "newuserid")
            .agg(F.avg("listen_count").alias("mean"), F.grouping_id().alias("level")))
    table = materialize(sets, path)
    # grouping_id: 1 = per song, 2 = per user, 3 = all listens.
    songs = table.where(F.col("level") == 1).select("newsongid", F.col("mean").alias("songavg"))
    users = table.where(F.col("level") == 2).select("newuserid", F.col("mean").alias("useravg"))
    mu = table.where(F.col("level") == 3).select(F.max("mean")).scalar()
    return Baselines(songs, users, mu)


def with_global_baseline(pairs: DataFrame, song_means: DataFrame, user_means: DataFrame,
                         mu: Column, how: str = "inner") -> DataFrame:
    """``pairs`` with ``songavg``, ``useravg`` and ``GlobalBaseline`` attached."""
    out = join_dimension(pairs, song_means.select("newsongid", "songavg"), on="newsongid", how=how)
    out = join_dimension(out, user_means.select("newuserid", "useravg"), on="newuserid", how=how)
    return out.withColumn("GlobalBaseline", F.col("songavg") + F.col("useravg") - mu)


def blend(with_baseline: DataFrame, score: str = "predictions") -> DataFrame:
    """Add ``FinalPredictions1`` and ``FinalPredictions2`` from a model score column."""
    s = F.col(score).cast("double")
    return (with_baseline
            .withColumn("FinalPredictions1", F.col("GlobalBaseline") + s)
            .withColumn("FinalPredictions2", F.col("FinalPredictions1") - F.col("useravg")))
