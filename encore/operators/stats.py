"""Listening statistics: totals, per-song and per-user aggregates, histograms.

``count`` columns count listen *rows* (copies included), not distinct partners.
Aggregations run on raw ids or codes with Spark's partial (map-side)
aggregation, so a song holding a large share of all listens costs one partial
row per task before the shuffle.  The global mean is a scalar subquery: Spark
computes it once and inlines it, with no join and no driver round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def global_mean(listens: DataFrame) -> Column:
    """Mean ``listen_count`` over all rows of ``listens``, as a scalar subquery."""
    return listens.select(F.avg("listen_count")).scalar()


def listen_totals(listens: DataFrame) -> DataFrame:
    """One row: ``row_count``, ``total_listens``, ``mu`` (null when there are no rows)."""
    return listens.agg(F.count(F.lit(1)).alias("row_count"),
                       F.sum("listen_count").alias("total_listens"),
                       F.try_divide(F.sum("listen_count"), F.count(F.lit(1))).alias("mu"))


def count_and_sum(df: DataFrame, key: str, count_name: str, sum_name: str) -> DataFrame:
    """Per ``key``: number of rows and sum of ``listen_count``."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name),
                               F.sum("listen_count").alias(sum_name))


def with_offset(stats: DataFrame, count_name: str, sum_name: str, mean_name: str,
                diff_name: str, mu: Column) -> DataFrame:
    """Add the per-key mean and its offset from the global mean ``mu``."""
    mean = F.try_divide(F.col(sum_name), F.col(count_name))
    return stats.withColumn(mean_name, mean).withColumn(diff_name, F.col(mean_name) - mu)


def song_bias(song_stats: DataFrame, mu: Column) -> DataFrame:
    """``newsongid, usercount, songlistensum, songavg, avgsongdiff`` from per-song counts."""
    return with_offset(song_stats.select("newsongid", "usercount", "songlistensum"),
                       "usercount", "songlistensum", "songavg", "avgsongdiff", mu)


def user_bias(user_stats: DataFrame, mu: Column) -> DataFrame:
    """``newuserid, songcount, userlistensum, useravg, avguserdiff`` from per-user counts."""
    return with_offset(user_stats.select("newuserid", "songcount", "userlistensum"),
                       "songcount", "userlistensum", "useravg", "avguserdiff", mu)


def song_popularity(events: DataFrame) -> DataFrame:
    """Per song code: ``usercount`` (rows) and ``popularsong`` (sum of plays)."""
    return count_and_sum(events, "newsongid", "usercount", "popularsong")


def user_activity(events: DataFrame) -> DataFrame:
    """Per user code: ``songcount`` (rows) and ``total_listen_counts`` (sum of plays)."""
    return count_and_sum(events, "newuserid", "songcount", "total_listen_counts")


def listen_count_histogram(events: DataFrame) -> DataFrame:
    """Per distinct ``listen_count`` (null is a group): rows as ``usercount`` and ``songcount``."""
    return (events.groupBy("listen_count").agg(F.count(F.lit(1)).alias("usercount"))
            .withColumn("songcount", F.col("usercount")))


def song_mean_listens(events: DataFrame) -> DataFrame:
    """Per song code: ``usercount`` (rows) and ``songavg`` (mean of non-null plays)."""
    return events.groupBy("newsongid").agg(F.count(F.lit(1)).alias("usercount"),
                                           F.avg("listen_count").alias("songavg"))


def approx_listeners(listens: DataFrame, key: str = "song_id", partner: str = "user_id",
                     precision: int = 14) -> DataFrame:
    """Estimated distinct ``partner`` values per ``key``.

    A sketch stays as small as its set of partners and has at most ``2 ** precision``
    cells, which keeps the standard error under 1%.
    """
    return listens.groupBy(key).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(partner, precision)).alias("listeners"))
