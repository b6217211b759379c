"""Daily song charts kept while events stream in.

Every micro-batch writes the plays of each (day, song, listener) it holds.  A chart adds them
up when it is read, so it is readable at any time, a late message corrects its own day, and
listeners are counted exactly however their events fall into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from encore.streaming.ingest import Output, valid_events
from encore.streaming.sinks import read_log, write_batch

PLAYS_SCHEMA = T.StructType([
    T.StructField("chart_date", T.DateType()), T.StructField("newsongid", T.IntegerType()),
    T.StructField("newuserid", T.IntegerType()), T.StructField("plays", T.DoubleType())])

SONGS_PER_DAY = 10


def daily_plays_output(sink: str) -> Output:
    """Write each micro-batch's plays per UTC day, song and listener to ``sink``."""
    def write(new: DataFrame, batch_id: int) -> None:
        day = F.date_from_unix_date(F.floor(F.unix_seconds("msg_time") / 86400).cast("int"))
        plays = (valid_events(new, with_time=True)
                 .groupBy(day.alias("chart_date"), "newsongid", "newuserid")
                 .agg(F.sum("listen_count").alias("plays")))
        write_batch(plays, sink, batch_id)
    return write


def daily_charts(spark: SparkSession, sink: str, songs: int = SONGS_PER_DAY) -> DataFrame:
    """``chart_date, rank, newsongid, plays, listeners, previous_rank`` of each day's top songs.

    Songs are ranked by plays to 6 decimals, then by code.  Listeners are counted for charted
    songs alone: at most ``songs`` a day, so the chart is a small table beside the plays.
    """
    plays = read_log(spark, sink, PLAYS_SCHEMA)
    order = Window.partitionBy("chart_date").orderBy(F.desc(F.round("plays", 6)), "newsongid")
    chart = (plays.groupBy("chart_date", "newsongid").agg(F.sum("plays").alias("plays"))
             .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= songs))
    key = ["chart_date", "newsongid"]
    listeners = (plays.join(chart.select(*key), key, "left_semi").groupBy(*key)
                 .agg(F.count_distinct("newuserid").alias("listeners")))
    day_before = chart.select(F.date_add("chart_date", 1).alias("chart_date"), "newsongid",
                              F.col("rank").alias("previous_rank"))
    return (chart.join(listeners, key).join(day_before, key, "left")
            .select("chart_date", "rank", "newsongid", "plays", "listeners", "previous_rank"))
