"""How users listen: which song comes next, and sessions of events close in time.

Both follow a user's events in order.  Events are first followed within an hour, then the hours
are joined end to end, so no task holds all events of a busy user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.window import WindowSpec

from encore.schemas import MESSAGE_KEY
from encore.sources.tables import materialize

NEXT_SONGS = 10
SESSION_GAP_MINUTES = 30


def _hour() -> Column:
    return F.floor(F.unix_seconds("msg_time") / 3600).alias("hour")


def song_changes(events: DataFrame) -> DataFrame:
    """``newsongid, next_songid, follows``: how often a user went from one song to the other.

    Events of one time are in order of topic, partition and offset.  An event that repeats the
    song before it belongs to the same play.
    """
    rows = events.select("newuserid", "newsongid", _hour(), F.struct("msg_time", *MESSAGE_KEY).alias("at"))
    following = F.lead("newsongid").over(Window.partitionBy("newuserid", "hour").orderBy("at"))
    within = rows.select("newsongid", following.alias("next_songid"))
    hours = rows.groupBy("newuserid", "hour").agg(F.min_by("newsongid", "at").alias("first"),
                                                  F.max_by("newsongid", "at").alias("last"))
    following = F.lead("first").over(Window.partitionBy("newuserid").orderBy("hour"))
    across = hours.select(F.col("last").alias("newsongid"), following.alias("next_songid"))
    return (within.union(across).where(F.col("newsongid") != F.col("next_songid"))
            .groupBy("newsongid", "next_songid").agg(F.count(F.lit(1)).alias("follows")))


def next_songs(events: DataFrame, folder: str, most: int = NEXT_SONGS) -> DataFrame:
    """``newsongid, next_songid, rank, follows, share`` of the songs that most often come next.

    ``share`` is of all plays of the song that another one follows.  Ties go to the smaller code.
    """
    changes = materialize(song_changes(events), f"{folder}/changes")
    plays = changes.groupBy("newsongid").agg(F.sum("follows").alias("followed"))
    order = Window.partitionBy("newsongid").orderBy(F.desc("follows"), "next_songid")
    best = changes.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return best.join(plays, "newsongid").select("newsongid", "next_songid", "rank", "follows",
                                                (F.col("follows") / F.col("followed")).alias("share"))


def sessions(events: DataFrame, folder: str, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """``newuserid, session_start, session_end, events, songs, plays`` of every session.

    A session goes on while a user's next event is at most ``gap_minutes`` away.
    """
    def begins(start: str, stop: str, order: WindowSpec) -> Column:
        apart = F.unix_micros(start) - F.unix_micros(F.lag(stop).over(order)) > gap_minutes * 60_000_000
        return F.coalesce(apart, F.lit(True))

    part = ["newuserid", "hour", "part"]
    order = Window.partitionBy("newuserid", "hour").orderBy("msg_time")
    parts = (events.select("newuserid", "newsongid", "listen_count", "msg_time", _hour())
             .withColumn("new", begins("msg_time", "msg_time", order).cast("int"))
             .withColumn("part", F.sum("new").over(order))
             .groupBy(*part, "newsongid").agg(F.min("msg_time").alias("start"), F.max("msg_time").alias("stop"),
                                              F.count(F.lit(1)).alias("events"), F.sum("listen_count").alias("plays")))
    parts = materialize(parts, f"{folder}/parts")
    # A few parts an hour and user.
    order = Window.partitionBy("newuserid").orderBy("start")
    spans = (parts.groupBy(*part).agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
             .withColumn("begin", F.when(begins("start", "stop", order), F.col("start")))
             .select(*part, F.last("begin", ignorenulls=True).over(order).alias("session_start")))
    songs = (parts.join(spans, part).groupBy("newuserid", "session_start", "newsongid")
             .agg(F.max("stop").alias("stop"), F.sum("events").alias("events"), F.sum("plays").alias("plays")))
    return songs.groupBy("newuserid", "session_start").agg(
        F.max("stop").alias("session_end"), F.sum("events").alias("events"),
        F.count(F.lit(1)).alias("songs"), F.sum("plays").alias("plays"))
