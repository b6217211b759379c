"""Listens: the play-count rows the recommender learns from.

A *listen* is a play-count row with a user id, a song id and a count.  Every
such row counts, exact copies and zero, negative or fractional counts included;
ids are exact strings (case and blanks matter).  Rows lacking a field are set
aside as rejects rather than silently dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from encore.schemas import EVENT_COLUMNS
from encore.session import shuffle_partitions

LISTEN_COLUMNS = ["tid", "user_id", "song_id", "listen_count"]

# Coded listens that one task gathers into pairs of user and song.
PAIRS_PER_TASK = 1_000_000

# Seed of the hash split; part of every training/test assignment.
SPLIT_SEED = 42
# Percentage of hash buckets that go to training.
TRAINING_PERCENT = 80


def is_listen() -> Column:
    """True for rows with a user id, a song id and a count."""
    return (F.col("user_id").isNotNull() & F.col("song_id").isNotNull()
            & F.col("listen_count").isNotNull())


def listens(play_counts: DataFrame) -> DataFrame:
    """Play-count rows with non-null user id, song id and count, all kept."""
    return play_counts.select(*LISTEN_COLUMNS).where(is_listen())


def rejected_listens(play_counts: DataFrame) -> DataFrame:
    """Play-count rows that are not listens (a null id or count)."""
    return play_counts.where(~is_listen())


def repair_ids(records: DataFrame) -> DataFrame:
    """``records`` with ``_user`` and ``_song``: ids without outer blanks, ASCII letters in one case."""
    small, capital = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return records.withColumns({"_user": F.translate(F.trim("user_id"), capital, small),
                                "_song": F.translate(F.trim("song_id"), small, capital)})


def is_rating() -> Column:
    """True for records of :func:`repair_ids` with well-formed ids and a finite count above 0."""
    count = F.col("listen_count")
    return F.coalesce(F.col("_user").rlike(r"^[0-9a-f]{40}\z") & F.col("_song").rlike(r"^SO[A-Z0-9]{16}\z")
                      & (count > 0) & (count < float("inf")), F.lit(False))


def training_flag(tid: Column | str = "tid", seed: int = SPLIT_SEED,
                  percent: int = TRAINING_PERCENT) -> Column:
    """True for records on the training side of the reproducible hash split.

    The bucket is the first 8 hex digits of ``md5('<seed>:' || tid)`` modulo
    100; buckets below ``percent`` train.  It depends on ``tid`` alone, so exact
    copies share a side and the split ignores partitioning and row order.
    """
    t = F.col(tid) if isinstance(tid, str) else tid
    digest = F.md5(F.concat(F.lit(f"{seed}:"), t.cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100
    return bucket < percent


def with_split(df: DataFrame, seed: int = SPLIT_SEED, percent: int = TRAINING_PERCENT) -> DataFrame:
    """``df`` with ``is_training`` from the hash split on ``tid``."""
    return df.withColumn("is_training", training_flag("tid", seed, percent))


def random_split(df: DataFrame, weights: tuple[float, float] = (0.8, 0.2),
                 seed: int = SPLIT_SEED) -> tuple[DataFrame, DataFrame]:
    """Seeded row-level split; reproducible only for the same partitioning."""
    train, test = df.randomSplit(list(weights), seed)
    return train, test


def events_of(df: DataFrame) -> DataFrame:
    """The four event columns, codes as int, matched by name."""
    return df.select(F.col("newuserid").cast("int").alias("newuserid"),
                     F.col("newsongid").cast("int").alias("newsongid"),
                     F.col("listen_count").cast("double").alias("listen_count"),
                     F.col("tid").cast("bigint").alias("tid"))


def gathered_pairs(coded: DataFrame, pair: tuple[str, str] = ("newuserid", "newsongid"),
                   rows: int | None = None) -> DataFrame:
    """``coded`` listens with those of one user and song, or of another ``pair``, in one task.

    Tasks grow in number with the listens, so each holds a bounded number of pairs.  ``rows``
    spares counting listens that are not read from a written table.
    """
    rows = coded.count() if rows is None else rows
    return coded.repartition(max(shuffle_partitions(coded.sparkSession), -(-rows // PAIRS_PER_TASK)), *pair)


def union_events(*frames: DataFrame) -> DataFrame:
    """Stack event tables by column name; duplicates stay (a bag union)."""
    out = events_of(frames[0])
    for frame in frames[1:]:
        out = out.unionByName(events_of(frame))
    return out.select(*EVENT_COLUMNS)
