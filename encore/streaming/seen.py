"""Offsets taken from a topic, one bit each.

A broker may deliver a message again at any later time.  To tell, a stream keeps one bitmap for
every 32,768 offsets of a topic partition: 4 KB instead of a row of state for each message.
Every micro-batch writes the bitmaps of its new offsets to its own folder, as the other sinks
do.  Every so many batches the written bitmaps also take in all earlier ones, so a batch reads
only the folders since then.  A replayed batch looks at the batches before it alone and finds
the same messages new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from encore.streaming.sinks import BATCH_COLUMN, write_batch

# Batches whose bitmaps are kept apart before they are merged.
MERGE_EVERY = 50

RANGE = ["topic", "partition", "_range"]


def _places(messages: DataFrame) -> DataFrame:
    return messages.withColumns({"_range": F.bitmap_bucket_number("offset"),
                                 "_place": F.bitmap_bit_position("offset")})


def _holds(bitmap: str, place: str):
    """True if bit ``place`` of a bitmap is set."""
    byte = F.substring(F.col(bitmap), F.floor(F.col(place) / 8).cast("int") + 1, F.lit(1))
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (F.col(place) % 8).cast("int")) == 1


class SeenOffsets:
    """The offsets that the micro-batches of one stream have taken, under ``root``."""

    def __init__(self, spark: SparkSession, root: str, merge_every: int = MERGE_EVERY):
        self.spark, self.root, self.merge_every = spark, root, merge_every

    def before(self, batch_id: int) -> DataFrame | None:
        """Bitmaps of the offsets taken before ``batch_id``; a range can have several."""
        if batch_id == 0:
            return None
        merged = (batch_id - 1) // self.merge_every * self.merge_every
        return (self.spark.read.parquet(self.root)
                .where(F.col(BATCH_COLUMN).between(merged, batch_id - 1)).drop(BATCH_COLUMN))

    def new_messages(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """The rows of ``messages`` (one a message) whose offset no earlier batch has taken."""
        before = self.before(batch_id)
        if before is None:
            return messages
        known = before.groupBy(*RANGE).agg(F.bitmap_or_agg("bitmap").alias("_bitmap"))
        found = _places(messages).join(known, RANGE, "left")
        new = F.col("_bitmap").isNull() | ~_holds("_bitmap", "_place")
        return found.where(new).select(*messages.columns)

    def add(self, messages: DataFrame, batch_id: int) -> None:
        """Write the offsets of a batch's new ``messages``, replacing an earlier attempt."""
        bitmaps = (_places(messages).groupBy(*RANGE)
                   .agg(F.bitmap_construct_agg("_place").alias("bitmap")))
        before = self.before(batch_id) if batch_id % self.merge_every == 0 else None
        if before is not None:
            bitmaps = (bitmaps.unionByName(before).groupBy(*RANGE)
                       .agg(F.bitmap_or_agg("bitmap").alias("bitmap")))
        write_batch(bitmaps, self.root, batch_id)
