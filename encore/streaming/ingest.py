"""Streaming ingest: decode listen messages once and feed every output from them.

A topic is read by one stream.  Each micro-batch judges and decodes its messages, keeps the
first delivery of each ``(topic, partition, offset)`` (:mod:`encore.streaming.seen`) and hands
them to the stream's outputs: the event log, the rejects log, scores, running totals, charts.
Each output writes the batch to its own folder with overwrite.  If a batch fails between two
outputs, Spark runs it again with the same messages, and every output writes the same rows
again; none is lost or repeated.  No watermark is set: a message counts however late it is.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from encore.functions.codec import decode_fields, reject_reason
from encore.schemas import MESSAGE_KEY
from encore.streaming.seen import SeenOffsets
from encore.streaming.sinks import read_log, write_batch

EVENT_LOG_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("newuserid", T.IntegerType()),
    T.StructField("newsongid", T.IntegerType()),
    T.StructField("listen_count", T.DoubleType()),
    T.StructField("tid", T.LongType()),
])

TIMED_EVENT_SCHEMA = T.StructType(EVENT_LOG_SCHEMA.fields + [
    T.StructField("msg_time", T.TimestampType())])

REJECT_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType()),
])


# Writes one micro-batch of judged new messages; its number names the folder.
Output = Callable[[DataFrame, int], None]


def judge(messages: DataFrame, allow_brackets: bool = True) -> DataFrame:
    """Distinct messages with the event they hold, or the ``reason`` and text of their rejection.

    Copies are equal in every column.  Checks come first, so that numbers rather than texts
    are compared to find them.
    """
    reason = reject_reason("value", allow_brackets)
    return messages.select(*MESSAGE_KEY, "msg_time", reason.alias("reason"),
                           F.when(reason.isNotNull(), F.col("value")).alias("value"),
                           *decode_fields("value", allow_brackets)).distinct()


def valid_events(judged: DataFrame, with_time: bool = False) -> DataFrame:
    """Events of the messages that passed every check (with ``msg_time`` if asked)."""
    schema = TIMED_EVENT_SCHEMA if with_time else EVENT_LOG_SCHEMA
    return judged.where(F.col("reason").isNull()).select(*schema.fieldNames())


@dataclass
class EventLog:
    """Folders of an ingest pipeline: event log, rejects and query checkpoints."""

    root: str

    @property
    def events(self) -> str:
        return f"{self.root}/events"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def read_events(self, spark: SparkSession) -> DataFrame:
        return read_log(spark, self.events, EVENT_LOG_SCHEMA)

    def read_rejects(self, spark: SparkSession) -> DataFrame:
        return read_log(spark, self.rejects, REJECT_SCHEMA)


def apply_trigger(writer, trigger: dict | None):
    """``{"availableNow": True}`` drains what is there; ``{"processingTime": "1 minute"}`` runs on."""
    return writer.trigger(**(trigger or {"availableNow": True}))


def start_stream(messages: DataFrame, checkpoint: str, outputs: Sequence[Output],
                 trigger: dict | None = None, allow_brackets: bool = True) -> StreamingQuery:
    """Feed the new messages of every micro-batch to all ``outputs``, in order."""
    seen = SeenOffsets(messages.sparkSession, f"{checkpoint}-seen")

    def write(batch: DataFrame, batch_id: int) -> None:
        new = seen.new_messages(judge(batch, allow_brackets), batch_id).persist()
        for output in [*outputs, seen.add]:
            output(new, batch_id)
        new.unpersist()

    writer = messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return apply_trigger(writer, trigger).start()


def log_output(log: EventLog) -> Output:
    """Append valid events to ``log.events`` and rejects to ``log.rejects``."""
    def write(new: DataFrame, batch_id: int) -> None:
        write_batch(valid_events(new), log.events, batch_id)
        write_batch(new.where(F.col("reason").isNotNull()).select(*REJECT_SCHEMA.fieldNames()),
                    log.rejects, batch_id)
    return write


def start_ingest(messages: DataFrame, log: EventLog, trigger: dict | None = None,
                 allow_brackets: bool = True, name: str = "ingest",
                 outputs: Sequence[Output] = ()) -> StreamingQuery:
    """Start appending events and rejects to ``log``, and feed further ``outputs`` from the same read."""
    return start_stream(messages, log.checkpoint(name), [log_output(log), *outputs], trigger, allow_brackets)


def drain(query: StreamingQuery) -> None:
    """Wait for a query started with an ``availableNow`` trigger to finish."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()
