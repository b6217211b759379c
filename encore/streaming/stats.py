"""Running and windowed listening statistics over the message stream.

Each is an output of a message stream (:mod:`encore.streaming.ingest`): a micro-batch writes
its *partial* totals per key (and per window) to its own batch folder (see
:mod:`encore.streaming.sinks`).  The batch aggregation combines rows inside each task first,
so a hot song or a hot window costs one row per task.  Current totals are the sums of the
partials, readable while the stream runs; totals of an existing event log are added once, by
key, when they are read.  Events without a code or count form a group of their own.

Windows keep no state, so every message counts in its windows however late it is.
Windows are ``window(msg_time, length, slide)``, starting at multiples of the
slide from the epoch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from encore.streaming.ingest import Output, start_stream, valid_events
from encore.streaming.sinks import read_log, write_batch

PARTS = ["events", "plays", "counted"]


def partial_totals(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: number of events, sum of non-null counts and number of non-null counts."""
    aggs = [F.count(F.lit(1)).alias("events"), F.sum("listen_count").alias("plays"),
            F.count("listen_count").alias("counted")]
    return events.groupBy(*keys).agg(*aggs) if keys else events.agg(*aggs)


def totals_schema(keys_schema: Sequence[T.StructField]) -> T.StructType:
    """Schema of a totals table: the keys, then events, plays and counted."""
    return T.StructType(list(keys_schema) + [
        T.StructField("events", T.LongType()), T.StructField("plays", T.DoubleType()),
        T.StructField("counted", T.LongType())])


def sum_partials(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add up partial totals per key (null keys form a group)."""
    summed = [F.sum(p).alias(p) for p in PARTS]
    combined = partials.groupBy(*keys).agg(*summed) if keys else partials.agg(*summed)
    return combined.withColumn("events", F.coalesce("events", F.lit(0)).cast("long"))


def totals_output(keys: Sequence[str], sink: str) -> Output:
    """Write each micro-batch's per-key totals of valid events to ``sink``."""
    return lambda new, batch_id: write_batch(partial_totals(valid_events(new), keys), sink, batch_id)


def start_running_totals(messages: DataFrame, keys: Sequence[str], sink: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """A stream that keeps only per-key totals, in ``sink``."""
    return start_stream(messages, checkpoint, [totals_output(keys, sink)], trigger)


def running_totals(spark: SparkSession, sink: str, keys: Sequence[str],
                   keys_schema: Sequence[T.StructField], existing: DataFrame | None = None) -> DataFrame:
    """Current totals: the streamed partials plus the totals of an existing event log."""
    partials = read_log(spark, sink, totals_schema(keys_schema))
    if existing is not None:
        partials = partials.unionByName(partial_totals(existing, keys))
    return sum_partials(partials, keys)


def window_partials(events: DataFrame, length: str, slide: str, keys: Sequence[str]) -> DataFrame:
    """Per window (and key) totals of timed events."""
    grouped = partial_totals(events.withColumn("_window", F.window("msg_time", length, slide)),
                             ["_window", *keys])
    return grouped.select(F.col("_window.start").alias("window_start"),
                          F.col("_window.end").alias("window_end"), *keys, *PARTS)


def windows_output(length: str, slide: str, keys: Sequence[str], sink: str) -> Output:
    """Write each micro-batch's per-window (and key) totals of valid events to ``sink``."""
    return lambda new, batch_id: write_batch(
        window_partials(valid_events(new, with_time=True), length, slide, keys), sink, batch_id)


def start_window_totals(messages: DataFrame, length: str, slide: str, keys: Sequence[str],
                        sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """A stream that keeps only per-window (and key) totals, in ``sink``."""
    return start_stream(messages, checkpoint, [windows_output(length, slide, keys, sink)], trigger)


def window_totals(spark: SparkSession, sink: str, keys_schema: Sequence[T.StructField]) -> DataFrame:
    """Current per-window (and key) totals: the sums of the written partials."""
    keys = ["window_start", "window_end"] + [f.name for f in keys_schema]
    fields = [T.StructField("window_start", T.TimestampType()),
              T.StructField("window_end", T.TimestampType())] + list(keys_schema)
    return sum_partials(read_log(spark, sink, totals_schema(fields)), keys)
