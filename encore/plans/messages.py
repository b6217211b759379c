"""Message jobs: encode events, decode and quarantine messages, publish listens.

Messages are counted once per ``(topic, partition, offset)``: an exact
redelivery is the same message, while a resend under a new offset is a new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from encore.functions.codec import decode_fields, encode_value, reject_reason
from encore.operators.listening import next_songs
from encore.operators.listens import events_of
from encore.plans.context import ListenContext
from encore.schemas import EVENT, EVENT_COLUMNS, EVENT_DOCUMENT, MESSAGE_KEY
from encore.session import run_folder
from encore.sources.store import conform, read_collection, with_missing_fields, write_collection
from encore.sources.tables import load_table, materialize, write_table
from encore.sources.topic import write_messages
from encore.streaming.ingest import judge, valid_events as events_in

DECODED_COLUMNS = MESSAGE_KEY + ["newuserid", "newsongid", "listen_count", "tid"]

# Number of listens the first-listens publisher sends.
FIRST_LISTENS = 10_000


def distinct_messages(messages: DataFrame, *more: str) -> DataFrame:
    """Key, value and ``more`` columns, once per ``(topic, partition, offset)``.

    Copies are equal in every column, so a hash aggregation finds them without sorting.
    """
    return messages.select(*MESSAGE_KEY, "value", *more).distinct()


def with_verdict(messages: DataFrame, allow_brackets: bool = True) -> DataFrame:
    """Messages with ``reason`` (null when valid) and the decoded event columns."""
    return messages.select("*", reject_reason("value", allow_brackets).alias("reason"),
                           *decode_fields("value", allow_brackets))


def valid_events(verdict: DataFrame) -> DataFrame:
    """The decoded events of messages that passed every check."""
    return verdict.where(F.col("reason").isNull()).select(*DECODED_COLUMNS)


def rejects(verdict: DataFrame) -> DataFrame:
    """Messages that failed a check, with the first failing one."""
    return verdict.where(F.col("reason").isNotNull()).select(*MESSAGE_KEY, "value", "reason")


def decode_split(messages: DataFrame, folder: str, allow_brackets: bool = True) -> DataFrame:
    """Decode distinct messages in one pass, writing ``status=accepted`` and
    ``status=rejected`` folders.

    Returns the accepted events, read back from storage.
    """
    # Checks first: accepted messages then meet their copies as numbers, without their text.
    verdict = with_verdict(messages.select(*MESSAGE_KEY, "value"), allow_brackets)
    accepted = F.col("reason").isNull()
    staged = verdict.withColumns({"value": F.when(~accepted, F.col("value")),
                                  "status": F.when(accepted, F.lit("accepted")).otherwise(F.lit("rejected"))
                                  }).distinct()
    write_table(staged, folder, partition_by=["status"])
    # The filter on the partition column prunes the rejected folder from the scan.
    stored = messages.sparkSession.read.parquet(folder)
    return stored.where(F.col("status") == "accepted").select(*DECODED_COLUMNS)


def read_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The rejected messages a :func:`decode_split` wrote to ``folder``."""
    return (spark.read.parquet(folder).where(F.col("status") == "rejected")
            .select(*MESSAGE_KEY, "value", "reason"))


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events from messages of either layout; invalid ones go to a rejects output."""
    folder = run_folder(spark, "decode_messages")
    return decode_split(load_table(spark, tables_dir, "listen_messages"), f"{folder}/decoded")


def decode_events_plain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events from plain messages only; bracketed values are rejected."""
    folder = run_folder(spark, "decode_events_plain")
    return decode_split(load_table(spark, tables_dir, "listen_messages"), f"{folder}/decoded",
                        allow_brackets=False)


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct message that cannot be decoded, with the first failing check."""
    messages = load_table(spark, tables_dir, "listen_messages")
    # Rejects are few: set them aside before copies meet in a shuffle.
    bad = distinct_messages(messages.where(reject_reason("value").isNotNull()))
    return bad.select("*", reject_reason("value").alias("reason"))


def message_rejects_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct undecodable messages counted by their first failing check."""
    bad = quarantine_bad_messages(spark, tables_dir)
    return bad.groupBy("reason").agg(F.count(F.lit(1)).alias("messages"))


def stored_and_sent(stored: DataFrame, messages: DataFrame) -> DataFrame:
    """Every event once, with the number of stored documents and of valid messages that hold it.

    Events are the same if all four fields agree, null equal to null.
    """
    sent = judge(messages).where(F.col("reason").isNull())
    rows = (events_of(stored).withColumns({"stored": F.lit(1), "sent": F.lit(0)})
            .unionByName(events_of(sent).withColumns({"stored": F.lit(0), "sent": F.lit(1)})))
    return rows.groupBy(*EVENT_COLUMNS).agg(F.sum("stored").alias("stored"), F.sum("sent").alias("sent"))


def rebuild_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event log after an outage, written anew: events stored, only in the topic, or both."""
    stored = conform(load_table(spark, tables_dir, "stored_events"), EVENT_DOCUMENT)
    events = stored_and_sent(stored, load_table(spark, tables_dir, "listen_messages"))
    return materialize(events, f"{run_folder(spark, 'rebuild_event_log')}/events")


def songs_played_next(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every song, the ten songs that listeners most often play after it."""
    folder = run_folder(spark, "songs_played_next")
    judged = judge(load_table(spark, tables_dir, "listen_messages"))
    return next_songs(materialize(events_in(judged, with_time=True), f"{folder}/events"), folder)


DOCUMENT_SCHEMA = T.StructType(EVENT.fields + [T.StructField("source", T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType())]))])


def event_documents(spark: SparkSession, tables_dir: str, fmt: str = "json",
                    path: str | None = None) -> DataFrame:
    """Append streamed events to a collection of event documents and read it all back.

    Documents leave out fields that are null.  Those of streamed events say where they came
    from in a nested ``source``.  The schema is inferred from the documents; a field that none
    of them has is null.
    """
    path = path or f"{run_folder(spark, 'event_documents')}/events"
    write_collection(load_table(spark, tables_dir, "stored_events"), fmt, path)
    new = judge(load_table(spark, tables_dir, "listen_messages")).where(F.col("reason").isNull())
    write_collection(new.select(*EVENT_COLUMNS, F.struct(*MESSAGE_KEY).alias("source")), fmt, path)
    found = with_missing_fields(read_collection(spark, fmt, path), DOCUMENT_SCHEMA)
    return found.select(*EVENT_COLUMNS, *[F.col(f"source.{name}") for name in MESSAGE_KEY])


def encode_events(spark: SparkSession, tables_dir: str, brackets: bool) -> DataFrame:
    """Stored events with all four fields as message values."""
    stored = conform(load_table(spark, tables_dir, "stored_events"), EVENT_DOCUMENT)
    complete = stored.dropna(subset=["newuserid", "newsongid", "listen_count", "tid"])
    return complete.select("_id", encode_value("newuserid", "newsongid", "listen_count", "tid",
                                               brackets=brackets).alias("value"))


def encode_events_plain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored events as plain ``user,song,count,tid`` values."""
    return encode_events(spark, tables_dir, brackets=False)


def encode_events_tuple(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored events as bracketed ``(user,song,count,tid)`` values."""
    return encode_events(spark, tables_dir, brackets=True)


def listen_messages(coded: DataFrame, brackets: bool) -> DataFrame:
    """``key`` (the user code) and encoded ``value`` of coded listens.

    Keying by user spreads the topic over its partitions while keeping each
    user's listens in order.
    """
    return coded.select(F.col("newuserid").cast("string").alias("key"),
                        encode_value("newuserid", "newsongid", "listen_count", "tid",
                                     brackets=brackets).alias("value"))


def publish(spark: SparkSession, messages: DataFrame, sink: dict | None, job: str) -> DataFrame:
    """Write ``messages`` to ``sink`` (a topic, or by default a message folder) and return them."""
    if sink is None:
        sink = {"folder": f"{run_folder(spark, job)}/messages"}
    write_messages(messages, sink)
    if "folder" in sink:
        return spark.read.format(sink.get("format", "parquet")).load(sink["folder"])
    return messages


def publish_first_listens(spark: SparkSession, tables_dir: str, sink: dict | None = None,
                          n: int = FIRST_LISTENS) -> DataFrame:
    """The ``n`` listens with the smallest ``tid`` as keyed bracketed messages.

    ``orderBy(...).limit(n)`` is a bounded top-k: each task keeps its best ``n``.
    """
    ctx = ListenContext.open(spark, tables_dir, "publish_first_listens")
    first = ctx.dictionaries.encode(ctx.listens.orderBy("tid").limit(n))
    return publish(spark, listen_messages(first, brackets=True), sink, "publish_first_listens")


def publish_all_listens(spark: SparkSession, tables_dir: str, sink: dict | None = None) -> DataFrame:
    """Every listen as a keyed plain message."""
    ctx = ListenContext.open(spark, tables_dir, "publish_all_listens")
    return publish(spark, listen_messages(ctx.coded, brackets=False), sink, "publish_all_listens")

