"""Streaming jobs over a folder of tables.

The ``listen_messages`` table of the folder is read as a message stream (the
folder's file source, restricted to that table); with a broker, pass a Kafka
source description instead.  Each job drains what is available
(``availableNow``) and returns the resulting table.  A deployment passes
:class:`Live`: a topic, a processing-time trigger and a folder, whose tables can
be read from another session while the job runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from encore.operators.listening import sessions
from encore.operators.model import ModelStore
from encore.operators.ordering import ordered_values
from encore.plans.context import ListenContext
from encore.plans.recommend import fit_training, model_store
from encore.schemas import EVENT_DOCUMENT
from encore.session import run_folder
from encore.sources.store import conform
from encore.sources.tables import load_table
from encore.sources.topic import read_message_stream
from encore.streaming import charts, score as scoring, stats
from encore.streaming.ingest import (EVENT_LOG_SCHEMA, TIMED_EVENT_SCHEMA, EventLog, drain, judge, start_ingest,
                                     start_stream, valid_events)
from encore.streaming.score import RETRAIN_EVERY
from encore.streaming.sinks import read_log, write_batch

INGEST_TRIGGER = {"processingTime": "1 minute"}

# Running reports the scoring job keeps next to the scored events.
REPORTS = {"event_count": [], "song_popularity": ["newsongid"], "user_activity": ["newuserid"]}

CODE = T.IntegerType()


def table_source(tables_dir: str, name: str = "listen_messages", **extra) -> dict:
    """A message-stream source over one table, stored as a file or a folder of part files."""
    return {"folder": tables_dir, "table": f"{name}.parquet", **extra}


@dataclass
class Live:
    """Where a stream job reads, when it runs and where it writes.

    By default it reads the folder's message table once and writes to a new run folder.
    """

    source: dict | None = None
    trigger: dict | None = None
    folder: str | None = None

    def messages(self, spark: SparkSession, tables_dir: str) -> DataFrame:
        return read_message_stream(spark, self.source or table_source(tables_dir))

    def root(self, spark: SparkSession, job: str) -> str:
        return self.folder or run_folder(spark, job)


ONCE = Live()


def _stored_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform(load_table(spark, tables_dir, "stored_events"), EVENT_DOCUMENT)


# ---------------------------------------------------------------- ingest

def ingest(spark: SparkSession, source: dict, log: EventLog, trigger: dict | None = None,
           allow_brackets: bool = True) -> DataFrame:
    """Run ingest until the source is drained (or for ever with a processing-time trigger)."""
    drain(start_ingest(read_message_stream(spark, source), log, trigger, allow_brackets))
    return log.read_events(spark)


def stream_ingest_events(spark: SparkSession, tables_dir: str, trigger: dict | None = None,
                         live: Live = ONCE) -> DataFrame:
    """Decode the message stream and append every valid event to the event log.

    By default the job drains the messages present; a deployment passes
    ``INGEST_TRIGGER`` (one-minute micro-batches) and runs on.
    """
    log = EventLog(live.root(spark, "stream_ingest_events"))
    drain(start_ingest(live.messages(spark, tables_dir), log, trigger or live.trigger))
    return log.read_events(spark)


def stream_score_store(spark: SparkSession, tables_dir: str, live: Live = ONCE) -> DataFrame:
    """Score streamed events with the latest published model and store them.

    The model is first fitted on the folder's training listens and published,
    as the batch recommender does; the stream then scores with whatever version
    is current at each micro-batch.  The same read feeds the reports of :func:`running_reports`.
    """
    fit_training(ListenContext.open(spark, tables_dir, "stream_score_store"), publish=True)
    log = EventLog(live.root(spark, "stream_score_store"))
    reports = [stats.totals_output(keys, f"{log.root}/{name}") for name, keys in REPORTS.items()]
    drain(scoring.start_scoring(live.messages(spark, tables_dir), log, model_store(spark, tables_dir),
                                live.trigger, outputs=reports))
    scored_schema = T.StructType(EVENT_LOG_SCHEMA.fields + [
        T.StructField("prediction", T.FloatType())])
    return scoring.read_scored(log, spark, scored_schema)


def running_reports(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Event count, song popularity and user activity so far of a scoring stream writing to ``folder``."""
    return {name: stats.running_totals(spark, f"{folder}/{name}", keys, [T.StructField(k, CODE) for k in keys])
            for name, keys in REPORTS.items()}


def stream_retrain_recommend(spark: SparkSession, tables_dir: str, live: Live = ONCE) -> DataFrame:
    """Ingest events and refit whenever the stored event count passes a multiple of ten.

    Returns the recommendations of the latest refit (20 songs per user).
    """
    ctx = ListenContext.open(spark, tables_dir, "stream_retrain_recommend")
    log = EventLog(live.root(spark, "stream_retrain_recommend"))
    history = ctx.ratings.select("newuserid", "newsongid", "listen_count", "tid")
    query = scoring.start_retraining(live.messages(spark, tables_dir), log, history,
                                     _stored_events(spark, tables_dir), model_store(spark, tables_dir),
                                     trigger=live.trigger)
    drain(query)
    return scoring.latest_recommendations(log, spark)


def scored_errors(spark: SparkSession, source: dict, stored: DataFrame, folder: str,
                  trigger: dict | None = None) -> DataFrame:
    """Held-out error of streamed events per model version, each event scored before it is learnt.

    ``stored`` holds the events known at the start.  Models are kept in ``folder``.
    """
    log = EventLog(folder)
    drain(scoring.start_test_then_learn(read_message_stream(spark, source), log,
                                        conform(stored, EVENT_DOCUMENT),
                                        ModelStore(spark, f"{folder}/models"), trigger))
    return scoring.read_errors(log, spark)


# ---------------------------------------------------------------- running statistics

def _running(spark: SparkSession, tables_dir: str, job: str, keys: list[str], live: Live) -> DataFrame:
    folder = live.root(spark, job)
    sink = f"{folder}/totals"
    drain(stats.start_running_totals(live.messages(spark, tables_dir), keys, sink,
                                     f"{folder}/checkpoints/totals", live.trigger))
    stored = _stored_events(spark, tables_dir)
    key_types = {"listen_count": T.DoubleType()}
    keys_schema = [T.StructField(k, key_types.get(k, CODE)) for k in keys]
    return stats.running_totals(spark, sink, keys, keys_schema, stored)


def stream_event_count(spark: SparkSession, tables_dir: str, live: Live = ONCE) -> DataFrame:
    """Running number of events: the stored log plus valid streamed messages."""
    return _running(spark, tables_dir, "stream_event_count", [], live).select("events")


def stream_song_popularity(spark: SparkSession, tables_dir: str, live: Live = ONCE) -> DataFrame:
    """Running per-song events and plays: the stored log plus the stream."""
    totals = _running(spark, tables_dir, "stream_song_popularity", ["newsongid"], live)
    return totals.select("newsongid", F.col("events").alias("usercount"),
                         F.col("plays").alias("popularsong"))


def stream_user_activity(spark: SparkSession, tables_dir: str, live: Live = ONCE) -> DataFrame:
    """Running per-user events and plays: the stored log plus the stream."""
    totals = _running(spark, tables_dir, "stream_user_activity", ["newuserid"], live)
    return totals.select("newuserid", F.col("events").alias("songcount"),
                         F.col("plays").alias("total_listen_counts"))


def stream_listen_histogram(spark: SparkSession, tables_dir: str, live: Live = ONCE) -> DataFrame:
    """Running events per play count (null a group): the stored log plus the stream."""
    totals = _running(spark, tables_dir, "stream_listen_histogram", ["listen_count"], live)
    return totals.select("listen_count", F.col("events").alias("usercount"),
                         F.col("events").alias("songcount"))


def stream_song_mean(spark: SparkSession, tables_dir: str, live: Live = ONCE) -> DataFrame:
    """Running per-song events and mean plays: the stored log plus the stream."""
    totals = _running(spark, tables_dir, "stream_song_mean", ["newsongid"], live)
    return totals.select("newsongid", F.col("events").alias("usercount"),
                         F.try_divide(F.col("plays"), F.col("counted")).alias("songavg"))


# ---------------------------------------------------------------- windows

def _windowed(spark: SparkSession, tables_dir: str, job: str, length: str, slide: str,
              keys: list[str], live: Live) -> DataFrame:
    folder = live.root(spark, job)
    sink = f"{folder}/windows"
    drain(stats.start_window_totals(live.messages(spark, tables_dir), length, slide, keys, sink,
                                    f"{folder}/checkpoints/windows", live.trigger))
    return stats.window_totals(spark, sink, [T.StructField(k, CODE) for k in keys])


def stream_window_counts(spark: SparkSession, tables_dir: str, live: Live = ONCE) -> DataFrame:
    """Valid messages per 200-second window of message time, sliding by 60 seconds."""
    totals = _windowed(spark, tables_dir, "stream_window_counts", "200 seconds", "60 seconds", [], live)
    return totals.select("window_start", "window_end", "events")


def stream_sliding_window_counts(spark: SparkSession, tables_dir: str, live: Live = ONCE) -> DataFrame:
    """Valid messages per 200-second window of message time, sliding by 100 seconds."""
    totals = _windowed(spark, tables_dir, "stream_sliding_window_counts", "200 seconds",
                       "100 seconds", [], live)
    return totals.select("window_start", "window_end", "events")


def stream_windowed_song_popularity(spark: SparkSession, tables_dir: str, live: Live = ONCE) -> DataFrame:
    """Per 200-second window (sliding by 100 s) and song: events and plays."""
    totals = _windowed(spark, tables_dir, "stream_windowed_song_popularity", "200 seconds",
                       "100 seconds", ["newsongid"], live)
    return totals.select("window_start", "newsongid", F.col("events").alias("usercount"),
                         F.col("plays").alias("popularsong"))


def stream_windowed_user_activity(spark: SparkSession, tables_dir: str, live: Live = ONCE) -> DataFrame:
    """Per 200-second window (sliding by 100 s) and user: events and plays."""
    totals = _windowed(spark, tables_dir, "stream_windowed_user_activity", "200 seconds",
                       "100 seconds", ["newuserid"], live)
    return totals.select("window_start", "newuserid", F.col("events").alias("songcount"),
                         F.col("plays").alias("total_listen_counts"))


def stream_daily_charts(spark: SparkSession, tables_dir: str, live: Live = ONCE) -> DataFrame:
    """Each UTC day's ten most played songs, their listeners and their place the day before.

    With a processing-time trigger the job runs on, and :func:`encore.streaming.charts.daily_charts`
    reads the charts so far from ``<folder>/plays``.
    """
    folder = live.root(spark, "stream_daily_charts")
    drain(start_stream(live.messages(spark, tables_dir), f"{folder}/checkpoints/charts",
                       [charts.daily_plays_output(f"{folder}/plays")], live.trigger))
    return charts.daily_charts(spark, f"{folder}/plays")


def stream_listening_sessions(spark: SparkSession, tables_dir: str, live: Live = ONCE) -> DataFrame:
    """Sessions of each user's events: how long people listen and how much they play.

    The stream keeps events with their time; sessions are made from all of them, so a late
    message can still join two.
    """
    folder = live.root(spark, "stream_listening_sessions")
    keep = lambda new, batch_id: write_batch(valid_events(new, with_time=True), f"{folder}/events", batch_id)
    drain(start_stream(live.messages(spark, tables_dir), f"{folder}/checkpoints/events", [keep], live.trigger))
    return sessions(read_log(spark, f"{folder}/events", TIMED_EVENT_SCHEMA), run_folder(spark, "sessions"))


# ---------------------------------------------------------------- retrain schedule

def retrain_schedule(spark: SparkSession, tables_dir: str, interval: str = "60 seconds",
                     every: int = RETRAIN_EVERY) -> DataFrame:
    """After which micro-batches a refit happens, batches being ``interval`` slices of message time.

    The running total starts at the stored event count; a batch triggers a refit
    when ``floor(total / every)`` grows.  The running sum over batches uses the
    range-partitioned ordered sum, so no single task sees every batch.
    """
    folder = run_folder(spark, "retrain_schedule")
    valid = judge(load_table(spark, tables_dir, "listen_messages")).where(F.col("reason").isNull())
    batches = (valid.groupBy(F.window("msg_time", interval).start.alias("batch_start"))
               .agg(F.count(F.lit(1)).alias("events")))
    running = ordered_values(batches, [F.asc("batch_start")], "_running", f"{folder}/staged",
                             kind="sum", value="events")
    stored_count = load_table(spark, tables_dir, "stored_events").select(F.count(F.lit(1))).scalar()
    total = (stored_count + F.col("_running")).cast("long")
    before = total - F.col("events")
    return running.select(
        "batch_start", "events", total.alias("total"),
        (F.floor(total / every) > F.floor(before / every)).alias("retrain"))
