"""Scoring streamed events with the current model, and retraining on the stream.

Each micro-batch looks up the current model version in the model store and
reloads the model only when a new version has been published, so a model saved
by a batch job is picked up without restarting the stream.  Scoring is the
model's distributed ``transform`` on the batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from encore.operators import model as als
from encore.operators.listens import union_events
from encore.streaming.ingest import EventLog, Output, start_ingest, valid_events
from encore.streaming.sinks import read_log, write_batch

# A refit happens whenever the stored event count passes a multiple of this.
RETRAIN_EVERY = 10


class CurrentModel:
    """The latest published model of a store, reloaded only when its version changes."""

    def __init__(self, store: als.ModelStore):
        self.store = store
        self.path: str | None = None
        self.model: ALSModel | None = None

    def get(self) -> ALSModel:
        path = self.store.latest_path()
        if path is None:
            raise FileNotFoundError(f"no published model under {self.store.root}")
        if path != self.path:
            self.model, self.path = ALSModel.load(path), path
        return self.model


def scores_output(log: EventLog, store: als.ModelStore) -> Output:
    """Write the events of every micro-batch with their scores to ``<log>/scored``."""
    current = CurrentModel(store)
    return lambda new, batch_id: write_batch(
        als.score(current.get(), valid_events(new)), f"{log.root}/scored", batch_id)


def start_scoring(messages: DataFrame, log: EventLog, store: als.ModelStore,
                  trigger: dict | None = None, name: str = "score",
                  outputs: Sequence[Output] = ()) -> StreamingQuery:
    """Append the events, scores and rejects of every micro-batch, and feed further ``outputs``."""
    return start_ingest(messages, log, trigger, name=name, outputs=[scores_output(log, store), *outputs])


def retrain_due(before: int, after: int, every: int = RETRAIN_EVERY) -> bool:
    """True when the event count passed a multiple of ``every`` in this batch."""
    return after // every > before // every


def start_retraining(messages: DataFrame, log: EventLog, history: DataFrame,
                     stored: DataFrame, store: als.ModelStore, k: int = 20,
                     every: int = RETRAIN_EVERY, trigger: dict | None = None,
                     name: str = "retrain") -> StreamingQuery:
    """Ingest events; whenever the stored count passes a multiple of ``every``, refit.

    The refit trains on ``history`` (coded listens), the ``stored`` event log and
    every streamed event so far, publishes a new model version once saved, and
    writes ``k`` recommendations per user into ``<log>/recommendations``.  The
    event count is derived from the written log, so a replayed batch changes
    neither the count nor the decision.
    """
    spark = messages.sparkSession
    stored_count = stored.count()

    def learn(new: DataFrame, batch_id: int) -> None:
        logged = spark.read.parquet(log.events)
        after = stored_count + logged.count()
        before = after - logged.where(F.col("batch_id") == batch_id).count()
        if not retrain_due(before, after, every):
            return
        training = union_events(history, stored, logged).dropna(
            subset=["newuserid", "newsongid", "listen_count"])
        model = als.fit_als(training)
        store.publish(model, note=f"retrained after batch {batch_id}")
        write_batch(als.recommend_for_users(model, k), f"{log.root}/recommendations", batch_id)

    return start_ingest(messages, log, trigger, name=name, outputs=[learn])


def start_test_then_learn(messages: DataFrame, log: EventLog, stored: DataFrame,
                          store: als.ModelStore, trigger: dict | None = None,
                          name: str = "learn") -> StreamingQuery:
    """Score every micro-batch with a model fitted on all events before it.

    Batch 0 is scored by version 1, fitted on the ``stored`` events.  Every version is
    published to ``store``, and each batch's errors go to ``<log>/errors``, readable while
    the stream runs (:func:`read_errors`).  A replayed batch learns from the same events.
    """
    spark = messages.sparkSession

    def learn(new: DataFrame, batch_id: int) -> None:
        logged = spark.read.parquet(log.events)
        known = union_events(stored, logged.where(F.col("batch_id") < batch_id))
        model = als.fit_als(known.dropna(subset=["newuserid", "newsongid", "listen_count"]))
        store.publish(model, note=f"events before batch {batch_id}")
        scored = als.score(model, logged.where(F.col("batch_id") == batch_id))
        missing = F.isnan("prediction")
        score = F.when(missing, 0.0).otherwise(F.col("prediction").cast("double"))
        write_batch(scored.agg(F.lit(batch_id + 1).alias("model_version"),
                               F.count(F.lit(1)).alias("events"), F.count_if(missing).alias("missing"),
                               F.sum(F.pow(score - F.col("listen_count"), 2)).alias("squared_error")),
                    f"{log.root}/errors", batch_id)

    return start_ingest(messages, log, trigger, name=name, outputs=[learn])


def read_errors(log: EventLog, spark) -> DataFrame:
    """``model_version, events, missing, rmse`` of every batch with events scored so far."""
    errors = spark.read.parquet(f"{log.root}/errors").where(F.col("events") > 0)
    return errors.select("model_version", "events", "missing",
                         F.sqrt(F.col("squared_error") / F.col("events")).alias("rmse"))


def latest_recommendations(log: EventLog, spark) -> DataFrame:
    """Recommendations of the most recent refit."""
    recs = spark.read.parquet(f"{log.root}/recommendations")
    last = recs.select(F.max("batch_id")).scalar()
    return recs.where(F.col("batch_id") == last).drop("batch_id")


def read_scored(log: EventLog, spark, schema) -> DataFrame:
    """Every scored event the scoring stream has written."""
    return read_log(spark, f"{log.root}/scored", schema)
