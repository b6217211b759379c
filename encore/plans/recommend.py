"""Model jobs: fit, evaluate, recommend and blend.

All jobs fit on the training side of the hash split of coded listens and score
the test side.  A fitted model is published to a model store of its folder of
tables (under ``<shared>/encore/models/listens``): each fit becomes a new version
and replaces the previous one as the current model.
"""

from __future__ import annotations

import hashlib

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from encore.operators import model as als
from encore.operators.blend import baseline_tables, blend, with_global_baseline
from encore.operators.catalogue import coded_first_entries
from encore.operators.listens import training_flag, union_events
from encore.operators.ranking import top_ranked_per_user
from encore.plans.context import ListenContext
from encore.plans.messages import decode_split
from encore.schemas import EVENT_DOCUMENT
from encore.session import store_folder
from encore.sources.store import conform
from encore.sources.tables import materialize, write_table

MODEL_STORE = "models/listens"
CANDIDATES_PER_USER = 20
USERS_PER_SONG = 10
TOP_SONGS = 3

SCORED_COLUMNS = ["tid", "newuserid", "newsongid", "listen_count", "prediction"]


def model_store(spark: SparkSession, listens: str) -> als.ModelStore:
    """The shared, versioned store of models fitted on the listens of one folder of tables."""
    name = hashlib.md5(listens.rstrip("/").encode()).hexdigest()[:16]
    return als.ModelStore(spark, store_folder(spark, f"{MODEL_STORE}/{name}"))


def fit_training(ctx: ListenContext, publish: bool = False) -> ALSModel:
    """Fit the model on the training listens; with ``publish``, make it the current model."""
    model = als.fit_als(ctx.training)
    if publish:
        model_store(ctx.spark, ctx.tables_dir).publish(model, note=f"training listens of {ctx.tables_dir}")
    return model


def scored_test(ctx: ListenContext, model: ALSModel) -> DataFrame:
    """Test listens with the model's score."""
    test = ctx.test.select("tid", "newuserid", "newsongid", "listen_count")
    return als.score(model, test).select(*SCORED_COLUMNS)


def missing_audit(ctx: ListenContext) -> DataFrame:
    """One row: test listens whose user or song has no training listen, and all test listens.

    Decided from the training ids alone, before any score exists or is filled.
    """
    training = ctx.training
    users = training.select("newuserid").distinct().withColumn("_user_seen", F.lit(True))
    songs = training.select("newsongid").distinct().withColumn("_song_seen", F.lit(True))
    flagged = (ctx.test.select("newuserid", "newsongid")
               .join(users, "newuserid", "left").join(songs, "newsongid", "left"))
    unseen = F.col("_user_seen").isNull() | F.col("_song_seen").isNull()
    return flagged.agg(F.count_if(unseen).alias("missing"), F.count(F.lit(1)).alias("total"))


# ---------------------------------------------------------------- model jobs

def train_als(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User and song factor vectors of the model fitted on training listens."""
    ctx = ListenContext.open(spark, tables_dir, "train_als")
    return als.factor_table(fit_training(ctx, publish=True))


def score_test_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every test listen with its model score (NaN when the user or song is unseen)."""
    ctx = ListenContext.open(spark, tables_dir, "score_test_pairs")
    return scored_test(ctx, fit_training(ctx))


def evaluate_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out RMSE with missing scores counted as 0, and the number of test listens."""
    ctx = ListenContext.open(spark, tables_dir, "evaluate_rmse")
    return als.rmse(scored_test(ctx, fit_training(ctx)), missing_as_zero=True)


def evaluate_rmse_drop_cold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out RMSE over test listens whose user and song both have training listens."""
    ctx = ListenContext.open(spark, tables_dir, "evaluate_rmse_drop_cold")
    return als.rmse(scored_test(ctx, fit_training(ctx)), missing_as_zero=False,
                    rows_name="scored_rows")


def missing_prediction_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: test listens the model cannot score, and all test listens."""
    ctx = ListenContext.open(spark, tables_dir, "missing_prediction_audit")
    return missing_audit(ctx)


def als_vs_mean_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out RMSE of the model (missing as 0) next to that of the training mean."""
    ctx = ListenContext.open(spark, tables_dir, "als_vs_mean_rmse")
    scored = scored_test(ctx, fit_training(ctx))
    train_mean = ctx.training.select(F.avg("listen_count")).scalar()
    p = F.coalesce(F.nanvl(F.col("prediction").cast("double"), F.lit(0.0)), F.lit(0.0))
    return scored.agg(
        F.sqrt(F.avg(F.pow(p - F.col("listen_count"), 2))).alias("rmse_model"),
        F.sqrt(F.avg(F.pow(train_mean - F.col("listen_count"), 2))).alias("rmse_mean"))


def recommend_for_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best songs of every trained user, written as a nested table."""
    ctx = ListenContext.open(spark, tables_dir, "recommend_for_users")
    recs = als.recommend_for_users(fit_training(ctx), CANDIDATES_PER_USER)
    return materialize(recs, f"{ctx.folder}/user_recommendations")


def recommend_for_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 best users of every trained song."""
    ctx = ListenContext.open(spark, tables_dir, "recommend_for_songs")
    recs = als.recommend_for_songs(fit_training(ctx), USERS_PER_SONG)
    return materialize(recs, f"{ctx.folder}/song_recommendations")


def flatten_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (user, recommended song) with the song's score as ``predictions``."""
    ctx = ListenContext.open(spark, tables_dir, "flatten_recommendations")
    recs = als.recommend_for_users(fit_training(ctx), CANDIDATES_PER_USER)
    return als.flatten_recommendations(recs)


def reload_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score test listens with the model as loaded back from the store."""
    ctx = ListenContext.open(spark, tables_dir, "reload_model_scores")
    store = model_store(spark, tables_dir)
    fitted = als.fit_als(ctx.training)
    path = store.publish(fitted, note="reload check")
    return scored_test(ctx, ALSModel.load(path))


# ---------------------------------------------------------------- blended candidates

def blended_candidates(ctx: ListenContext, model: ALSModel) -> DataFrame:
    """Model candidates (20 per trained user) with both baseline blends.

    Song and user means cover all listens; the means tables hold one row per id
    and are joined with a size check.
    """
    recs = als.recommend_for_users(model, CANDIDATES_PER_USER)
    based = with_global_baseline(als.flatten_recommendations(recs), ctx.song_means, ctx.user_means, ctx.mu)
    return blend(based, "predictions")


def batch_recommend_blend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, report held-out error, take 20 candidates per user and blend with baselines.

    Writes to the run folder: ``report`` (RMSE with missing scores as 0, the
    count of missing scores before the fill, test rows) and ``blended``.
    """
    ctx = ListenContext.open(spark, tables_dir, "batch_recommend_blend")
    model = fit_training(ctx, publish=True)
    scored = scored_test(ctx, model)
    p = F.col("prediction").cast("double")
    missing = F.col("prediction").isNull() | F.isnan("prediction")
    report = scored.agg(
        F.sqrt(F.avg(F.pow(F.when(missing, F.lit(0.0)).otherwise(p) - F.col("listen_count"), 2))
               ).alias("rmse"),
        F.count_if(missing).alias("missing"),   # counted before the fill
        F.count(F.lit(1)).alias("test_rows"))
    write_table(report, f"{ctx.folder}/report")
    blended = blended_candidates(ctx, model).select(
        "newuserid", "newsongid", "FinalPredictions1", "FinalPredictions2")
    return materialize(blended, f"{ctx.folder}/blended")


def next_three_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which three songs each user should hear next: top-3 blended candidates, ties kept."""
    ctx = ListenContext.open(spark, tables_dir, "next_three_songs")
    blended = blended_candidates(ctx, fit_training(ctx))
    top = top_ranked_per_user(blended, "FinalPredictions2", k=TOP_SONGS)
    return top.select("newuserid", "newsongid", "FinalPredictions2", "rank")


def next_three_songs_with_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next three songs per user with the title and artist of each song's first entry."""
    ctx = ListenContext.open(spark, tables_dir, "next_three_songs_with_titles")
    blended = blended_candidates(ctx, fit_training(ctx))
    top = top_ranked_per_user(blended, "FinalPredictions2", k=TOP_SONGS)
    titles = coded_first_entries(ctx.table("song_catalogue"), ctx.dictionaries.songs,
                                 ["title", "artist_name"])
    return (top.join(titles.select("newsongid", "title", "artist_name"), "newsongid", "left")
            .select("newuserid", "newsongid", "rank", "FinalPredictions2", "title", "artist_name"))


def cold_start_fallback(spark: SparkSession, tables_dir: str, n: int = TOP_SONGS) -> DataFrame:
    """The ``n`` songs of highest mean play count for every user the model has not seen.

    All these users get the same list, which travels as one array of ``n`` songs.
    """
    ctx = ListenContext.open(spark, tables_dir, "cold_start_fallback")
    trained = ctx.listens.where(training_flag("tid")).select("user_id").distinct()
    unseen = ctx.dictionaries.users.join(trained, "user_id", "left_anti").select("newuserid")
    order = (-F.round("songavg", 6)).alias("order")
    best = ctx.song_means.orderBy(order, "newsongid").limit(n)
    listed = best.agg(F.sort_array(F.collect_list(F.struct(order, "newsongid", "songavg")))).scalar()
    return (unseen.select("newuserid", listed.alias("songs"))
            .select("newuserid", F.posexplode("songs").alias("place", "song"))
            .select("newuserid", "song.newsongid", "song.songavg", (F.col("place") + 1).alias("rank")))


def holdout_blend_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listen with its training-only baseline; test listens also get score and blend."""
    ctx = ListenContext.open(spark, tables_dir, "holdout_blend_evaluation")
    model = fit_training(ctx)
    training = ctx.training
    base = baseline_tables(training, f"{ctx.folder}/training_baselines")
    train_rows = training.select("tid", "newuserid", "newsongid", "listen_count",
                                 F.lit(None).cast("float").alias("prediction"))
    rows = train_rows.unionByName(scored_test(ctx, model))
    based = with_global_baseline(rows, base.song_means, base.user_means, base.mu, how="left")
    return based.select("tid", "newuserid", "newsongid", "listen_count", "GlobalBaseline",
                        "prediction",
                        (F.col("GlobalBaseline") + F.col("prediction").cast("double")
                         ).alias("FinalPredictions"))


def holdout_baseline_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out RMSE of the global baseline learnt from training listens alone."""
    ctx = ListenContext.open(spark, tables_dir, "holdout_baseline_rmse")
    base = baseline_tables(ctx.training, f"{ctx.folder}/training_baselines")
    test = ctx.test.select("newuserid", "newsongid", "listen_count")
    based = with_global_baseline(test, base.song_means, base.user_means, base.mu, how="left")
    scored = F.col("GlobalBaseline").isNotNull()
    err = F.when(scored, F.pow(F.col("GlobalBaseline") - F.col("listen_count"), 2))
    return based.agg(F.sqrt(F.avg(err)).alias("rmse"),
                     F.count_if(scored).alias("scored_rows"),
                     F.count(F.lit(1)).alias("test_rows"))


# ---------------------------------------------------------------- retraining

def history_and_events(ctx: ListenContext) -> DataFrame:
    """Coded listens, stored events and valid distinct messages as one event table.

    Events without a count or a code cannot train the model and are left out.
    """
    stored = conform(ctx.table("stored_events"), EVENT_DOCUMENT)
    streamed = decode_split(ctx.table("listen_messages"), f"{ctx.folder}/decoded_messages")
    events = union_events(ctx.coded, stored, streamed)
    return events.dropna(subset=["newuserid", "newsongid", "listen_count"])


def retrain_on_history_and_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refit on all history and events, publish the model, refresh 20 songs per user."""
    ctx = ListenContext.open(spark, tables_dir, "retrain_on_history_and_events")
    model = als.fit_als(history_and_events(ctx))
    model_store(spark, tables_dir).publish(model, note=f"history and events of {ctx.tables_dir}")
    recs = als.recommend_for_users(model, CANDIDATES_PER_USER)
    return materialize(recs, f"{ctx.folder}/user_recommendations")
