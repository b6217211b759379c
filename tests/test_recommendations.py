"""Recommendation jobs against values worked out from the raw listens."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.operators import dictionary
from encore.operators.listens import gathered_pairs, training_flag
from encore.plans import batch, recommend
from encore.plans.context import ListenContext
from encore.plans.reference import reference_sql
from tests.compare import assert_matches_sql, run_sql
from tests.conftest import data_root

LISTENS = """
WITH listens AS (
    SELECT tid, user_id, song_id, listen_count,
           (('0x' || substr(md5('42:' || CAST(tid AS VARCHAR)), 1, 8))::BIGINT % 100) < 80 AS training
    FROM play_counts
    WHERE user_id IS NOT NULL AND song_id IS NOT NULL AND listen_count IS NOT NULL),
songs AS (SELECT song_id, avg(listen_count) AS songavg FROM listens WHERE training GROUP BY song_id),
users AS (SELECT user_id, avg(listen_count) AS useravg FROM listens WHERE training GROUP BY user_id),
mean AS (SELECT avg(listen_count) AS mu FROM listens WHERE training)
"""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_unseen_users_get_the_best_songs_on_average(spark, folder):
    tables = os.path.join(data_root(), folder)
    assert_matches_sql(recommend.cold_start_fallback(spark, tables), reference_sql("cold_start_fallback"), tables)


def test_next_three_songs_are_the_best_blended_candidates(spark, tables_dir):
    top = recommend.next_three_songs(spark, tables_dir).toPandas()
    all_candidates = recommend.batch_recommend_blend(spark, tables_dir).toPandas()
    all_candidates["rank"] = all_candidates.groupby("newuserid").FinalPredictions2.rank("min", ascending=False)
    best = all_candidates[all_candidates["rank"] <= 3]
    order = ["newuserid", "rank", "FinalPredictions2"]
    assert len(top) == len(best) > 0
    assert np.allclose(top.sort_values(order)[order], best.sort_values(order)[order], rtol=1e-3, atol=1e-3)


def test_holdout_baselines_come_from_training_listens(spark, tables_dir):
    found = recommend.holdout_blend_evaluation(spark, tables_dir).toPandas().sort_values(["tid", "GlobalBaseline"])
    _, rows = run_sql(LISTENS + """SELECT tid, songavg + useravg - mu AS base, training
        FROM listens LEFT JOIN songs USING (song_id) LEFT JOIN users USING (user_id), mean
        ORDER BY tid, base""", tables_dir)
    tids, base, training = zip(*rows)
    assert found.tid.tolist() == list(tids)
    assert np.allclose(found.GlobalBaseline, np.array(base, float), equal_nan=True)
    assert found.prediction[np.array(training)].isna().all()
    blended = found.GlobalBaseline + found.prediction
    assert blended.notna().any() and np.allclose(blended, found.FinalPredictions, equal_nan=True)


def test_error_of_the_training_mean(spark, tables_dir):
    row = recommend.als_vs_mean_rmse(spark, tables_dir).first()
    _, [(expected,)] = run_sql(LISTENS + """SELECT sqrt(avg(pow(listen_count - mu, 2)))
        FROM listens, mean WHERE NOT training""", tables_dir)
    error = recommend.evaluate_rmse(spark, tables_dir).first().rmse
    assert np.isclose(row.rmse_mean, expected) and np.isclose(row.rmse_model, error, rtol=1e-3)


def test_training_and_test_listens_are_coded_once(spark, tables_dir):
    ctx = ListenContext.open(spark, tables_dir, "coded_once")
    for listens in (ctx.training, ctx.test):
        assert "Join" not in listens._jdf.queryExecution().optimizedPlan().toString()
    assert ctx.training.count() + ctx.test.count() == ctx.coded.count()


@pytest.mark.parametrize("alike", [False, True])
def test_codes_joined_by_hash_equal_those_joined_by_text(spark, tables_dir, monkeypatch, alike):
    ctx = ListenContext.open(spark, tables_dir, "codes")
    if alike:       # many ids share a hash
        monkeypatch.setattr(dictionary, "id_hash", lambda name: F.xxhash64(F.substring(name, 1, 3)))
    codes = ctx.dictionaries.codes(ctx.listens)
    expected = ctx.coded.select(codes.columns)
    assert codes.count() == expected.count()
    assert codes.exceptAll(expected).isEmpty()


def test_listens_of_a_hit_song_are_coded_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(dictionary, "LISTENS_PER_TASK", 500)
    # Made-up listens: nine of ten play one song.
    listens = spark.range(10_000).select(F.col("id").alias("tid"), F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id")).alias("key"))
    table = listens.groupBy("key").agg(F.count(F.lit(1)).alias("listens")).withColumn("code", F.col("key") + 1)
    coded = dictionary.join_codes(listens, table, "key", "code")
    rows = coded.withColumn("task", F.spark_partition_id()).toPandas()
    assert len(rows) == 10_000 and (rows.code == rows.tid.where(rows.tid % 10 == 0, 0) + 1).all()
    assert rows.groupby("task").size().max() < 3_000


def test_text_ids_come_back_from_large_dictionaries(spark, tables_dir):
    ctx = ListenContext.open(spark, tables_dir, "codes")
    columns = ["tid", "user_id", "song_id", "listen_count", "newuserid", "newsongid"]
    expected = ctx.coded.select(columns)
    spark.conf.set("encore.broadcast.maxRows", "10")
    try:
        coded = ctx.dictionaries.encode(ctx.listens).select(columns)
    finally:
        spark.conf.unset("encore.broadcast.maxRows")
    # The joins carry hashes; text would make them much wider.
    assert "_user" in coded._jdf.queryExecution().analyzed().toString()
    assert coded.count() == expected.count() and coded.exceptAll(expected).isEmpty()


def test_listens_without_a_hit_song_are_dealt_once(spark):
    # Made-up listens: every id has one.
    listens = spark.range(1_000).select(F.col("id").alias("tid"), F.col("id").alias("key"))
    table = listens.select("key", F.lit(1).alias("listens"), (F.col("key") + 1).alias("code"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        coded = dictionary.join_codes(listens, table, "key", "code")
        assert coded.where("code = tid + 1").count() == 1_000
        plan = coded._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") == 2       # one a side


def test_the_split_is_worked_out_once(spark, tables_dir):
    ctx = ListenContext.open(spark, tables_dir, "split_once")
    for side, flag in ((ctx.training, True), (ctx.test, False)):
        assert "md5" not in side._jdf.queryExecution().optimizedPlan().toString()
        assert side.where(training_flag("tid") != flag).isEmpty() and not side.isEmpty()


def test_pairs_are_gathered_by_more_tasks_as_listens_grow(spark, monkeypatch):
    monkeypatch.setattr("encore.operators.listens.PAIRS_PER_TASK", 100)
    # Made-up codes: each pair twice.
    coded = spark.range(4_000).selectExpr("id % 50 AS newuserid", "id % 2000 AS newsongid")
    gathered = gathered_pairs(coded).withColumn("task", F.spark_partition_id())
    assert gathered.select("task").distinct().count() > 30
    assert gathered.groupBy("newuserid", "newsongid").agg(F.count_distinct("task").alias("n")).where("n > 1").isEmpty()


def test_listens_are_coded_without_sorting_them(spark):
    # Made-up listens: every id has one.
    listens = spark.range(1_000).select(F.col("id").alias("tid"), F.col("id").alias("key"))
    table = listens.select("key", F.lit(1).alias("listens"), (F.col("key") + 1).alias("code"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = dictionary.join_codes(listens, table, "key", "code")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_listeners_of_artists_are_counted_by_codes(spark, tables_dir):
    plan = batch.artist_popularity(spark, tables_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "newuserid" in plan and "user_id" not in plan
