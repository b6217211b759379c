"""Physical plans: pushdown, pruning, bounded top-k, checked broadcasts, no Python in hot paths."""

import os

import pytest
from pyspark.sql import functions as F

from encore.operators.joins import fits_broadcast
from encore.operators.stats import approx_listeners
from encore.plans import batch, messages
from encore.plans.candidates import top_ranked_per_user
from encore.plans.context import ListenContext
from encore.session import run_folder
from encore.sources.tables import materialize
from tests.conftest import data_root


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables():
    return os.path.join(data_root(), "sf0.001")


def test_listen_filters_reach_the_scan(spark, tables):
    plan = plan_of(batch.listen_count_histogram(spark, tables))
    assert "IsNotNull(user_id)" in plan and "IsNotNull(listen_count)" in plan
    assert "tid" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_top_ranks_limit_before_the_shuffle(spark, tables):
    ctx = ListenContext.open(spark, tables, "plan_test")
    candidates = ctx.coded.select("newuserid", "newsongid").distinct().selectExpr(
        "newuserid", "newsongid", "cast(newsongid % 7 as double) as predictions")
    plan = plan_of(top_ranked_per_user(ctx, candidates, k=3))
    assert plan.count("WindowGroupLimit") >= 2      # partial and final


def test_top_songs_is_a_bounded_top_k(spark, tables):
    plan = plan_of(batch.top_songs_with_details(spark, tables))
    assert "TakeOrderedAndProject" in plan


def test_small_dimension_is_broadcast_after_its_check(spark, tables):
    plan = plan_of(batch.join_listens_bias(spark, tables))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_no_python_evaluation(spark, tables):
    for df in [batch.song_bias(spark, tables), messages.decode_messages(spark, tables),
               messages.quarantine_bad_messages(spark, tables)]:
        plan = plan_of(df)
        assert "EvalPython" not in plan and "Pandas" not in plan


def hints_of(df) -> str:
    return df._jdf.queryExecution().analyzed().toString()


def test_broadcast_hint_follows_the_size_check(spark, tables):
    assert "strategy=broadcast" in hints_of(batch.join_listens_bias(spark, tables))
    spark.conf.set("encore.broadcast.maxRows", "1")
    try:
        hinted = hints_of(batch.join_listens_bias(spark, tables))
    finally:
        spark.conf.unset("encore.broadcast.maxRows")
    assert "strategy=broadcast" not in hinted


def test_listener_estimates_are_close_for_every_song(spark):
    tables = os.path.join(data_root(), "sf0.1")
    play_counts = spark.read.parquet(f"{tables}/play_counts.parquet")
    exact = play_counts.groupBy("song_id").agg(F.countDistinct("user_id").alias("exact"))
    near = approx_listeners(play_counts).join(exact, "song_id")
    assert near.where(F.abs(F.col("listeners") - F.col("exact")) > 0.05 * F.col("exact")).isEmpty()


def test_the_size_check_counts_a_grown_table_anew_and_written_tables_only(spark, tmp_path):
    path = str(tmp_path / "dim")
    spark.range(10).write.parquet(path)
    assert fits_broadcast(spark.read.parquet(path), 100)
    spark.range(1000).write.mode("overwrite").parquet(path)
    assert not fits_broadcast(spark.read.parquet(path), 100)
    assert not fits_broadcast(spark.range(10).groupBy("id").count(), 100)


def test_twice_as_many_rows_of_numbers_are_broadcast(spark):
    numbers = materialize(spark.range(15), run_folder(spark, "joins_test"))
    texts = materialize(spark.range(15).select(F.col("id").cast("string")), run_folder(spark, "joins_test"))
    spark.conf.set("encore.broadcast.maxRows", "10")
    try:
        assert fits_broadcast(numbers) and not fits_broadcast(texts)
    finally:
        spark.conf.unset("encore.broadcast.maxRows")
