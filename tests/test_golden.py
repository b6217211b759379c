"""A small hand-checked listening history: codes, statistics, blends, ranks, errors."""

import math

import pytest

from encore.operators import model as als
from encore.operators import ranking, stats
from encore.operators.listens import listens as keep_listens
from encore.plans import candidates as reports
from encore.plans.context import ListenContext
from encore.session import run_folder
from encore.streaming.score import retrain_due

# Made-up listens: user, song, plays; expected codes follow (listens desc, id asc).
GOLDEN = [(1, "ua", "s1", 4.0), (2, "ua", "s2", 2.0), (3, "ua", "s3", 6.0), (4, "ub", "s1", 1.0),
          (5, "ub", "s2", 3.0), (6, "uc", "s1", 7.0), (7, "uc", "s3", 1.0), (8, "ud", "s4", 8.0)]


@pytest.fixture(scope="module")
def ctx(spark):
    rows = GOLDEN + [(9, None, "s1", 1.0), (10, "ua", "s9", None)]   # not listens
    play_counts = spark.createDataFrame(rows, "tid bigint, user_id string, song_id string, listen_count double")
    return ListenContext(spark, "", run_folder(spark, "golden"), play_counts, keep_listens(play_counts))


def test_codes(ctx):
    users = {r.user_id: r.newuserid for r in ctx.dictionaries.users.collect()}
    songs = {r.song_id: r.newsongid for r in ctx.dictionaries.songs.collect()}
    assert users == {"ua": 0, "ub": 1, "uc": 2, "ud": 3}
    assert songs == {"s1": 0, "s2": 1, "s3": 2, "s4": 3}


def test_statistics(ctx):
    totals = stats.listen_totals(ctx.listens).first()
    assert (totals.row_count, totals.total_listens, totals.mu) == (8, 32.0, 4.0)
    songs = {r.newsongid: (r.usercount, r.songlistensum, r.songavg, r.avgsongdiff)
             for r in stats.song_bias(ctx.song_stats, ctx.mu).collect()}
    assert songs == {0: (3, 12.0, 4.0, 0.0), 1: (2, 5.0, 2.5, -1.5), 2: (2, 7.0, 3.5, -0.5),
                     3: (1, 8.0, 8.0, 4.0)}
    users = {r.newuserid: (r.songcount, r.userlistensum, r.useravg, r.avguserdiff)
             for r in stats.user_bias(ctx.user_stats, ctx.mu).collect()}
    assert users == {0: (3, 12.0, 4.0, 0.0), 1: (2, 4.0, 2.0, -2.0), 2: (2, 8.0, 4.0, 0.0),
                     3: (1, 8.0, 8.0, 4.0)}


@pytest.fixture(scope="module")
def ub_candidates(spark):
    # Made-up model scores for user ub (code 1).
    return spark.createDataFrame([(1, 0, 3.0), (1, 1, 4.5), (1, 2, 5.0), (1, 3, -1.0)],
                                 "newuserid int, newsongid int, predictions double")


def test_blends_and_ranks(ctx, ub_candidates):
    blended = {r.newsongid: (r.GlobalBaseline, r.FinalPredictions1, r.FinalPredictions2)
               for r in reports.blended(ctx, ub_candidates).collect()}
    assert blended == {0: (2.0, 5.0, 3.0), 1: (0.5, 5.0, 3.0), 2: (1.5, 6.5, 4.5), 3: (6.0, 5.0, 3.0)}
    ranks = {r.newsongid: r.rank for r in reports.rank_per_user(ctx, ub_candidates).collect()}
    assert ranks == {0: 2, 1: 2, 2: 1, 3: 2}
    top = reports.top_ranked_per_user(ctx, ub_candidates, k=3)
    assert top.count() == 4
    firsts = reports.top_n_per_user(ctx, ub_candidates, n=3).orderBy("position")
    assert [r.newsongid for r in firsts.collect()] == [2, 0, 1]
    one = reports.top_n_for_user(ctx, ub_candidates, user_code=1, n=3)
    assert [(r.position, r.newsongid) for r in one.orderBy("position").collect()] == [(1, 2), (2, 0), (3, 1)]
    assert reports.top_n_for_user(ctx, ub_candidates, user_code=7).count() == 0


def test_rmse_fill_and_drop(spark):
    scored = spark.createDataFrame([(4.0, 3.0), (2.0, float("nan")), (6.0, 6.0), (1.0, 3.0)],
                                   "listen_count double, prediction float")
    filled = als.rmse(scored, missing_as_zero=True).first()
    dropped = als.rmse(scored, missing_as_zero=False, rows_name="scored_rows").first()
    assert math.isclose(filled.rmse, 1.5) and filled.test_rows == 4
    assert math.isclose(dropped.rmse, 1.290994, rel_tol=1e-6) and dropped.scored_rows == 3
    empty = als.rmse(scored.limit(0)).first()
    assert empty.rmse is None and empty.test_rows == 0


def test_fill_touches_only_the_score(spark):
    scored = spark.createDataFrame([(None, 1, float("nan")), (2, None, 3.0)],
                                   "newuserid int, newsongid int, prediction float")
    rows = als.fill_missing_predictions(scored).collect()
    assert [(r.newuserid, r.newsongid, r.prediction) for r in rows] == [(None, 1, 0.0), (2, None, 3.0)]


def test_retrain_due():
    counts = [7, 6, 2, 20]
    before, decisions = 0, []
    for n in counts:
        decisions.append(retrain_due(before, before + n, 10))
        before += n
    assert decisions == [False, True, False, True]


def test_rank_rounds_scores(spark, tmp_path):
    # Scores equal after rounding to 6 decimals share a rank.
    df = spark.createDataFrame([(1, 1, 1.0000000001), (1, 2, 1.0), (1, 3, 0.5)],
                               "newuserid int, newsongid int, s double")
    ranked = ranking.rank_per_user(df, "s", str(tmp_path / "staged"))
    assert {r.newsongid: r["rank"] for r in ranked.collect()} == {1: 1, 2: 1, 3: 3}


def test_catalogue_codes_shared_and_separate(ctx, spark):
    from encore.operators.dictionary import fit_catalogue_dictionary
    # Made-up catalogue listing s0 (never played) to s3; s4 is played but not listed.
    catalogue = spark.createDataFrame(
        [(10, "s0", "t0", None, "a0", 1999), (11, "s1", "t1", None, "a1", 2000),
         (12, "s2", "t2", None, "a2", 0), (13, "s3", "t3", None, "a3", None)],
        "mid bigint, song_id string, title string, release string, artist_name string, year int")
    shared = {r.song_id: r.newsongid for r in ctx.dictionaries.encode_catalogue(catalogue).collect()}
    assert shared == {"s0": None, "s1": 0, "s2": 1, "s3": 2}
    separate = fit_catalogue_dictionary(catalogue, f"{ctx.folder}/catalogue_dictionary")
    assert {r.song_id: r.newsongid for r in separate.collect()} == {"s0": 0, "s1": 1, "s2": 2, "s3": 3}


def test_dictionary_with_small_range_partitions(spark, ctx):
    from encore.operators.dictionary import Dictionaries
    # Force several ids per range partition boundary to exercise the carry.
    spark.conf.set("encore.dictionary.rowsPerPartition", "2")
    try:
        dicts = Dictionaries.build(ctx.listens, run_folder(spark, "golden_small_ranges"))
        users = {r.user_id: r.newuserid for r in dicts.users.collect()}
        songs = {r.song_id: r.newsongid for r in dicts.songs.collect()}
    finally:
        spark.conf.unset("encore.dictionary.rowsPerPartition")
    assert users == {"ua": 0, "ub": 1, "uc": 2, "ud": 3}
    assert songs == {"s1": 0, "s2": 1, "s3": 2, "s4": 3}
