"""Model invariants: dot-product scores, NaN for unseen ids, exact top-k, reload, quality."""

import numpy as np
import pytest
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import functions as F

from encore.operators import model as als
from encore.operators.listens import training_flag
from encore.session import run_folder


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up ratings of rank 2 over every (user, song) pair.
    rows = [(100 * u + i, u, i, float((1 + u % 3) * (1 + i % 4) + (u % 5) * (i % 2)))
            for u in range(200) for i in range(100)]
    df = spark.createDataFrame(rows, "tid bigint, newuserid int, newsongid int, listen_count double")
    return df.withColumn("is_training", training_flag("tid"))


@pytest.fixture(scope="module")
def fitted(planted):
    return als.fit_als(planted.where("is_training"))


def test_quality_on_planted_ratings(planted, fitted):
    test = planted.where(~F.col("is_training"))
    model_rmse = als.rmse(als.score(fitted, test)).first().rmse
    mean = planted.where("is_training").select(F.avg("listen_count")).first()[0]
    mean_rmse = test.select(F.sqrt(F.avg(F.pow(F.col("listen_count") - mean, 2)))).first()[0]
    assert model_rmse < mean_rmse / 2


def _factors(model):
    users = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    songs = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    return users, songs


def test_scores_are_dot_products_and_unseen_is_nan(spark, fitted):
    users, songs = _factors(fitted)
    pairs = spark.createDataFrame([(0, 0), (5, 7), (199, 99), (1000, 1), (3, 5000)],
                                  "newuserid int, newsongid int")
    for r in als.score(fitted, pairs).collect():
        if r.newuserid in users and r.newsongid in songs:
            expected = float(np.float32(users[r.newuserid] @ songs[r.newsongid]))
            assert abs(r.prediction - expected) <= 1e-4 * max(1.0, abs(expected))
        else:
            assert np.isnan(r.prediction)


def test_top_k_equals_brute_force(fitted):
    users, songs = _factors(fitted)
    song_ids = np.array(sorted(songs))
    matrix = np.stack([songs[s] for s in song_ids])
    recs = als.recommend_for_users(fitted, 20).collect()
    assert len(recs) == len(users)
    for r in recs[:50]:
        scores = matrix @ users[r.newuserid]
        listed = [e.newsongid for e in r.recommendations]
        assert len(listed) == 20 and len(set(listed)) == 20
        ratings = [e.rating for e in r.recommendations]
        assert ratings == sorted(ratings, reverse=True)
        threshold = ratings[-1]
        outside = scores[~np.isin(song_ids, listed)]
        assert (outside <= threshold + 1e-4 * max(1.0, abs(threshold))).all()


def test_best_users_of_each_song_equal_brute_force(fitted):
    users, songs = _factors(fitted)
    matrix = np.stack(list(users.values()))
    found = als.recommend_for_songs(fitted, 10).collect()
    assert len(found) == len(songs)
    for r in found:
        best = np.sort(matrix @ songs[r.newsongid])[::-1][:10]
        assert np.allclose([e.rating for e in r.recommendations], best, rtol=1e-4, atol=1e-4)


def test_flatten_has_one_row_per_element(fitted):
    recs = als.recommend_for_users(fitted, 20)
    flat = als.flatten_recommendations(recs)
    assert flat.count() == 20 * recs.count()
    assert flat.select("newuserid", "newsongid").distinct().count() == flat.count()


def test_reload_scores_identically(spark, planted, fitted):
    store = als.ModelStore(spark, run_folder(spark, "model_store_test"))
    path = store.publish(fitted)
    assert store.latest_path() == path
    test = planted.where(~F.col("is_training")).limit(500)
    before = {r.tid: r.prediction for r in als.score(fitted, test).collect()}
    after = {r.tid: r.prediction for r in als.score(ALSModel.load(path), test).collect()}
    assert before == after
    newer = store.publish(fitted)
    assert store.latest_path() == newer != path


def test_factor_table_lists_training_ids(planted, fitted):
    table = als.factor_table(fitted)
    users = {r.id for r in table.where("kind = 'user'").collect()}
    trained = {r[0] for r in planted.where("is_training").select("newuserid").distinct().collect()}
    assert users == trained
    assert all(len(r.features) == 10 for r in table.limit(20).collect())


def test_shuffle_files_of_past_iterations_can_go(planted, monkeypatch):
    intervals = []
    monkeypatch.setattr(als.ALS, "fit", lambda fitter, ratings: intervals.append(fitter.getCheckpointInterval()))
    als.fit_als(planted)
    assert intervals == [1]
