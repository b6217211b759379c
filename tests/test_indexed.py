"""Indexed listens that grow by deliveries, and jobs that start from them."""

import pytest

from encore.operators.indexed import IndexedListens
from encore.plans import batch, recommend
from encore.plans.context import INDEXED_SETTING
from encore.session import run_folder
from tests.compare import normalized

SCHEMA = "tid long, user_id string, song_id string, listen_count double"


def codes(store, kind):
    table = store.dictionaries().users if kind == "user" else store.dictionaries().songs
    return {r[0]: tuple(r[1:]) for r in table.collect()}


def test_codes_stay_and_new_ids_follow(spark):
    # Made-up listens: b is busiest at first; z and y arrive later, y more often.
    store = IndexedListens(spark, run_folder(spark, "indexed_test"))
    store.add(spark.createDataFrame([(1, "a", "s", 1.0), (2, "b", "s", 2.0), (3, "b", "t", 3.0)], SCHEMA))
    assert codes(store, "user") == {"b": (0, 2, 5.0), "a": (1, 1, 1.0)}
    store.add(spark.createDataFrame([], SCHEMA))
    assert store.latest() == 0 and store.listens().count() == 3
    later = [(4, "z", "t", 1.0), (5, "y", "s", 1.0), (6, "y", "u", 1.0), (7, "a", "t", 4.0), (8, "a", "t", 4.0)]
    store.add(spark.createDataFrame(later, SCHEMA))
    assert codes(store, "user") == {"b": (0, 2, 5.0), "a": (1, 3, 9.0), "y": (2, 2, 2.0), "z": (3, 1, 1.0)}
    assert {i: c[0] for i, c in codes(store, "song").items()} == {"s": 0, "t": 1, "u": 2}
    assert {(r.tid, r.newuserid, r.newsongid) for r in store.listens().collect()} == {
        (1, 1, 0), (2, 0, 0), (3, 0, 1), (4, 3, 1), (5, 2, 0), (6, 2, 2), (7, 1, 1), (8, 1, 1)}


def test_a_store_can_start_empty_and_a_delivery_can_hold_known_ids_only(spark):
    store = IndexedListens(spark, run_folder(spark, "indexed_test"))
    for rows in ([], [(1, "a", "s", 1.0)], [(2, "a", "s", 1.0)]):
        store.add(spark.createDataFrame(rows, SCHEMA))
    assert codes(store, "user") == {"a": (0, 2, 2.0)} and store.listens().count() == 2


def test_a_delivery_that_failed_half_way_is_written_again(spark, monkeypatch):
    store = IndexedListens(spark, run_folder(spark, "indexed_test"))
    store.add(spark.createDataFrame([(1, "a", "s", 1.0)], SCHEMA))
    delivery = spark.createDataFrame([(2, "b", "s", 1.0)], SCHEMA)
    with monkeypatch.context() as patch:
        patch.setattr("encore.operators.dictionary.Dictionaries.encode", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.add(delivery)
    assert codes(store, "user") == {"a": (0, 1, 1.0)} and store.listens().count() == 1
    store.add(delivery)
    assert codes(store, "user") == {"a": (0, 1, 1.0), "b": (1, 1, 1.0)} and store.listens().count() == 2


@pytest.mark.parametrize("job", [batch.song_bias, batch.join_listens_bias, batch.listen_totals,
                                 batch.train_test_split, recommend.missing_prediction_audit])
def test_jobs_give_the_same_from_stored_listens(spark, tables_dir, job):
    folder = run_folder(spark, "stored_test")
    batch.prepare_indexed_listens(spark, tables_dir, output=folder)
    expected = normalized(job(spark, tables_dir).collect())
    spark.conf.set(INDEXED_SETTING, folder)
    try:
        assert normalized(job(spark, tables_dir).collect()) == expected
    finally:
        spark.conf.unset(INDEXED_SETTING)
