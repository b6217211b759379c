"""Streaming jobs on small made-up message segments: dedup, replays, windows, models."""

import datetime as dt
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import functions as F, types as T

from encore.plans import streams
from encore.operators import model as als
from encore.operators.listens import union_events
from encore.session import run_folder
from encore.sources.topic import read_message_folder_stream
from encore.streaming import stats
from encore.streaming.ingest import EventLog, drain, start_ingest
from encore.streaming.score import latest_recommendations, start_retraining, start_scoring
from encore.streaming.seen import SeenOffsets

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def write_segment(folder, name, rows):
    """Write made-up messages (offset, value, seconds after T0) as one topic segment."""
    table = pa.table({
        "topic": ["listen-events"] * len(rows),
        "partition": pa.array([0] * len(rows), pa.int32()),
        "offset": pa.array([r[0] for r in rows], pa.int64()),
        "key": ["listen"] * len(rows),
        "value": [r[1] for r in rows],
        "msg_time": pa.array([T0 + dt.timedelta(seconds=r[2]) for r in rows],
                             pa.timestamp("us", tz="UTC")),
    })
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, folder / f"{name}.parquet")


def test_ingest_dedups_across_batches_and_replays_add_nothing(spark, tmp_path):
    topic = tmp_path / "topic"
    write_segment(topic, "a", [(0, "(1,2,3.0,10)", 0), (1, "1,2,3.0,11", 1), (2, "bad", 2)])
    write_segment(topic, "b", [(1, "1,2,3.0,11", 1), (3, "(4,5,1.0,12)", 5), (4, "(4,5", 6)])
    log = EventLog(run_folder(spark, "ingest_test"))
    source = read_message_folder_stream(spark, str(topic), max_files_per_trigger=1)
    drain(start_ingest(source, log))
    events = log.read_events(spark)
    assert sorted(r.offset for r in events.collect()) == [0, 1, 3]
    assert {r.reason for r in log.read_rejects(spark).collect()} == {"fields", "bracket"}
    # Restarting from the checkpoint with nothing new changes nothing.
    drain(start_ingest(read_message_folder_stream(spark, str(topic), max_files_per_trigger=1), log))
    assert log.read_events(spark).count() == 3
    # A later segment is picked up where the stream stopped.
    write_segment(topic, "c", [(5, "7,8,2.0,13", 9)])
    drain(start_ingest(read_message_folder_stream(spark, str(topic)), log))
    assert sorted(r.offset for r in log.read_events(spark).collect()) == [0, 1, 3, 5]


def test_offsets_are_remembered_across_merges(spark):
    seen = SeenOffsets(spark, run_folder(spark, "seen_test"), merge_every=2)
    rng, taken = random.Random(4), set()
    for batch_id in range(6):
        offsets = {("t", rng.randrange(2), rng.choice([0, 1, 32767, 32768, 32769, 10**12]) + rng.randrange(5))
                   for _ in range(12)}
        batch = spark.createDataFrame(list(offsets), "topic string, partition int, offset long")
        for _ in range(2):      # the second time as a replay
            new = seen.new_messages(batch, batch_id)
            assert {tuple(r) for r in new.collect()} == offsets - taken
            seen.add(new, batch_id)
        taken |= offsets


def test_a_batch_that_fails_between_two_outputs_loses_and_repeats_nothing(spark, tmp_path):
    topic = tmp_path / "topic"
    write_segment(topic, "a", [(0, "1,2,3.0,10", 0), (1, "bad", 1)])
    write_segment(topic, "b", [(0, "1,2,3.0,10", 0), (2, "1,2,4.0,11", 2)])
    log = EventLog(run_folder(spark, "failure_test"))
    broken = [True]

    def fail_once(new, batch_id):
        if batch_id == 1 and broken.pop():
            raise OSError("made-up failure after the event log was written")

    def start():
        source = read_message_folder_stream(spark, str(topic), max_files_per_trigger=1)
        return start_ingest(source, log, outputs=[fail_once, stats.totals_output([], f"{log.root}/count")])

    with pytest.raises(StreamingQueryException):
        drain(start())
    assert log.read_events(spark).count() == 2      # written by the batch that failed
    broken.append(False)
    drain(start())
    assert sorted(r.offset for r in log.read_events(spark).collect()) == [0, 2]
    assert [r.offset for r in log.read_rejects(spark).collect()] == [1]
    assert stats.running_totals(spark, f"{log.root}/count", [], []).first().events == 2


def test_scoring_keeps_reports_of_the_same_events(spark, tables_dir):
    live = streams.Live(folder=run_folder(spark, "reports_test"))
    scored = streams.stream_score_store(spark, tables_dir, live)
    reports = streams.running_reports(spark, live.folder)
    assert reports["event_count"].first().events == scored.count() > 0
    for name, key in (("song_popularity", "newsongid"), ("user_activity", "newuserid")):
        expected = scored.groupBy(key).agg(F.count("*").alias("events"), F.round(F.sum("listen_count"), 6))
        found = reports[name].select(key, "events", F.round("plays", 6))
        assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_a_late_message_corrects_its_day(spark, tmp_path):
    day = 86400
    topic = tmp_path / "topic"
    write_segment(topic, "a", [(0, "1,7,2.0,1", 0), (1, "2,8,3.0,2", 1), (2, "1,8,1.0,3", day)])
    folder = run_folder(spark, "charts_test")
    live = streams.Live({"folder": str(topic)}, folder=folder)
    chart = lambda: [tuple(r)[1:] for r in streams.stream_daily_charts(spark, "", live).orderBy("chart_date", "rank").collect()]
    assert chart() == [(1, 8, 3.0, 1, None), (2, 7, 2.0, 1, None), (1, 8, 1.0, 1, 1)]
    write_segment(topic, "b", [(3, "3,7,2.0,4", 5), (0, "1,7,2.0,1", 0)])
    assert chart() == [(1, 7, 4.0, 2, None), (2, 8, 3.0, 1, None), (1, 8, 1.0, 1, 2)]


def test_retraining_learns_history_stored_and_streamed_events(spark, tmp_path):
    # Made-up events: 15 are known, 4 arrive (no refit at 19), then one more makes 20.
    rows = [(u, s, float(1 + (u * s) % 5), u * 5 + s) for u in range(4) for s in range(5)]
    schema = "newuserid int, newsongid int, listen_count double, tid long"
    history, stored = spark.createDataFrame([(9, 9, 2.0, 99)], schema), spark.createDataFrame(rows[:15], schema)
    topic, log = tmp_path / "topic", EventLog(run_folder(spark, "retrain_test"))
    store = als.ModelStore(spark, f"{log.root}/models")
    for name, events in (("a", rows[15:19]), ("b", rows[19:])):
        write_segment(topic, name, [(tid, f"{u},{s},{n},{tid}", tid) for u, s, n, tid in events])
        drain(start_retraining(read_message_folder_stream(spark, str(topic)), log, history, stored, store, k=2))
        assert (store.latest_path() is None) == (name == "a")
    expected = als.recommend_for_users(als.fit_als(union_events(history, stored, spark.createDataFrame(rows[15:], schema))), 2)
    found = latest_recommendations(log, spark)
    assert {r.newuserid for r in found.collect()} == {0, 1, 2, 3, 9}
    scores = lambda table: {r.newuserid: [round(x.rating, 2) for x in r.recommendations] for r in table.collect()}
    assert scores(found) == scores(expected)


def test_sliding_windows(spark, tmp_path):
    topic = tmp_path / "topic"
    write_segment(topic, "a", [(0, "1,1,1.0,1", 0), (1, "1,1,1.0,2", 99)])
    write_segment(topic, "b", [(2, "1,1,1.0,3", 100), (3, "1,1,1.0,4", 250)])
    folder = run_folder(spark, "window_test")
    messages = read_message_folder_stream(spark, str(topic), max_files_per_trigger=1)
    drain(stats.start_window_totals(messages, "200 seconds", "100 seconds", [], f"{folder}/w",
                                    f"{folder}/ck"))
    counts = {(r.window_start.replace(tzinfo=dt.timezone.utc) - T0).total_seconds(): r.events
              for r in stats.window_totals(spark, f"{folder}/w", []).collect()}
    assert counts == {-100: 2, 0: 3, 100: 2, 200: 1}


def test_running_totals_add_existing_log(spark, tmp_path):
    topic = tmp_path / "topic"
    write_segment(topic, "a", [(0, "1,7,2.0,1", 0), (1, "2,7,3.0,2", 1)])
    write_segment(topic, "b", [(2, "1,8,5.0,3", 2), (0, "1,7,2.0,1", 0)])
    folder = run_folder(spark, "running_test")
    messages = read_message_folder_stream(spark, str(topic), max_files_per_trigger=1)
    drain(stats.start_running_totals(messages, ["newsongid"], f"{folder}/t", f"{folder}/ck"))
    existing = spark.createDataFrame([(9, 7, None, 4), (9, 9, 1.0, 5)],
                                     "newuserid int, newsongid int, listen_count double, tid bigint")
    totals = stats.running_totals(spark, f"{folder}/t", ["newsongid"],
                                  [T.StructField("newsongid", T.IntegerType())], existing)
    got = {r.newsongid: (r.events, r.plays, r.counted) for r in totals.collect()}
    assert got == {7: (3, 5.0, 2), 8: (1, 5.0, 1), 9: (1, 1.0, 1)}


def test_scoring_picks_up_new_model(spark, tmp_path):
    ratings = spark.createDataFrame([(u, s, float(1 + (u * s) % 5)) for u in range(20) for s in range(10)],
                                    "newuserid int, newsongid int, listen_count double")
    store = als.ModelStore(spark, run_folder(spark, "score_store_test"))
    first = als.fit_als(ratings, seed=1)
    store.publish(first)
    topic = tmp_path / "topic"
    write_segment(topic, "a", [(0, "1,2,3.0,1", 0), (1, "99,2,3.0,2", 1)])
    log = EventLog(run_folder(spark, "score_log_test"))
    drain(start_scoring(read_message_folder_stream(spark, str(topic)), log, store))
    second = als.fit_als(ratings, seed=2, rank=4)
    store.publish(second)
    write_segment(topic, "b", [(2, "3,4,1.0,3", 2)])
    drain(start_scoring(read_message_folder_stream(spark, str(topic)), log, store))
    scored = {r.offset: r.prediction for r in spark.read.parquet(f"{log.root}/scored").collect()}
    pair = spark.createDataFrame([(3, 4)], "newuserid int, newsongid int")
    assert scored[2] == als.score(second, pair).first().prediction
    assert scored[0] == als.score(first, pair.select(F.lit(1).alias("newuserid"),
                                                     F.lit(2).alias("newsongid"))).first().prediction
    assert scored[1] != scored[1]   # unseen user 99 scores NaN


def test_events_are_scored_before_they_are_learnt(spark, tmp_path):
    # Made-up events; user 99 and song 55 are unknown until a message names them.
    stored = spark.createDataFrame([(str(u * 10 + s), float(u), float(s), float(1 + (u * s) % 5), u * 10 + s)
                                    for u in range(20) for s in range(10)],
                                   "_id string, newuserid double, newsongid double, listen_count double, tid long")
    topic = tmp_path / "topic"
    write_segment(topic, "a", [(0, "1,2,3.0,1", 0), (1, "99,2,3.0,2", 1), (9, "bad", 1)])
    write_segment(topic, "b", [(2, "99,2,4.0,3", 2), (3, "1,55,2.0,4", 3), (0, "1,2,3.0,1", 0)])
    folder = run_folder(spark, "learn_test")
    found = streams.scored_errors(spark, {"folder": str(topic), "max_files_per_trigger": 1}, stored, folder)
    rows = found.orderBy("model_version").collect()
    assert [(r.model_version, r.events, r.missing) for r in rows] == [(1, 2, 1), (2, 2, 1)]
    models = spark.read.parquet(f"{folder}/models/published").orderBy("version").collect()
    for row, model, pair, counts in zip(rows, models, [(1, 2), (99, 2)], [(3.0, 3.0), (4.0, 2.0)]):
        asked = spark.createDataFrame([pair], "newuserid int, newsongid int")
        score = als.score(ALSModel.load(model.path), asked).first().prediction
        assert row.rmse == pytest.approx((((score - counts[0]) ** 2 + counts[1] ** 2) / 2) ** 0.5)


def test_retrain_schedule_golden(spark, tmp_path):
    from encore.plans.streams import retrain_schedule
    tables = tmp_path / "tables"
    # Made-up minute batches of 7, 6, 2 and 20 valid messages, plus one invalid and one copy.
    rows, offset = [], 0
    for minute, n in enumerate([7, 6, 2, 20]):
        for i in range(n):
            rows.append((offset, f"{i},{minute},1.0,{offset}", minute * 60 + i))
            offset += 1
    rows.append((offset, "bad", 30))
    rows.append((0, "0,0,1.0,0", 0))
    write_segment(tables, "listen_messages", rows)
    spark.createDataFrame([], "_id string, newuserid double, newsongid double, listen_count double, tid bigint"
                          ).write.parquet(str(tables / "stored_events.parquet"))
    schedule = retrain_schedule(spark, str(tables)).orderBy("batch_start").collect()
    assert [(r.events, r.total, r.retrain) for r in schedule] == [
        (7, 7, False), (6, 13, True), (2, 15, False), (20, 35, True)]


def test_a_table_of_part_files_streams_like_a_single_file(spark, tables_dir, tmp_path):
    messages = spark.read.parquet(f"{tables_dir}/listen_messages.parquet")
    messages.repartition(4).write.parquet(str(tmp_path / "listen_messages.parquet"))
    whole = streams.stream_ingest_events(spark, tables_dir)
    parts = streams.stream_ingest_events(spark, str(tmp_path))
    assert whole.count() > 0
    assert whole.exceptAll(parts).isEmpty() and parts.exceptAll(whole).isEmpty()


def test_a_missing_message_table_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        streams.stream_ingest_events(spark, str(tmp_path))
