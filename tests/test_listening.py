"""Next songs and sessions on small made-up histories that cross hours."""

from datetime import datetime, timedelta

import pytest

from encore.operators.listening import next_songs, sessions

COLUMNS = ("topic string, partition int, offset long, newuserid int, newsongid int, listen_count double, "
           "msg_time timestamp")


@pytest.fixture
def history(spark):
    def make(*events):
        start = datetime(2024, 1, 1, 10)
        return spark.createDataFrame([("t", 0, n, user, song, 2.0, start + timedelta(minutes=minute))
                                      for n, (user, song, minute) in enumerate(events)], COLUMNS)
    return make


def test_songs_follow_each_other_over_hours_and_days(history, tmp_path):
    # User 1 plays 5 (twice in a row), 6, then 5 in the next hour and 7 two days on; user 2 ties in time.
    events = history((1, 7, 3000), (1, 5, 0), (1, 5, 59), (1, 6, 59), (1, 5, 61), (2, 5, 0), (2, 6, 0), (3, 9, 5))
    found = {(r.newsongid, r.next_songid): (r.rank, r.follows, round(r.share, 3))
             for r in next_songs(events, str(tmp_path)).collect()}
    assert found == {(5, 6): (1, 2, 0.667), (5, 7): (2, 1, 0.333), (6, 5): (1, 1, 1.0)}


def test_sessions_go_on_over_hours_and_end_after_the_gap(history, tmp_path):
    events = history((1, 5, 50), (1, 6, 80), (1, 5, 110), (1, 5, 141), (1, 8, 141), (2, 5, 0), (2, 5, 31), (2, 5, 59))
    found = sorted((r.newuserid, r.events, r.songs, r.plays, (r.session_end - r.session_start).seconds // 60)
                   for r in sessions(events, str(tmp_path)).collect())
    assert found == [(1, 2, 2, 4.0, 0), (1, 3, 2, 6.0, 60), (2, 1, 1, 2.0, 0), (2, 2, 1, 4.0, 28)]


def test_no_events(history, spark, tmp_path):
    none = history((1, 1, 1)).limit(0)
    assert next_songs(none, str(tmp_path / "songs")).isEmpty() and sessions(none, str(tmp_path / "sessions")).isEmpty()
