"""Readers and writers: CSV exports, document collections, conforming, message folders."""

import pytest
from pyspark.sql import functions as F

from encore.schemas import CATALOGUE, EVENT_DOCUMENT, LISTENS
from encore.session import run_folder
from encore.sources.files import read_listens_csv, read_songs_csv, write_csv
from encore.sources.store import conform, read_collection, write_collection
from encore.sources.topic import read_messages, write_messages

# Made-up catalogue rows with awkward text: blanks, quotes, commas, line breaks,
# non-ASCII letters, an empty title next to a null one, and an unknown year.
ODD_SONGS = [
    (1, "SOAAAA", "  Leading and trailing  ", "Rel, with comma", "Artist \"Quoted\"", 0),
    (2, "SOBBBB", "Line\nbreak", None, "Ärtíst Ёлка 東京", 1999),
    (3, "SOCCCC", "", "", None, None),
    (4, "soCCCC", "x" * 600, "r", "a", 2005),
]


def test_catalogue_csv_round_trip(spark):
    df = spark.createDataFrame(ODD_SONGS, CATALOGUE)
    path = f"{run_folder(spark, 'csv_songs')}/csv"
    write_csv(df, path)
    back = read_songs_csv(spark, path)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == ODD_SONGS


def test_listens_csv_binds_by_position_and_nulls_bad_fields(spark, tmp_path):
    path = tmp_path / "listens.csv"
    # Made-up export whose header names differ from the schema; one count is not a number.
    path.write_text("a,b,c,d\n1,U1 ,SO1,2.5\n2,u1,SO1,abc\n3,,SO2,1\n1,U1 ,SO1,2.5\n")
    rows = sorted(map(tuple, read_listens_csv(spark, str(path)).collect()), key=str)
    assert rows == sorted([(1, "U1 ", "SO1", 2.5), (2, "u1", "SO1", None), (3, None, "SO2", 1.0),
                           (1, "U1 ", "SO1", 2.5)], key=str)
    assert read_listens_csv(spark, str(path)).schema == LISTENS


def test_collection_round_trip(spark):
    folder = f"{run_folder(spark, 'collection')}/events"
    docs = spark.createDataFrame([("a", 1.0, 2.0, 3.0, 4), ("b", 5.0, None, None, 6)],
                                 "_id string, newuserid double, newsongid double, listen_count double, tid bigint")
    write_collection(docs, "json", folder)
    write_collection(docs.limit(1), "json", folder)      # appends
    back = conform(read_collection(spark, "json", folder), EVENT_DOCUMENT)
    assert back.count() == 3
    assert back.schema == EVENT_DOCUMENT
    assert sorted(r.newsongid for r in back.collect() if r.newsongid is not None) == [2, 2]


def test_conform_rejects_missing_column_and_fractional_code(spark):
    docs = spark.createDataFrame([("a", 1.5, 2.0, 3.0, 4)],
                                 "_id string, newuserid double, newsongid double, listen_count double, tid bigint")
    with pytest.raises(Exception):
        conform(docs, EVENT_DOCUMENT).collect()
    with pytest.raises(ValueError):
        conform(docs.drop("tid"), EVENT_DOCUMENT)


def test_message_folder_round_trip(spark):
    folder = f"{run_folder(spark, 'messages')}/topic"
    messages = spark.createDataFrame([("0", "(0,1,2.0,3)"), ("7", "7,1,1.0,4")], "key string, value string")
    write_messages(messages, {"folder": folder, "format": "json"})
    back = spark.read.json(folder)
    assert sorted(map(tuple, back.select("key", "value").collect())) == [("0", "(0,1,2.0,3)"), ("7", "7,1,1.0,4")]


def test_read_messages_casts_to_message_schema(spark, tmp_path):
    path = str(tmp_path / "m")
    spark.createDataFrame([("t", 0, 5, None, "1,2,3,4")],
                          "topic string, partition int, offset long, key string, value string"
                          ).withColumn("msg_time", F.current_timestamp()).write.parquet(path)
    df = read_messages(spark, path)
    assert df.columns == ["topic", "partition", "offset", "key", "value", "msg_time"]
