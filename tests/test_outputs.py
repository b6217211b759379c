"""Side outputs jobs must write: rejects, stored catalogue, reports, models."""

import math
import os

from pyspark.sql import functions as F

from encore.plans import batch, messages, recommend
from encore.plans.recommend import model_store
from encore.session import run_folder
from tests.conftest import data_root

ODD = os.path.join(data_root(), "odd")


def test_prepare_writes_rejects_and_catalogue(spark):
    out = run_folder(spark, "prepare_test")
    listens = batch.prepare_indexed_listens(spark, ODD, output=out)
    play_counts = spark.read.parquet(f"{ODD}/play_counts.parquet")
    rejects = spark.read.parquet(f"{out}/rejected_listens")
    assert listens.count() + rejects.count() == play_counts.count()
    assert rejects.where("user_id is not null and song_id is not null and listen_count is not null").count() == 0
    stored = spark.read.parquet(f"{out}/indexed_catalogue")
    expected = batch.index_catalogue(spark, ODD)
    assert sorted(map(tuple, stored.select(*expected.columns).collect()), key=str) == \
        sorted(map(tuple, expected.collect()), key=str)
    users = spark.read.parquet(f"{out}/dictionaries/0/dictionary").where("kind = 'user'")
    assert users.select(F.max("code")).first()[0] == users.count() - 1


def test_decode_rejects_equal_quarantine(spark):
    folder = f"{run_folder(spark, 'decode_test')}/decoded"
    raw = spark.read.parquet(f"{ODD}/listen_messages.parquet")
    accepted = messages.decode_split(raw, folder)
    rejected = messages.read_rejects(spark, folder)
    quarantined = messages.quarantine_bad_messages(spark, ODD)
    assert sorted(map(tuple, rejected.collect()), key=str) == sorted(map(tuple, quarantined.collect()), key=str)
    distinct = raw.select("topic", "partition", "offset").distinct().count()
    assert accepted.count() + rejected.count() == distinct


def test_batch_blend_report_and_model(spark):
    tables = os.path.join(data_root(), "sf0.001")
    store = model_store(spark, tables)
    before = store.latest_path()
    blended = recommend.batch_recommend_blend(spark, tables)
    assert store.latest_path() != before
    users = blended.select("newuserid").distinct().count()
    assert blended.count() == 20 * users
    diff = blended.select(F.max(F.abs(F.col("FinalPredictions1") - F.col("FinalPredictions2")))).first()[0]
    assert diff is not None
    report_root = blended.inputFiles()[0].split("/blended/")[0]
    report = spark.read.parquet(f"{report_root}/report").first()
    audit = recommend.missing_prediction_audit(spark, tables).first()
    assert (report.missing, report.test_rows) == (audit.missing, audit.total)
    assert report.rmse is not None and math.isfinite(report.rmse)
