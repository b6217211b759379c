"""Range-partitioned positions, ranks and running sums equal plain window functions."""

import random

from pyspark.sql import Window, functions as F

from encore.operators.ordering import ordered_values


def _rows(seed=7):
    rng = random.Random(seed)
    rows = []
    # One heavy group holding most rows, scores with many ties, and small groups.
    for i in range(3000):
        rows.append((0, i, float(rng.randint(0, 40))))
    for g in range(1, 60):
        for i in range(rng.randint(1, 12)):
            rows.append((g, i, float(rng.randint(0, 5))))
    return rows


def test_grouped_rank_matches_window(spark, tmp_path):
    df = spark.createDataFrame(_rows(), "g int, item int, score double")
    ours = ordered_values(df, [F.desc("score")], "r", str(tmp_path / "a"), group=["g"],
                          kind="rank", partitions=16)
    expected = df.withColumn("r", F.rank().over(Window.partitionBy("g").orderBy(F.desc("score"))))
    assert sorted(map(tuple, ours.select("g", "item", "r").collect())) == \
        sorted(map(tuple, expected.select("g", "item", "r").collect()))


def test_global_row_number_is_dense_and_ordered(spark, tmp_path):
    df = spark.createDataFrame([(f"id{i:05d}", i % 97) for i in range(5000)], "id string, n int")
    ours = ordered_values(df, [F.desc("n"), F.asc("id")], "pos", str(tmp_path / "b"),
                          kind="row_number", partitions=12)
    expected = df.withColumn("pos", F.row_number().over(Window.orderBy(F.desc("n"), F.asc("id"))))
    assert sorted(map(tuple, ours.collect())) == sorted(map(tuple, expected.collect()))


def test_running_sum_matches_window(spark, tmp_path):
    df = spark.createDataFrame([(i, (i * 7) % 13) for i in range(2000)], "t int, v int")
    ours = ordered_values(df, [F.asc("t")], "run", str(tmp_path / "c"), kind="sum", value="v",
                          partitions=9)
    w = Window.orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    expected = df.withColumn("run", F.sum("v").over(w))
    assert sorted(map(tuple, ours.collect())) == sorted(map(tuple, expected.collect()))
