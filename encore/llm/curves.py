"""Nearest neighbours by cosine along shifted space-filling curves.

Vectors are projected to a few dimensions, once for every ordering with other directions
and another shift, and sorted by their place on a Hilbert curve.  Spark range-partitions
each ordering into blocks of neighbouring keys.  A query meets the blocks around its own in
every ordering; the best of each merge and are ranked by exact cosine.

How many blocks on either side is measured, not guessed: for a bounded sample of queries
the true neighbours are found against all rows, and the window is made as wide as it must be
to hold the wanted share of them.  Data without structure needs windows as wide as the table.

Vectors are neighbours only of others of their length, and each length has its own orderings.
Vectors that are null, zero or not finite take no part.  Ties go to the smaller id, repeated
rows are candidates of their own, and an empty table or query set gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from encore.llm.vectors import by_length, matrix, unit, usable_vectors
from encore.operators.ordering import ordered_values
from encore.session import run_folder
from encore.sources.tables import materialize

ORDERINGS = 4
DIMENSIONS, BITS = 6, 9
BLOCK_ROWS = 2_048
AUDIT_QUERIES = 100
WANTED_RECALL = 0.97
# Queries that meet a block in one task.
QUERIES_AT_ONCE = 10_000


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of grid points (rows of numbers under ``2 ** bits``)."""
    x = [points[:, i].astype(np.int64) for i in range(points.shape[1])]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(len(x)):
            high = (x[i] >> level & 1).astype(bool)
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swap)
            if i:
                x[i] = x[i] ^ swap
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for column in x:
            key = key << 1 | (column ^ turn) >> level & 1
    return key


def order_vectors(vectors: DataFrame, orderings: int = ORDERINGS) -> DataFrame:
    """Every vector once per ordering, with its key on that ordering's curve."""
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, batch in (part for batch in batches for part in by_length(batch).items()):
            rows = unit(matrix(batch.column("vector")))
            for number in range(orderings):
                chance = np.random.default_rng(number)
                directions = np.linalg.qr(chance.normal(size=(rows.shape[1], rows.shape[1])))[0]
                shift = chance.uniform(0, 0.5, min(DIMENSIONS, rows.shape[1]))
                # A unit vector's projection is a few times 1 / sqrt(dimensions).
                flat = rows @ directions[:, :DIMENSIONS] * (rows.shape[1] ** 0.5 / 8) + 0.5
                grid = np.clip((flat / 1.5 + shift / 1.5) * 2**BITS, 0, 2**BITS - 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), size, np.int32)), pa.array(np.full(len(rows), number, np.int32)),
                     pa.array(hilbert_keys(grid.astype(np.int64), BITS)), *batch.columns],
                    names=["size", "ordering", "key", *batch.schema.names])

    return vectors.mapInArrow(keyed, "size int, ordering int, key long, id long, vector array<double>")


def _nearest(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest of ``rows`` for each query, itself left out."""
    ids, query_ids = rows.column("id").to_numpy(), queries.column("id").to_numpy()
    if not len(ids) or not len(query_ids):
        return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                         "score": pa.array([], pa.float64())})
    scores = unit(matrix(queries.column("vector"))) @ unit(matrix(rows.column("vector"))).T
    scores[query_ids[:, None] == ids] = -np.inf
    order = np.argsort(ids, kind="stable")
    best = order[np.argsort(-scores[:, order], axis=1, kind="stable")[:, :k]]
    score = np.take_along_axis(scores, best, axis=1).reshape(-1)
    found = score > -np.inf
    return pa.table({"query_id": np.repeat(query_ids, best.shape[1])[found],
                     "vec_id": ids[best.reshape(-1)][found], "score": score[found]})


FOUND = "query_id long, vec_id long, score double"


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def exact_neighbours(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """True neighbours of a bounded set of queries, which every task compares with its rows."""
    asked = pa.Table.from_pylist([r.asDict() for r in queries.select("id", "vector").collect()],
                                 pa.schema([("id", pa.int64()), ("vector", pa.list_(pa.float64()))]))

    alike = by_length(asked)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, batch in (part for batch in batches for part in by_length(batch).items()):
            if size in alike:
                yield from _nearest(alike[size], pa.Table.from_batches([batch]), k).to_batches()

    return _ranked(vectors.select("id", "vector").mapInArrow(compare, FOUND), k)


def window_width(placed: DataFrame, queries: DataFrame, k: int, recall: float) -> int:
    """Blocks on either side that hold the wanted share of true neighbours in some ordering."""
    sample = queries.orderBy(F.xxhash64("id"), "id").limit(AUDIT_QUERIES)
    one = placed.where(F.col("ordering") == 0)
    truth = F.broadcast(exact_neighbours(sample, one, k).select("query_id", "vec_id"))
    near = placed.select("ordering", F.col("id").alias("vec_id"), F.col("block").alias("there"))
    own = placed.select("ordering", F.col("id").alias("query_id"), F.col("block").alias("here"))
    # At most AUDIT_QUERIES * k pairs in each ordering.
    apart = near.join(truth, "vec_id").join(F.broadcast(own.join(
        F.broadcast(sample.select(F.col("id").alias("query_id"))), "query_id")), ["ordering", "query_id"])
    widths = (apart.groupBy("query_id", "vec_id").agg(F.min(F.abs(F.col("there") - F.col("here"))).alias("width"))
              .agg(F.percentile("width", F.lit(recall))).first()[0])
    return int(np.ceil(widths or 0))


def nearest_neighbours(table: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding", orderings: int = ORDERINGS,
                       recall: float = WANTED_RECALL, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` nearest rows to each query row.

    ``is_query`` is a condition on ``id``; every other row is a candidate.
    """
    folder = run_folder(table.sparkSession, "nearest_neighbours")
    vectors = usable_vectors(table, id_col, vector_col)
    numbered = ordered_values(order_vectors(vectors, orderings), [F.asc("key"), F.asc("id")], "place",
                              f"{folder}/staged", group=["size", "ordering"])
    placed = materialize(numbered.select("size", "ordering", "id", "vector", F.floor(
        (F.col("place") - 1) / block_rows).cast("long").alias("block")), f"{folder}/placed")
    queries = placed.where(is_query)
    first = queries.where(F.col("ordering") == 0)
    width = window_width(placed, first, k, recall)
    last = placed.agg(F.max("block")).first()[0] or 0
    if width >= last:  # a window over everything is the same in any ordering
        placed, queries = placed.where(F.col("ordering") == 0), first
    parts = -(-first.count() // QUERIES_AT_ONCE) or 1
    part = F.pmod(F.xxhash64("id"), F.lit(parts))
    reach = F.sequence(F.greatest(F.col("block") - width, F.lit(0)), F.least(F.col("block") + width, F.lit(last)))
    asked = queries.select("size", "ordering", "id", "vector", part.alias("part"), F.explode(reach).alias("block"))
    rows = placed.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>")))
    keys = ["size", "ordering", "block", "part"]
    found = asked.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(
        lambda some, block: _nearest(some, block, k), FOUND)
    return _ranked(found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), k)
