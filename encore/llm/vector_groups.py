"""Near-duplicate vectors: pairs with a cosine of 0.95 or more, and their groups.

Equal vectors are one node from the start.  Nodes are dealt to shards of one length, each shard gets a
small-world graph (:mod:`encore.llm.graph_index`), and every node searches every shard of its length.  A
search whose whole beam is similar is repeated with a wider one, at last over the whole shard.
In each task a sample of searches is first checked against all vectors of the shard; while it
misses links, the beam of all searches widens.  Links are verified with double precision, and their components give
the groups.

Vectors that are null, zero or not finite link with nothing and are groups of their own.
Repeated rows count as vectors linked to each other.  An empty table gives no rows.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from encore.llm.components import connected_components, local_labels
from encore.llm.graph_index import Graph
from encore.llm.vectors import matrix, unit, usable_vectors
from encore.session import run_folder
from encore.sources.tables import materialize

SIMILARITY = 0.95
# Shards give the searches' parallelism; more are made when one would exceed its size.
SHARDS = 6
SHARD_VECTORS = 100_000
# Queries that meet a shard in one task: its graph is sent once for so many.
QUERIES_AT_ONCE = 50_000
# Cosines that a task holds at a time.
CELLS = 4_000_000
BEAM = 32
AUDITED = 100
WANTED_RECALL = 0.98


def _pack(**arrays: np.ndarray) -> bytes:
    file = io.BytesIO()
    np.savez(file, **arrays)
    return file.getvalue()


def _build(rows: pa.Table) -> pa.Table:
    """One row for a shard: its graph with the nodes' ids, copies and vectors."""
    rows = rows.sort_by("turn")
    vectors = unit(matrix(rows.column("vector")))
    graph = Graph.build(vectors)
    content = _pack(ids=rows.column("id").to_numpy(), copies=rows.column("copies").to_numpy(),
                    vectors=vectors, **{f"layer{i}": v for i, v in enumerate(graph.layers)})
    return pa.table({"size": rows.column("size")[:1], "shard": rows.column("shard")[:1], "graph": pa.array([content], pa.binary())})


def _pieces(rows: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """``rows`` in turn, as many at a time as ``CELLS`` numbers hold at ``width`` for each."""
    step = max(1, CELLS // width)
    return (rows[i:i + step] for i in range(0, len(rows), step))


def find_links(graph: Graph, exact: np.ndarray, queries: np.ndarray, similarity: float,
               beam: int = BEAM) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of queries and vectors that are at least that similar, some queries at a time.

    Queries whose whole beam is similar ask again with a wider one.  Where that would hold
    much of the shard, they are compared with all of it, which is cheaper by then.
    """
    asking, size = np.arange(len(queries)), min(beam, len(exact))
    while len(asking):
        again = []
        for some in _pieces(asking, size):
            if size < len(exact):
                ids, near = graph.search(queries[some], size)
            else:
                near = queries[some] @ exact.T
                ids = np.broadcast_to(np.arange(size), near.shape)
            # A little below the limit, for the graph's single precision.
            close = (near >= similarity - 1e-5) & (ids >= 0)
            full = close.all(axis=1) & (size < len(exact))
            again.append(some[full])
            row, column = np.nonzero(close & ~full[:, None])
            a, b = some[row], ids[row, column]
            true = [np.einsum("nd,nd->n", queries[a[i]], exact[b[i]]) >= similarity
                    for i in _pieces(np.arange(len(a)), exact.shape[1])]
            true = np.concatenate([np.zeros(0, bool), *true])
            yield a[true], b[true]
        asking, size = np.concatenate(again), 4 * size
        if size > len(exact) // 16:
            size = len(exact)


def audited_beam(graph: Graph, exact: np.ndarray, queries: np.ndarray, own: np.ndarray, ids: np.ndarray,
                 similarity: float, beam: int = BEAM) -> int:
    """The beam at which sampled queries find enough of their links to other vectors.

    Recall is averaged over queries, so that one large group cannot hide lost pairs.
    """
    sample = np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int)
    queries, own = queries[sample], own[sample]
    links = np.concatenate([((queries[some] @ exact.T >= similarity) & (own[some, None] != ids)).sum(axis=1)
                            for some in _pieces(np.arange(len(sample)), len(exact))])
    while beam < len(exact) and links.any():
        found = np.zeros(len(sample))
        for a, b in find_links(graph, exact, queries, similarity, beam):
            found += np.bincount(a[own[a] != ids[b]], minlength=len(sample))
        if np.mean(found[links > 0] / links[links > 0]) >= WANTED_RECALL:
            break
        beam *= 2
    return beam


def _search(similarity: float):
    def search(queries: pa.Table, shard: pa.Table) -> pa.Table:
        links = {"id": np.empty(0, np.int64), "other": np.empty(0, np.int64), "linked": np.empty(0, np.int64)}
        if queries.num_rows and shard.num_rows:
            stored = np.load(io.BytesIO(shard.column("graph")[0].as_py()))
            layers = [stored[f"layer{i}"] for i in range(len(stored.files) - 3)]
            exact, ids, copies = stored["vectors"], stored["ids"], stored["copies"]
            graph = Graph(exact.astype(np.float32), layers)
            own, asked = queries.column("id").to_numpy(), unit(matrix(queries.column("vector")))
            nodes, place = np.unique(np.concatenate((own, ids)), return_inverse=True)
            # A tree over the links stands for all of them.
            counts, labels = np.zeros(len(own), np.int64), np.arange(len(nodes))
            beam = audited_beam(graph, exact, asked, own, ids, similarity)
            for a, b in find_links(graph, exact, asked, similarity, beam):
                other = own[a] != ids[b]
                a, b = a[other], b[other]
                if len(a):
                    counts += np.bincount(a, copies[b], len(own)).astype(np.int64)
                    labels = local_labels(len(nodes), np.concatenate((place[a], np.arange(len(nodes)))),
                                          np.concatenate((place[len(own) + b], labels)))
            linked, joined = np.flatnonzero(counts), np.flatnonzero(labels != np.arange(len(nodes)))
            links = {"id": np.concatenate((own[linked], nodes[joined])),
                     "other": np.concatenate((own[linked], nodes[labels[joined]])),
                     "linked": np.concatenate((counts[linked], np.zeros(len(joined), np.int64)))}
        return pa.table(links)
    return search


def vector_groups(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                  similarity: float = SIMILARITY) -> DataFrame:
    """``id_col, n_links, component_id, kept`` of every row.

    ``n_links`` counts the vectors linked directly; the smallest id of a group is kept.
    """
    folder = run_folder(table.sparkSession, "vector_groups")
    vectors = usable_vectors(table, id_col, vector_col)
    nodes = materialize(vectors.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
                        .withColumn("size", F.size("vector")), f"{folder}/nodes")
    total = nodes.count()
    shards = max(SHARDS, -(-total // SHARD_VECTORS))
    parts = -(-total // QUERIES_AT_ONCE) or 1
    turn = F.xxhash64("id")
    dealt = nodes.withColumn("turn", turn).withColumn("shard", F.pmod("turn", F.lit(shards)).cast("int"))
    graphs = materialize(dealt.groupBy("size", "shard").applyInArrow(_build, "size int, shard int, graph binary"),
                         f"{folder}/graphs")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = nodes.select("id", "vector", "size", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(parts)).cast("int").alias("part"),
                         each(shards).alias("shard"))
    copies = graphs.withColumn("part", each(parts))
    keys = ["size", "shard", "part"]
    links = materialize(asked.groupBy(*keys).cogroup(copies.groupBy(*keys)).applyInArrow(
        _search(similarity), "id long, other long, linked long"), f"{folder}/links")
    counts = links.where("linked > 0").groupBy("id").agg(F.sum("linked").alias("linked"))
    groups = connected_components(links.where("linked = 0"), "id", "other")
    named = (nodes.join(counts, "id", "left").join(groups, "id", "left")
             .select("vector", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    found = table.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    component = F.coalesce("component_id", "id")
    return found.join(named, "vector", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (F.col("id") == component).alias("kept"))
