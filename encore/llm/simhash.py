"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint bit is set if it is set in over half the hashes of a text's word shingles.
Close fingerprints are found by a self-join of a binary trie: pairs of nodes are followed
down together, their differing bits add up, and a pair over the limit is dropped with
everything below it.

Spark deals the trie out.  Fingerprints at most ``d`` bits apart agree on one of ``d + 1``
groups of bits, so each is sent to one bucket per group, and a bucket's trie is joined in
one task.  A bucket that is too large is dealt out again by the bits still free, until
each fits; no bucket is capped.  Equal fingerprints are one node from the start, so large
groups of copies cost nothing.

Null texts count as empty, and a text without words has fingerprint zero, linked like any
other.  Texts are hashed whole.  Repeated rows share their fingerprint and component; an
empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from encore.llm.components import connected_components, local_labels
from encore.llm.texts import each_text
from encore.session import run_folder
from encore.sources.tables import materialize

SHINGLE_WORDS = 3
MOST_BITS_APART = 2
SEED = 42
BITS = 64
# Fingerprints of one bucket, and node pairs followed at a time.
BUCKET_SIZE = 2_048
PAIRS_AT_ONCE = 8_000_000
# Shingles whose bits are counted at a time.
BLOCK_SHINGLES = 65_536


def fingerprint(text: str, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: words are separated by ASCII white space, A-Z in lower case."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), BLOCK_SHINGLES):
        rows = hashes[start:start + BLOCK_SHINGLES].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(bits.view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``id, print`` of every row; ``print`` holds the 64 bits as a signed number."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle)
                               for t in each_text(batch.column("text"))], np.uint64)
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"),
                                              "print": pa.array(prints.view(np.int64))})

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(hashed, f"id {kind}, print long")


def split_mask(mask: int, parts: int) -> list[int]:
    """``mask`` with one of ``parts`` groups of its free bits added, for every group."""
    free = [b for b in range(BITS) if not mask >> b & 1]
    bounds = [len(free) * part // parts for part in range(parts + 1)]
    return [mask | sum(1 << b for b in free[start:stop]) for start, stop in zip(bounds, bounds[1:])]


def trie_links(prints: np.ndarray, starts: np.ndarray, stops: np.ndarray,
               most: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of fingerprints at most ``most`` bits apart within each range.

    ``prints`` are unsigned, different and in order within a range; each range is the
    root of a trie, and a node is the stretch of fingerprints that share its path.
    """
    roots = np.flatnonzero(stops - starts > 1)
    a0, a1 = starts[roots], stops[roots]
    b0, b1 = a0, a1
    apart = np.zeros(len(roots), np.int64)
    left, right = [], []
    for bit in range(BITS - 1, -1, -1):
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        if single.any():
            x, y = a0[single], b0[single]
            near = np.bitwise_count(prints[x] ^ prints[y]) <= most
            left.append(x[near])
            right.append(y[near])
            a0, a1, b0, b1, apart = (v[~single] for v in (a0, a1, b0, b1, apart))
        if not len(a0):
            break
        ones = np.concatenate(([0], np.cumsum(prints >> np.uint64(bit) & np.uint64(1)))).astype(np.int64)
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        same = a0 == b0
        children = ((a0, am, b0, bm, apart, apart >= 0), (am, a1, bm, b1, apart, apart >= 0),
                    (a0, am, bm, b1, apart + 1, apart >= 0), (am, a1, b0, bm, apart + 1, ~same))
        kept = []
        for c0, c1, d0, d1, bits, wanted in children:
            wanted = (wanted & (c1 > c0) & (d1 > d0) & (bits <= most)
                      & ((c0 != d0) | (c1 - c0 > 1)))
            kept.append([v[wanted] for v in (c0, c1, d0, d1, bits)])
        a0, a1, b0, b1, apart = (np.concatenate(v) for v in zip(*kept))
    left.append(a0)
    right.append(b0)
    return np.concatenate(left), np.concatenate(right)


def _bucket_links(most: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            rest = table if rest is None else pa.concat_tables([rest, table])
            keys = np.column_stack([rest.column(c).to_numpy() for c in ("mask", "value")])
            edges = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            if len(edges):  # the last bucket may go on in the next batch
                yield from joined(rest.slice(0, edges[-1]), np.append(0, edges))
                rest = rest.slice(edges[-1])
        if rest is not None and rest.num_rows:
            keys = np.column_stack([rest.column(c).to_numpy() for c in ("mask", "value")])
            edges = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            yield from joined(rest, np.concatenate(([0], edges, [rest.num_rows])))

    def joined(rows: pa.Table, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
        prints = rows.column("print").to_numpy().view(np.uint64)
        nodes = rows.column("node").combine_chunks()
        starts, stops = bounds[:-1], bounds[1:]
        turn = np.cumsum((stops - starts) ** 2) // PAIRS_AT_ONCE
        for k in np.unique(turn):
            now = turn == k
            first, last = starts[now][0], stops[now][-1]
            order = np.lexsort((prints[first:last], np.repeat(starts[now], (stops - starts)[now])))
            own = prints[first:last][order]
            left, right = trie_links(own, starts[now] - first, stops[now] - first, most)
            labels = local_labels(len(own), left, right)
            linked = np.flatnonzero(labels != np.arange(len(own)))
            yield pa.RecordBatch.from_pydict({
                "a": nodes.take(pa.array(order[linked] + first)),
                "b": nodes.take(pa.array(order[labels[linked]] + first))})

    return links


def close_prints(nodes: DataFrame, most: int = MOST_BITS_APART,
                 bucket_size: int = BUCKET_SIZE) -> DataFrame:
    """Links ``a, b`` that join all ``node``s whose ``print``s are at most ``most`` bits apart.

    ``nodes`` has one row per fingerprint.  Each task returns a tree over its links
    rather than all pairs.
    """
    spark = nodes.sparkSession
    kind = nodes.schema["node"].dataType.simpleString()
    folder = run_folder(spark, "close_prints")
    signed = lambda mask: mask - (1 << BITS) if mask >> (BITS - 1) else mask
    masks, rows, found, step = [0], nodes.withColumn("mask", F.lit(0).cast("long")), [], 0
    while masks:
        finer = {m: split_mask(m, most + 1) for m in masks}
        # At most (most + 1) ** step masks, and few steps: each leaves fewer free bits.
        table = F.broadcast(spark.createDataFrame(
            [(signed(m), [signed(f) for f in fs]) for m, fs in finer.items()],
            "mask long, finer array<long>"))
        rows = (rows.join(table, "mask").select("node", "print", F.explode("finer").alias("mask"))
                .withColumn("value", F.col("print").bitwiseAND(F.col("mask"))))
        sizes = rows.groupBy("mask", "value").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        rows = materialize(rows.join(sizes, ["mask", "value"]), f"{folder}/{step}")
        free = BITS - F.bit_count("mask")
        large = (F.col("size") > bucket_size) & (F.pow(F.lit(2.0), free) > bucket_size) & (free > most)
        found.append(rows.where(~large).select("node", "print", "mask", "value"))
        rows = rows.where(large)
        masks = [r["mask"] % (1 << BITS) for r in rows.select("mask").distinct().collect()]
        step += 1
    buckets = found[0]
    for more in found[1:]:
        buckets = buckets.union(more)
    return (buckets.repartition("mask", "value").sortWithinPartitions("mask", "value")
            .mapInArrow(_bucket_links(most), f"a {kind}, b {kind}"))


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle: int = SHINGLE_WORDS, most: int = MOST_BITS_APART) -> DataFrame:
    """``id_col, fingerprint, component_id`` of every row.

    ``component_id`` is the smallest id reachable over fingerprints at most ``most`` bits
    apart; ``fingerprint`` has 16 hex digits.
    """
    folder = run_folder(docs.sparkSession, "simhash")
    prints = materialize(fingerprints(docs, id_col, text_col, shingle), f"{folder}/prints")
    nodes = materialize(prints.groupBy("print").agg(F.min("id").alias("node")), f"{folder}/nodes")
    groups = connected_components(close_prints(nodes, most)).withColumnRenamed("id", "node")
    named = nodes.join(groups, "node", "left").select(
        "print", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle: int = SHINGLE_WORDS, most: int = MOST_BITS_APART) -> DataFrame:
    """``docs`` without near-duplicates: the smallest id of every group stays.

    Rows that share an id are one document and stay or go together; rows without an id stay.
    """
    groups = simhash_groups(docs, id_col, text_col, shingle, most)
    gone = groups.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("gone"))
    # Numbered columns cannot clash with the name used here.
    numbered = {c: f"c{i}" for i, c in enumerate(docs.columns)}
    rows = docs.toDF(*numbered.values())
    return rows.join(gone, rows[numbered[id_col]] == F.col("gone"), "left_anti").toDF(*docs.columns)
