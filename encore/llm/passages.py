"""Passages that repeat across documents, found by MinHash bands of their paragraphs.

1. Texts are dealt into short paragraphs where their own words say so (a pair of words whose
   hash is the least around it), so that copies are cut alike wherever they stand in a text.
2. Each band of a paragraph joins the smallest hashes of its five-word shingles.  Paragraphs
   that agree in a band collide; each is paired with the first of its band, so a common line
   costs no pairs among its copies.  Two bands of two hashes find over 99 % of passages of
   51 words, whole or with a changed word.
3. The words around a collision are compared from end to end and outwards, past changed,
   added and missing words, to where the texts part.  Equal runs make one passage while its
   exact Jaccard similarity stays at the limit.
4. Passages that are copies of each other, directly or over others, form a component.

A passage of fewer than ``least_words`` words is an everyday phrase and stays.  Every other
one goes wherever it is not the first, so what is cut is still in an earlier place.  Passages
that only one document repeats stay.  Null texts, texts of fewer than five words and null ids
have no passages.  Rows that share an id count as one document.  An empty table gives no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import StringType

from encore.llm.components import connected_components
from encore.llm.texts import each_text
from encore.session import run_folder
from encore.sources.tables import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# What a copy at this similarity shares with a passage of 50 words.
LEAST_WORDS = 40
BANDS, ROWS = 2, 2
# A paragraph begins at the least hash of so many words before and after it.
REACH = 6
LONGEST_PARAGRAPH = 32
# Words compared on either side of a match; collisions of one match are at most so far apart.
MARGIN = 48
# Changed, added or missing words in a row that a passage can go on after.
GAP = 16
# Words hashed at a time.
BLOCK_WORDS = 300_000

# Odd multipliers: for the words of a shingle, the words of a border, and the hashes of all bands.
MULTIPLIERS = np.random.default_rng(5).integers(2**62, 2**63, 32, dtype=np.uint64) | np.uint64(1)
SHINGLE, BORDER, MINHASH = MULTIPLIERS[:SHINGLE_WORDS], MULTIPLIERS[5:7], MULTIPLIERS[7:7 + BANDS * ROWS]


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ values >> np.uint64(29)


def _split(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "surrogatepass").split()


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _rolling(words: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Hash of the ``len(multipliers)`` words from each place on, as far as shingles go."""
    size = len(words) - SHINGLE_WORDS + 1
    return _mix(sum(words[k:k + size] * m for k, m in enumerate(multipliers)))


def borders(words: np.ndarray) -> np.ndarray:
    """Marks the shingles of a text at which its paragraphs begin."""
    place = np.uint64(2**32 - 1)
    own = _rolling(words, BORDER) & ~place | np.arange(len(words) - SHINGLE_WORDS + 1, dtype=np.uint64)
    around = np.pad(own, REACH, constant_values=np.uint64(2**64 - 1))
    size, window = 1, 2 * REACH + 1
    while size < window:
        step = min(size, window - size)
        around = np.minimum(around[:-step], around[step:])
        size += step
    starts = around == own
    starts[0] = True
    # Text that repeats itself has no least pair of words.
    places = np.arange(len(own))
    return (places - np.maximum.accumulate(np.where(starts, places, 0))) % LONGEST_PARAGRAPH == 0


def band_keys(shingles: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place and key of every band of the paragraphs that begin at ``starts``, band after band.

    The place is that of the band's first smallest shingle, so paragraphs that collide are
    aligned there.
    """
    sizes = np.diff(np.append(starts, len(shingles)))
    places, keys = [], []
    for band in range(BANDS):
        key = np.full(len(starts), band, np.uint64)
        for row in range(ROWS):
            hashes = _mix(shingles * MINHASH[band * ROWS + row])
            least = np.minimum.reduceat(hashes, starts)
            key = _mix(key * SHINGLE[0] + least)
            if row == 0:
                found = np.flatnonzero(hashes == np.repeat(least, sizes))
                places.append(found[np.searchsorted(found, starts)])
        keys.append(key)
    return np.concatenate(places), np.concatenate(keys)


def find_bands(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, word and key of every paragraph's bands, of several texts given as lists of words."""
    owners = [number for number, words in enumerate(texts) if len(words) >= SHINGLE_WORDS]
    if not owners:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashed = [_hashes(texts[number]) for number in owners]
    shingles = [_rolling(words, SHINGLE) for words in hashed]
    sizes = np.array([len(s) for s in shingles])
    first = np.cumsum(sizes) - sizes
    places, keys = band_keys(np.concatenate(shingles), np.flatnonzero(np.concatenate([borders(w) for w in hashed])))
    text = np.searchsorted(first, places, side="right") - 1
    return np.array(owners)[text], places - first[text], keys


def paragraph_bands(docs: DataFrame) -> DataFrame:
    """``id, start, key`` of every band of every paragraph of ``id, text``."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, first, held = [], 0, 0
            for row, text in enumerate(each_text(batch.column("text"))):
                texts.append(_split(text))
                held += len(texts[-1])
                if held >= BLOCK_WORDS or row == batch.num_rows - 1:
                    owner, start, key = find_bands(texts)
                    yield pa.RecordBatch.from_pydict({
                        "id": batch.column("id").slice(first, len(texts)).take(pa.array(owner)),
                        "start": pa.array(start.astype(np.int32)), "key": pa.array(key.view(np.int64))})
                    texts, first, held = [], row + 1, 0

    return docs.mapInArrow(find, f"id {docs.schema['id'].dataType.simpleString()}, start int, key long")


def matches(found: DataFrame) -> DataFrame:
    """``id, low, high, first_id, shift``: words that collide with an earlier place, ``shift`` words on."""
    place = F.struct("id", "start")
    firsts = (found.groupBy("key").agg(F.min(place).alias("first"), F.max("id").alias("last"))
              .where(F.col("first.id") != F.col("last")).select("key", "first"))
    pairs = found.join(firsts, "key").where(place != F.col("first")).select(
        "id", "start", F.col("first.id").alias("first_id"), (F.col("first.start") - F.col("start")).alias("shift"))
    # At most a document's words in one window.
    order = Window.partitionBy("id", "first_id", "shift").orderBy("start")
    apart = F.coalesce(F.col("start") - F.lag("start").over(order) > MARGIN, F.lit(True))
    return (pairs.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(order))
            .groupBy("id", "first_id", "shift", "run")
            .agg(F.min("start").alias("low"), (F.max("start") + SHINGLE_WORDS).alias("high")).drop("run"))


def stretches(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``id, begin, end, words`` for each wanted ``id, begin, end``: four bytes a word."""
    asked = wanted.groupBy("id").agg(F.collect_set(F.struct("begin", "end")).alias("asked"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                words = (_hashes(_split(batch.column("text")[row].as_py())) >> np.uint64(32)).astype("<u4")
                spans = [(s["begin"], s["end"]) for s in batch.column("asked")[row].as_py()]
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column("id").take(pa.array([row] * len(spans), pa.int64())),
                    "begin": pa.array([a for a, _ in spans], pa.int32()),
                    "end": pa.array([b for _, b in spans], pa.int32()),
                    "words": pa.array([words[a:b].tobytes() for a, b in spans], pa.binary())})

    kind = docs.schema["id"].dataType.simpleString()
    return docs.join(asked, "id").mapInArrow(cut, f"id {kind}, begin int, end int, words binary")


def follow(a: np.ndarray, b: np.ndarray, i: int, j: int) -> list[tuple[int, int, int]]:
    """Equal runs from words ``i`` of ``a`` and ``j`` of ``b`` on: both places and the length."""
    runs, held, other = [], a.tobytes(), b.tobytes()
    while True:
        size = min(len(a) - i, len(b) - j)
        parted = np.flatnonzero(a[i:i + size] != b[j:j + size])
        size = int(parted[0]) if len(parted) else size
        runs.append((i, j, size))
        i, j = i + size, j + size
        best = None
        for skip in range(min(GAP, len(a) - i - SHINGLE_WORDS) + 1):
            shingle = held[4 * (i + skip):4 * (i + skip + SHINGLE_WORDS)]
            at = other.find(shingle, 4 * j, 4 * (j + GAP + SHINGLE_WORDS))
            if at >= 0 and at % 4 == 0 and (best is None or skip + at // 4 - j < sum(best)):
                best = skip, at // 4 - j
        if best is None:
            return runs
        i, j = i + best[0], j + best[1]


def equal_runs(a: np.ndarray, b: np.ndarray, i: int, j: int, size: int) -> list[tuple[int, int, int]]:
    """Equal runs of a match of ``size`` words at ``i`` of ``a`` and ``j`` of ``b``, and around it."""
    size = min(size, len(a) - i, len(b) - j)
    same = np.concatenate(([False], a[i:i + size] == b[j:j + size], [False]))
    edges = np.flatnonzero(same[1:] != same[:-1]).tolist()
    runs = [(i + s, j + s, e - s) for s, e in zip(edges[::2], edges[1::2]) if e - s >= SHINGLE_WORDS]
    if not runs:
        return runs
    (s, t, n), *after = follow(a, b, *runs[-1][:2])
    runs[-1:] = [(s, t, n), *after]
    s, t, n = runs[0]
    back = follow(a[::-1], b[::-1], len(a) - s - n, len(b) - t - n)
    return [(len(a) - s - n, len(b) - t - n, n) for s, t, n in reversed(back)] + runs[1:]


def join_runs(runs: list[tuple[int, int, int]], similarity: float) -> list[tuple[int, int, int, int]]:
    """Passages as first and last word in both texts: runs joined while they are similar enough."""
    parts = [(s, s + n, t, t + n, n - SHINGLE_WORDS + 1) for s, t, n in runs]
    at = 0
    while at + 1 < len(parts):
        left, right = parts[at:at + 2]
        shared = left[4] + right[4]
        either = right[1] - left[0] + right[3] - left[2] - 2 * (SHINGLE_WORDS - 1) - shared
        if shared >= similarity * either:
            parts[at:at + 2] = [(left[0], right[1], left[2], right[3], shared)]
            at = max(at - 1, 0)
        else:
            at += 1
    return [part[:4] for part in parts]


def compared(pairs: DataFrame, similarity: float, least_words: int) -> DataFrame:
    """``id, start, stop, first_id, first_start, first_stop`` of every passage in the matched stretches."""
    kind = pairs.schema["id"].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            columns = [batch.column(c).to_pylist() for c in
                       ("words", "first_words", "begin", "first_begin", "low", "high", "shift")]
            for row, (a, b, begin, first_begin, low, high, shift) in enumerate(zip(*columns)):
                runs = equal_runs(np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4"), low - begin,
                                  low + shift - first_begin, high - low)
                for s, e, t, u in join_runs(runs, similarity):
                    if max(e - s, u - t) >= least_words:
                        rows.append(row)
                        found.append((begin + s, begin + e, first_begin + t, first_begin + u))
            taken = pa.array(rows, pa.int64())
            start, stop, first_start, first_stop = np.array(found, np.int32).reshape(-1, 4).T
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id").take(taken), "start": pa.array(start), "stop": pa.array(stop),
                "first_id": batch.column("first_id").take(taken),
                "first_start": pa.array(first_start), "first_stop": pa.array(first_stop)})

    return pairs.mapInArrow(compare, f"id {kind}, start int, stop int, first_id {kind}, first_start int, first_stop int")


def clustered(copies: DataFrame, folder: str) -> DataFrame:
    """``id, kept, start, stop, first_id`` of both ends of all ``copies``, once each.

    Ends that overlap in a text are one node and every copy links two of them; ``first_id``
    is the smallest document of a node's component.
    """
    later = copies.select("id", F.lit(False).alias("kept"), "start", "stop")
    earlier = copies.select("first_id", F.lit(True), "first_start", "first_stop")
    # A document's ends are at most twice its words.
    order = Window.partitionBy("id").orderBy("start", "kept")
    before = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("start") >= before, F.lit(True))
    ends = (later.union(earlier).groupBy("id", "kept", "start").agg(F.max("stop").alias("stop"))
            .withColumn("begins", F.when(apart, F.col("start")))
            .withColumn("node", F.struct("id", F.last("begins", ignorenulls=True).over(order).alias("start"))))
    ends = materialize(ends.drop("begins"), f"{folder}/ends")
    links = (copies.select("id", "start", "first_id", "first_start")
             .join(ends.where(~F.col("kept")).select("id", "start", F.col("node").alias("a")), ["id", "start"])
             .join(ends.where("kept").select(F.col("id").alias("first_id"), F.col("start").alias("first_start"),
                                             F.col("node").alias("b")), ["first_id", "first_start"]))
    groups = connected_components(links.select("a", "b")).withColumnRenamed("id", "node")
    return ends.join(groups, "node", "left").select(
        "id", "kept", "start", "stop", F.coalesce("component.id", "id").alias("first_id"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      similarity: float = SIMILARITY, least_words: int = LEAST_WORDS) -> DataFrame:
    """``id_col, start_word, n_words, kept, first_id`` of every repeated passage's occurrences.

    Words are counted from 0 in the text split at white space.  ``kept`` marks what stays, in
    the document of smallest id that holds it.  ``first_id`` is the smallest document of the
    passage's component.  Rows of one document do not overlap: where a kept passage meets one
    that goes, the words go.
    """
    folder = run_folder(docs.sparkSession, "repeated_passages")
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    found = materialize(matches(materialize(paragraph_bands(source), f"{folder}/bands")), f"{folder}/matches")
    begin = lambda low: F.greatest(low - MARGIN, F.lit(0)).cast("int")
    low, high = F.col("low"), F.col("high")
    pairs = found.select("*", begin(low).alias("begin"), (high + MARGIN).alias("end"),
                         begin(low + F.col("shift")).alias("first_begin"),
                         (high + F.col("shift") + MARGIN).alias("first_end"))
    first = ["first_id", "first_begin", "first_end"]
    wanted = pairs.select("id", "begin", "end").union(pairs.select(*first))
    words = materialize(stretches(source, wanted), f"{folder}/stretches")
    pairs = pairs.join(words, ["id", "begin", "end"]).join(words.toDF(*first, "first_words"), first)
    spans = clustered(materialize(compared(pairs, similarity, least_words), f"{folder}/copies"), folder)
    # Overlapping spans of one kind are one.
    order = Window.partitionBy("id", "kept").orderBy("start")
    before = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    parts = (spans.withColumn("new", F.coalesce(F.col("start") > before, F.lit(True)).cast("int"))
             .withColumn("part", F.sum("new").over(order)).groupBy("id", "kept", "part")
             .agg(F.min("start").alias("start"), F.max("stop").alias("stop"), F.min("first_id").alias("first_id")))
    return _apart(materialize(parts, f"{folder}/parts")).toDF(id_col, "start_word", "n_words", "kept", "first_id")


def _apart(parts: DataFrame) -> DataFrame:
    """``id, start, size, kept, first_id`` with the words that go taken out of kept parts."""
    # Where each stretch free of words that go begins and ends, from the borders of all parts.
    border = lambda at, step: F.struct(F.col(at).alias("at"), F.when(F.col("kept"), step).otherwise(0).alias("stays"),
                                       F.when(F.col("kept"), 0).otherwise(step).alias("goes"), "first_id")
    borders = parts.select("id", F.explode(F.array(border("start", 1), border("stop", -1))).alias("b")).select("id", "b.*")
    changes = borders.groupBy("id", "at").agg(F.sum("stays").alias("stays"), F.sum("goes").alias("goes"),
                                              F.min(F.when(F.col("goes") == 1, F.col("first_id"))).alias("source"),
                                              F.min(F.when(F.col("stays") == 1, F.col("first_id"))).alias("own"))
    order = Window.partitionBy("id").orderBy("at")
    state = changes.select("id", "at", "source", F.last("own", ignorenulls=True).over(order).alias("own"), F.lead("at").over(order).alias("next"),
                           F.sum("stays").over(order).alias("stays"), F.sum("goes").over(order).alias("goes"))
    goes = F.col("goes") > 0
    pieces = state.where(goes | (F.col("stays") > 0)).select(
        "id", "at", "next", (~goes).alias("kept"), F.when(goes, F.col("source")).otherwise(F.col("own")).alias("source"))
    # A part that goes is whole again although a kept part begins or ends within it.
    met = F.coalesce((F.col("at") != F.lag("next").over(order)) | (F.col("kept") != F.lag("kept").over(order)), F.lit(True))
    return (pieces.withColumn("new", met.cast("int")).withColumn("part", F.sum("new").over(order))
            .groupBy("id", "part", "kept").agg(F.min("at").alias("start"), F.max("next").alias("stop"),
                                               F.min("source").alias("source"))
            .select("id", F.col("start").cast("long"), (F.col("stop") - F.col("start")).cast("long"), "kept", "source"))


def cut_words(text: str, spans: list[int]) -> str:
    """``text`` without the words of ``spans``: first word, number of words, and so on."""
    gone = {i for start, size in zip(spans[::2], spans[1::2]) for i in range(start, start + size)}
    out, copied = [], 0
    for number, word in enumerate(re.finditer(r"[^\t-\r ]+[\t-\r ]*", text)):
        if number in gone:
            out.append(text[copied:word.start()])
            copied = word.end()
    return "".join([*out, text[copied:]])


@F.pandas_udf(StringType())
def _without(texts: pd.Series, spans: pd.Series) -> pd.Series:
    return pd.Series([None if t is None or s is None else cut_words(t, list(s))
                      for t, s in zip(texts, spans)], dtype=object)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   similarity: float = SIMILARITY, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with every repeated passage cut out wherever it is not the first.

    Documents that lose their last word go; all others keep their columns.
    """
    passages = repeated_passages(docs, id_col, text_col, similarity, least_words)
    spans = (passages.where(~F.col("kept")).groupBy(F.col(id_col).alias("doc"))
             .agg(F.flatten(F.collect_list(F.array("start_word", "n_words"))).alias("spans")))
    # Numbered columns cannot clash with the names used here.
    numbered = {c: f"c{i}" for i, c in enumerate(docs.columns)}
    text = F.col(numbered[text_col])
    joined = docs.toDF(*numbered.values()).join(spans, F.col(numbered[id_col]) == F.col("doc"), "left")
    # Only texts that lose something pass through Python.
    left = joined.withColumn("left", _without(F.when(F.col("spans").isNotNull(), text), "spans"))
    return (left.where(F.col("left").isNull() | F.col("left").rlike(r"[^\t-\r ]"))
            .withColumn(numbered[text_col], F.coalesce("left", text)).select(*numbered.values()).toDF(*docs.columns))
