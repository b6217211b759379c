"""Language identification by rank-order profiles of letter n-grams.

A language's profile lists its most frequent n-grams of one to three letters in order.
A document gets the language whose profile its own list is closest to, summing how far
out of place each n-gram is; one missing from the profile counts as the profile's length.

Whole texts are profiled.  A text that is null or has no letter is ``und`` with score 0,
and so is every text when nothing was learned.  Equally close languages go to the first
by name.  Repeated rows get equal results; an empty table gives none.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from encore.llm.texts import each_text

UNDETERMINED = "und"
PROFILE_SIZE = 400
# Text in any learned language scores above 0.4; codes and numbers stay below this.
LEAST_SCORE = 0.25
# Training documents per language: a bounded sample, chosen by a hash of the id.
DOCUMENTS_PER_LANGUAGE = 1_000
# Letters profiled at a time, which bounds the memory of very long texts.
BLOCK_LETTERS = 1_000_000
GAP = 1


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _letters(text: str) -> np.ndarray:
    """Lower-case letters as numbers; every run of other characters becomes one gap."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    codes = np.where(_is_letter()[codes], codes, GAP).astype(np.int64)
    codes = np.concatenate(([GAP], codes, [GAP]))
    return codes[np.append(True, (codes[1:] != GAP) | (codes[:-1] != GAP))]


def _count_block(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    single = codes[2:]
    double = codes[1:-1] << 21 | codes[2:]
    triple = codes[:-2] << 42 | double
    within = codes[1:-1] != GAP
    return np.unique(np.concatenate((single[single != GAP], double[double != (GAP << 21 | GAP)],
                                     triple[within])), return_counts=True)


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text, as numbers in order, and how often each occurs."""
    codes = _letters(text)
    if len(codes) < 3:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    codes = np.append(GAP, codes)
    parts = [_count_block(codes[i:i + BLOCK_LETTERS + 2])
             for i in range(0, len(codes) - 2, BLOCK_LETTERS)]
    if len(parts) == 1:
        return parts[0]
    grams, where = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(where, np.concatenate([n for _, n in parts])).astype(np.int64)


def profile(text: str, size: int = PROFILE_SIZE) -> np.ndarray:
    """The most frequent n-grams, most frequent first, ties by number."""
    grams, counts = count_ngrams(text)
    return grams[np.argsort(-counts, kind="stable")[:size]]


def train_profiles(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   language_col: str = "lang", size: int = PROFILE_SIZE,
                   documents: int = DOCUMENTS_PER_LANGUAGE) -> dict[str, list[int]]:
    """Profile of every language in ``labelled``, from at most ``documents`` texts each.

    The result has ``size`` numbers a language.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(language_col).alias("language"),
                           F.col(text_col).alias("text"))
    rows = rows.where(F.col("language").isNotNull())
    order = Window.partitionBy("language").orderBy(F.xxhash64("id"), "id")
    chosen = (rows.select("id", "language").withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= documents).select("id").distinct())
    # At most ``documents`` ids a language.
    texts = rows.join(F.broadcast(chosen), "id", "left_semi")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, text in zip(batch.column("language").to_pylist(),
                                      each_text(batch.column("text"))):
                grams, counts = count_ngrams(text)
                yield pa.RecordBatch.from_pydict({
                    "language": pa.array([language] * len(grams), pa.string()),
                    "gram": pa.array(grams), "n": pa.array(counts)})

    counts = (texts.select("language", "text").mapInArrow(count, "language string, gram long, n long")
              .groupBy("language", "gram").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("place", place).where(F.col("place") <= size)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("language", "place").collect():
        profiles.setdefault(row["language"], []).append(row["gram"])
    return profiles


class Profiles:
    """Learned profiles, arranged for comparison."""

    def __init__(self, profiles: dict[str, list[int]], size: int):
        self.names = sorted(profiles)
        self.size = size
        self.tables = []
        for name in self.names:
            grams = np.array(profiles[name], np.int64)
            order = np.argsort(grams)
            self.tables.append((grams[order], order))

    def closest(self, text: str) -> tuple[str, float]:
        """The nearest language and 1 minus its distance as a share of the largest possible."""
        own = profile(text, self.size)
        if not len(own) or not self.names:
            return UNDETERMINED, 0.0
        places = np.arange(len(own))
        distances = []
        for grams, ranks in self.tables:
            at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
            apart = np.where(grams[at] == own, np.abs(ranks[at] - places), self.size)
            distances.append(int(apart.sum()))
        best = int(np.argmin(distances))
        return self.names[best], 1 - distances[best] / (len(own) * self.size)


def identify_language(docs: DataFrame, profiles: dict[str, list[int]], id_col: str = "doc_id",
                      text_col: str = "text", size: int = PROFILE_SIZE) -> DataFrame:
    """``id_col, lang_pred, score`` of every row; only the text is looked at."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Profiles(profiles, size)
        for batch in batches:
            found = [known.closest(t) for t in each_text(batch.column("text"))]
            yield pa.RecordBatch.from_pydict({
                id_col: batch.column("id"), "lang_pred": pa.array([n for n, _ in found], pa.string()),
                "score": pa.array([s for _, s in found], pa.float64())})

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(identify, f"`{id_col}` {kind}, lang_pred string, score double")


def keep_identified(docs: DataFrame, profiles: dict[str, list[int]], text_col: str = "text",
                    least_score: float = LEAST_SCORE, size: int = PROFILE_SIZE) -> DataFrame:
    """Rows of ``docs`` whose text is in a learned language; all columns stay."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Profiles(profiles, size)
        for batch in batches:
            found = (known.closest(t) for t in each_text(batch.column(text_col)))
            yield batch.filter(pa.array([n != UNDETERMINED and s >= least_score for n, s in found],
                                        pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
