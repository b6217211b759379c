"""Toxicity scores by compression distance.

Two zstandard dictionaries are trained on labelled text.  Both start with the same passages
of ordinary text; the toxic one goes on with the word beginnings that set toxic texts apart,
the ordinary one with filler of equal length.  A window of text that the toxic dictionary
compresses better than the ordinary one holds such words.  The largest and the mean saving over
a text's windows become a score from 0 to 1 through a logistic curve fitted on labelled texts
that the dictionaries have not seen.

Whole texts are scored.  Null texts count as empty: no window, no saving.  Without
labelled texts of both kinds every score is 0.  Repeated rows score alike; an empty
table gives no rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

from encore.llm.texts import each_text
from encore.session import run_folder
from encore.sources.tables import materialize

# Bound of the training sample, in documents.
TRAINING_DOCUMENTS = 10_000
BACKGROUND_BYTES = 16_384
# Characters taken from one text for a dictionary.
PASSAGE = 200
# Word beginnings compared with each other, and those kept.
CANDIDATES = 2_000
MARKS = 40
# Toxic texts that must hold a word beginning; fewer may do so by chance.
LEAST_TEXTS = 5
WINDOW_BYTES = 200
# Neighbouring windows share this much, so that no word is lost between them.
OVERLAP_BYTES = 16
TOXIC_AT = 0.3

WORDS = re.compile(r"[^\W\d_]{4,}")
LONGEST_START = 12


def _starts(text: str) -> set[str]:
    return {word[:k] for word in set(WORDS.findall(text))
            for k in range(4, min(len(word), LONGEST_START) + 1)}


def start_counts(sample: DataFrame) -> DataFrame:
    """``start, inside, outside``: toxic and ordinary texts with a word beginning, counted in tasks."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter(), Counter()
        for batch in batches:
            for label, text in zip(batch.column("label").to_pylist(), each_text(batch.column("text"))):
                found[label].update(_starts(text.lower()))
        starts = list(found[0] | found[1])
        yield pa.RecordBatch.from_pydict({"start": pa.array(starts, pa.string()), **{
            name: pa.array([found[label][s] for s in starts], pa.int64())
            for name, label in (("inside", 1), ("outside", 0))}})

    return (sample.select("label", "text").mapInArrow(count, "start string, inside long, outside long")
            .groupBy("start").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")))


def distinctive_starts(sample: DataFrame, toxic: int, ordinary: int, most: int = MARKS) -> list[str]:
    """Word beginnings found far more often in toxic texts, each in texts of its own."""
    least = max(LEAST_TEXTS, 0.01 * toxic)
    inside, outside = F.col("inside") / toxic, F.col("outside") / ordinary
    share = (F.col("inside") + F.col("outside")) / (toxic + ordinary)
    apart = (inside - outside) / F.sqrt(share * (1 - share) + 1e-9)
    ranked = {r.start: r.inside for r in start_counts(sample).where(
        (F.col("inside") >= least) & (inside > 20 * outside)).orderBy(
        apart.desc(), F.length("start").desc(), "start").limit(CANDIDATES).collect()}

    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = {start: i for i, start in enumerate(ranked)}
        for batch in batches:
            held = [[places[s] for s in _starts(t.lower()) if s in places] for t in each_text(batch.column("text"))]
            yield pa.RecordBatch.from_pydict({"held": pa.array(held, pa.list_(pa.int32()))})

    rows = sample.where("label = 1").select("text").mapInArrow(hold, "held array<int>").collect()
    holders = np.zeros((len(ranked), len(rows)), bool)
    for text, row in enumerate(rows):
        holders[row.held, text] = True
    kept: list[int] = []
    for i, texts in enumerate(holders):
        # Beginnings held by the same texts belong to one word, or to copies of one text.
        alike = ((texts & holders[kept]).sum(axis=1) > 0.5 * (texts | holders[kept]).sum(axis=1)).any()
        if len(kept) < most and not alike:
            kept.append(i)
    return [list(ranked)[i] for i in kept]


def passages(sample: DataFrame, label: int, size: int) -> str:
    """About ``size`` characters of passages from anywhere in texts with ``label``."""
    rows = sample.where(F.col("label") == label).select("id", F.lower("text").alias("text"))
    first = 1 + F.pmod(F.xxhash64("id", F.lit(7)), F.greatest(F.length("text") - PASSAGE, F.lit(1))).cast("int")
    parts = (rows.where("text != ''").select(F.substring("text", first, F.lit(PASSAGE)).alias("part"))
             .orderBy(F.xxhash64("part"), "part").limit(-(-size // PASSAGE)).collect())
    return " ".join(r.part for r in parts)[:size]


@dataclass
class ToxicityModel:
    """Trained dictionaries and the curve from savings to scores."""

    toxic: bytes = b""
    ordinary: bytes = b""
    weights: tuple[float, float, float] = (0.0, 0.0, 0.0)

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        settings = zstandard.ZstdCompressionParameters(
            window_log=17, chain_log=16, hash_log=17, search_log=6, min_match=4,
            strategy=zstandard.STRATEGY_LAZY2, write_content_size=False)
        out = []
        for content in (self.toxic, self.ordinary):
            trained = zstandard.ZstdCompressionDict(content,
                                                    dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            trained.precompute_compress(compression_params=settings)
            out.append(zstandard.ZstdCompressor(compression_params=settings, dict_data=trained))
        return out

    @staticmethod
    def savings(text: str, compressors) -> tuple[float, float]:
        """Largest and mean bytes saved by the toxic dictionary over the text's windows."""
        toxic, ordinary = (c.compress for c in compressors)
        data = text.lower().encode("utf-8", "replace")
        saved = [len(ordinary(part)) - len(toxic(part)) for part in (
            data[i:i + WINDOW_BYTES + OVERLAP_BYTES] for i in range(0, len(data), WINDOW_BYTES))]
        return (float(max(saved)), sum(saved) / len(saved)) if saved else (0.0, 0.0)

    def scores(self, savings: np.ndarray) -> np.ndarray:
        bias, largest, mean = self.weights
        value = bias + largest * savings[:, 0] + mean * savings[:, 1]
        return 1 / (1 + np.exp(-np.clip(value, -30, 30)))


def fit_curve(savings: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, ...]:
    """Logistic regression with a slight pull towards zero, by Newton's method."""
    x = np.column_stack((np.ones(len(savings)), savings))
    w = np.zeros(x.shape[1])
    pull = np.diag([1e-6, 0.1, 0.1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - labels) + pull @ w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull + 1e-9 * np.eye(3), slope)
    return tuple(float(v) for v in w)


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic",
                   documents: int = TRAINING_DOCUMENTS) -> ToxicityModel | None:
    """A model from at most ``documents`` labelled rows, chosen by a hash of their id.

    One half of the texts fills the dictionaries, the other half fits the curve.  Whole texts
    are read, in tasks; the driver sees short passages, word beginnings and savings.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    chosen = (known.where(F.col("label").isin(0, 1) & F.col("id").isNotNull())
              .orderBy(F.xxhash64("id"), "id", "label").limit(documents))
    folder = run_folder(docs.sparkSession, "learn_toxicity")
    sample = materialize(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                         .join(F.broadcast(chosen), "id").withColumn("half", F.pmod(F.xxhash64("id", F.lit(3)), F.lit(2))),
                         f"{folder}/sample")
    sizes = {(r.half, r.label): r["count"] for r in sample.groupBy("half", "label").count().collect()}
    if len(sizes) < 4:
        return None
    first = sample.where("half = 0")
    marks = " " + " ".join(distinctive_starts(first, sizes[0, 1], sizes[0, 0])) + " "
    background = passages(first, 0, BACKGROUND_BYTES).encode()
    # Filler that no text holds: more ordinary text would be matched by chance and blur the savings.
    model = ToxicityModel(background + marks.encode(), background + bytes(len(marks.encode())))

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = model.compressors()
        for batch in batches:
            found = [model.savings(t, compressors) for t in each_text(batch.column("text"))]
            yield pa.RecordBatch.from_pydict({
                "label": batch.column("label"), "largest": pa.array([f[0] for f in found], pa.float64()),
                "mean": pa.array([f[1] for f in found], pa.float64())})

    saved = np.array(sample.where("half = 1").select("label", "text")
                     .mapInArrow(save, "label int, largest double, mean double").collect(), float)
    model.weights = fit_curve(saved[:, 1:], saved[:, 0])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, id_col: str = "doc_id",
                   text_col: str = "text", toxic_at: float = TOXIC_AT) -> DataFrame:
    """``id_col, score, predicted`` of every row; only the text is looked at."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = model.compressors() if model else None
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            if model and batch.num_rows:
                scores = model.scores(np.array([model.savings(t, compressors)
                                                for t in each_text(batch.column("text"))]))
            yield pa.RecordBatch.from_pydict({
                id_col: batch.column("id"), "score": pa.array(scores, pa.float64()),
                "predicted": pa.array((scores >= toxic_at).astype(np.int32))})

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(score, f"`{id_col}` {kind}, score double, predicted int")


def keep_harmless(docs: DataFrame, model: ToxicityModel | None, text_col: str = "text",
                  toxic_at: float = TOXIC_AT) -> DataFrame:
    """Rows of ``docs`` that score below ``toxic_at``; all columns stay."""
    if model is None:
        return docs

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = model.compressors()
        for batch in batches:
            savings = [model.savings(t, compressors) for t in each_text(batch.column(text_col))]
            scores = model.scores(np.array(savings).reshape(-1, 2))
            yield batch.filter(pa.array(scores < toxic_at))

    return docs.mapInArrow(keep, docs.schema)
