"""Text quality from a linear-chain conditional random field over lines.

Every line is good or bad.  A line's features are measured on its bytes (length, capitals,
digits, marks, word lengths, repeated words and lines) and joined by those of the lines
before and after it; the chain adds how readily good and bad lines follow each other.
Lines take the label of their document for training.  A document's quality is the mean
probability of its lines being good, weighted by their length.

Null and empty texts are one empty line, scored like any other.  Whole texts are read,
however long.  Without labelled documents of both kinds every score is 0.5.  Repeated rows
score alike; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from encore.session import run_folder, shuffle_partitions
from encore.sources.tables import materialize

# Bound of the training sample, in documents.
TRAINING_DOCUMENTS = 10_000
GOOD_AT = 0.3
# Documents measured and labelled together.
DOCUMENTS_AT_ONCE = 1_000

CAPITALS = bytes(range(65, 91))
SMALL = bytes(range(97, 123)) + bytes(range(128, 256))   # letters beyond ASCII count as small
DIGITS = b"0123456789"
PLAIN = b" \t\r,.;:'-"
FEATURES = 8


def line_features(line: bytes, seen: set[bytes]) -> tuple[float, ...]:
    """Measures of one line, all near 0 to 1; ``seen`` holds the earlier lines of its text."""
    size = len(line) or 1
    capitals = len(line) - len(line.translate(None, CAPITALS))
    digits = len(line) - len(line.translate(None, DIGITS))
    marks = len(line.translate(None, CAPITALS + SMALL + DIGITS + PLAIN))
    words = line.split()
    count = len(words) or 1
    again = float(len(words) > 2 and line in seen)
    seen.add(line)
    return (np.log1p(len(line)) / 8, capitals / size, digits / size, marks / size,
            min(len(line) / count, 40) / 20, sum(map(eq, words, words[1:])) / count,
            1 - len(set(words)) / count, again)


def text_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Features of every line of a text, and the lines' lengths."""
    lines, seen = text.split(b"\n"), set()
    return (np.array([line_features(line, seen) for line in lines]),
            np.array([len(line) for line in lines]))


def with_neighbours(features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A constant, each line's features and those of its neighbours within texts of ``sizes`` lines."""
    ends = np.cumsum(sizes)
    before, after = np.roll(features, 1, axis=0), np.roll(features, -1, axis=0)
    before[ends - sizes] = 0
    after[ends - 1] = 0
    return np.hstack((np.ones((len(features), 1)), features, before, after))


class Chains:
    """Lines of several texts, walked in step: first lines, then second lines, and so on."""

    def __init__(self, sizes: np.ndarray):
        order = np.argsort(-sizes, kind="stable")
        starts = (np.cumsum(sizes) - sizes)[order]
        longer = len(sizes) - np.searchsorted(np.sort(sizes), np.arange(sizes.max(initial=0)), "right")
        self.steps = [starts[:n] + t for t, n in enumerate(longer)]

    def carry(self, own: np.ndarray, good: float, bad: float, back: bool = False) -> np.ndarray:
        """Log odds of good that each line receives from those before it (or after it)."""
        received = np.zeros(len(own))
        steps = self.steps[::-1] if back else self.steps
        for last, lines in zip(steps, steps[1:]):
            n = min(len(last), len(lines))
            odds = received[last[:n]] + own[last[:n]]
            received[lines[:n]] = np.logaddexp(odds + good, 0) - np.logaddexp(odds, bad)
        return received


@dataclass
class LineModel:
    """``weights`` of the features of a good line, then of good after good and bad after bad."""

    weights: np.ndarray

    def marginals(self, features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Probability of every line being good, by forward and backward passes."""
        own = features @ self.weights[:-2]
        chains = Chains(sizes)
        odds = own + sum(chains.carry(own, *self.weights[-2:], back=back) for back in (False, True))
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def loss_and_slope(weights: np.ndarray, features: np.ndarray, sizes: np.ndarray,
                   labels: np.ndarray) -> np.ndarray:
    """Negative log-likelihood of texts whose lines all have the text's label, and its slope.

    Every text counts alike, whatever its number of lines.
    """
    good, bad = weights[-2:]
    own = features @ weights[:-2]
    chains = Chains(sizes)
    before = chains.carry(own, good, bad)
    after = chains.carry(own, good, bad, back=True)
    weight = np.repeat(1 / sizes, sizes)
    label = np.repeat(labels, sizes)
    ends = np.cumsum(sizes)
    later = np.ones(len(own), bool)
    later[ends - sizes] = False          # lines that follow another
    here = np.flatnonzero(later)
    odds = before[here - 1] + own[here - 1]
    # Log weight of bad paths grows by what each step adds; the last line adds both of its states.
    total = np.zeros(len(own))
    total[here] = np.logaddexp(odds, bad)
    total[ends - 1] += np.logaddexp(before[ends - 1] + own[ends - 1], 0)
    path = own * label
    path[here] += np.where(label[here] == 1, good, bad)
    marginal = 1 / (1 + np.exp(-np.clip(before + own + after, -500, 500)))
    pairs = np.stack((odds + good + own[here] + after[here], np.full(len(here), bad),
                      odds, own[here] + after[here]))
    share = np.exp(pairs - np.logaddexp.reduce(pairs, axis=0)) if len(here) else pairs
    slope = features.T @ (weight * (marginal - label))
    turns = [(weight[here] * (share[0] - (label[here] == 1))).sum(),
             (weight[here] * (share[1] - (label[here] == 0))).sum()]
    return np.concatenate(([(weight * (total - path)).sum()], slope, turns))


def minimise(function, start: np.ndarray, steps: int = 60, enough: float = 1e-2) -> np.ndarray:
    """Minimum of a smooth function of few weights, from its values and slopes (BFGS)."""
    x, inverse = start, np.eye(len(start))
    value, slope = function(x)
    for _ in range(steps):
        move, step = -inverse @ slope, 1.0
        while True:
            new, new_slope = function(x + step * move)
            if new <= value + 1e-4 * step * (slope @ move) or step < 1e-6:
                break
            step /= 4
        change, turn = step * move, new_slope - slope
        gained = value - new
        x, value, slope = x + change, new, new_slope
        if gained < enough * 1e-3 * (1 + abs(value)) or np.abs(slope).max() < enough:
            break
        curve = change @ turn
        if curve > 1e-12:
            left = np.eye(len(x)) - np.outer(change, turn) / curve
            inverse = left @ inverse @ left.T + np.outer(change, change) / curve
    return x


def _texts(batch: pa.RecordBatch, column: str) -> Iterator[bytes]:
    for text in batch.column(column):
        yield text.as_buffer().to_pybytes() if text.is_valid else b""


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality",
                  documents: int = TRAINING_DOCUMENTS) -> LineModel | None:
    """A model from at most ``documents`` labelled rows, chosen by a hash of their id.

    Texts are measured and slopes added up in tasks; the driver sees sums only.
    """
    spark = docs.sparkSession
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    chosen = (known.where(F.col("label").isin(0, 1) & F.col("id").isNotNull())
              .orderBy(F.xxhash64("id"), "id", "label").limit(documents))
    texts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
             .join(F.broadcast(chosen), "id").select("label", "text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(_texts(batch, "text")):
                found = text_features(text)[0].astype(np.float32).reshape(-1)
                yield pa.RecordBatch.from_pydict({
                    "label": batch.column("label").slice(row, 1),
                    "features": pa.ListArray.from_arrays(pa.array([0, len(found)], pa.int32()), found)})

    folder = run_folder(spark, "learn_quality")
    measured = materialize(texts.mapInArrow(measure, "label int, features array<float>")
                           .repartition(shuffle_partitions(spark)), f"{folder}/features")
    counts = dict(measured.groupBy("label").count().collect())
    if len(counts) < 2:
        return None

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(weights) + 1)
            for batch in batches:
                lists = batch.column("features")
                sizes = np.diff(lists.offsets.to_numpy()) // FEATURES
                rows = lists.flatten().to_numpy().reshape(-1, FEATURES).astype(float)
                total += loss_and_slope(weights, with_neighbours(rows, sizes), sizes,
                                        batch.column("label").to_numpy())
            yield pa.RecordBatch.from_pydict({"sums": pa.array([total], pa.list_(pa.float64()))})

        sums = np.sum([r.sums for r in measured.mapInArrow(add, "sums array<double>").collect()], axis=0)
        # A slight pull towards zero keeps weights finite where kinds are wholly apart.
        return sums[0] + 0.05 * weights @ weights, sums[1:] + 0.1 * weights

    return LineModel(minimise(objective, np.zeros(3 * FEATURES + 3)))


def score_quality(docs: DataFrame, model: LineModel | None, id_col: str = "doc_id",
                  text_col: str = "text", good_at: float = GOOD_AT) -> DataFrame:
    """``id_col, score, predicted`` of every row; only the text is looked at."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def some(texts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        sizes = np.array([len(lengths) for _, lengths in texts])
        rows = with_neighbours(np.vstack([f for f, _ in texts]), sizes)
        weight = np.concatenate([lengths for _, lengths in texts]) + 1.0
        starts = np.cumsum(sizes) - sizes
        return (np.add.reduceat(weight * model.marginals(rows, sizes), starts)
                / np.add.reduceat(weight, starts))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                part = batch.slice(first, DOCUMENTS_AT_ONCE)
                scores = np.full(part.num_rows, 0.5)
                if model:
                    scores = np.clip(some([text_features(t) for t in _texts(part, "text")]), 0, 1)
                yield pa.RecordBatch.from_pydict({
                    id_col: part.column("id"), "score": pa.array(scores, pa.float64()),
                    "predicted": pa.array((scores >= good_at).astype(np.int32))})

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(score, f"`{id_col}` {kind}, score double, predicted int")
