"""Whitening of vectors by their largest principal components, found by Jacobi-Davidson.

Entries are put on a fine grid of whole numbers, so sums are exact and equal vectors stay
equal.  Each distinct vector counts once.  The covariance is never formed: a Spark job
multiplies it with a few vectors at a time, from centred rows.  The search keeps a growing
subspace.  Rayleigh-Ritz takes the best eigenvectors within it; those with a residual at
rounding level are locked; for the rest, a few MINRES steps solve the projected correction
equation, and the corrections join the subspace.

Left out are vectors that are null, hold a null or a number that is not finite, differ in
length from most others, or have entries of a billion and more.  Directions without variance
cannot be whitened, so there may be fewer components than asked for, or none.  Repeated rows
get equal results; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from encore.llm.vectors import matrix
from encore.session import run_folder
from encore.sources.tables import materialize

COMPONENTS = 16
STEPS_A_UNIT = 64
# Keeps grid values above 0 for entries of usual size.
ZERO_AT = 1_000_000
LARGEST_ENTRY = 1e9
# Residuals count as rounding below this share of the largest eigenvalue.
ROUNDING = 1e-14
INNER_STEPS = 5
MOST_ROUNDS = 200

Product = Callable[[np.ndarray], np.ndarray]


def on_grid(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, vector`` with whole numbers ``floor(64 * entry) + 1000000`` of usable vectors."""
    rows = table.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = F.forall("vector", lambda c: c.isNotNull() & (F.abs(c) < LARGEST_ENTRY)) & (F.size("vector") > 0)
    grid = F.transform("vector", lambda c: F.floor(c * STEPS_A_UNIT).cast("long") + ZERO_AT)
    rows = rows.where(usable).select("id", grid.alias("vector"))
    sizes = rows.groupBy(F.size("vector").alias("size")).count()
    return rows.where(F.size("vector") == sizes.orderBy(F.desc("count"), F.desc("size")).limit(1).select("size").scalar())


def add_up(fit: DataFrame, part: Callable[[np.ndarray], np.ndarray], whole: bool = False) -> np.ndarray:
    """The sum over all rows of ``part``, a function from a block of rows to a small array.

    Tasks add up their own rows; Spark then adds the tasks' sums entry by entry.
    """
    kind = "long" if whole else "double"

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(matrix(batch.column("vector"))) for batch in batches if batch.num_rows)
        if not np.isscalar(total):
            yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "value": total.reshape(-1)})

    sums = fit.select("vector").mapInArrow(add, f"place long, value {kind}").groupBy("place").agg(F.sum("value"))
    return np.array([value for _, value in sorted(sums.collect())], np.int64 if whole else float)


@dataclass
class Centre:
    """Number of vectors and the exact sum of each entry."""

    count: int
    sums: np.ndarray

    def scaled(self, rows: np.ndarray) -> np.ndarray:
        """``count`` times the distance from the mean, exact."""
        return rows * self.count - self.sums

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        return self.scaled(rows) / self.count


def orthonormal(new: np.ndarray, *known: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to the orthonormal columns of ``known``."""
    old = np.hstack(known)
    for _ in range(2):
        new = new - old @ (old.T @ new)
        left, sizes, _ = np.linalg.svd(new / np.maximum(np.linalg.norm(new, axis=0), 1e-300), full_matrices=False)
        new = left[:, sizes > 1e-10]
    return new


def corrections(product: Product, vectors: np.ndarray, values: np.ndarray, residuals: np.ndarray,
                locked: np.ndarray, steps: int = INNER_STEPS) -> np.ndarray:
    """Approximate solutions t of (A - value) t = -residual, orthogonal to each vector and to ``locked``.

    One MINRES recurrence a column; all columns share each product with A.
    """
    def project(x: np.ndarray) -> np.ndarray:
        x = x - vectors * (vectors * x).sum(axis=0)
        return x - locked @ (locked.T @ x)

    tiny = 1e-300
    v = project(-residuals)
    beta = np.linalg.norm(v, axis=0)
    v = v / np.maximum(beta, tiny)
    old_v = d1 = d2 = solution = np.zeros_like(v)
    eta, link = beta, np.zeros_like(beta)
    c0 = c1 = np.ones_like(beta)
    s0 = s1 = np.zeros_like(beta)
    for _ in range(steps):
        w = project(product(v) - v * values)
        alpha = (v * w).sum(axis=0)
        w = w - alpha * v - link * old_v
        new_link = np.linalg.norm(w, axis=0)
        # Two earlier rotations and a new one make the tridiagonal matrix triangular.
        diagonal = c1 * alpha - c0 * s1 * link
        length = np.maximum(np.hypot(diagonal, new_link), tiny)
        above = s1 * alpha + c0 * c1 * link
        direction = (v - above * d1 - s0 * link * d2) / length
        c0, c1, s0, s1 = c1, diagonal / length, s1, new_link / length
        solution = solution + c1 * eta * direction
        eta = -s1 * eta
        d1, d2 = direction, d1
        old_v, v, link = v, w / np.maximum(new_link, tiny), new_link
    return solution


def largest_components(product: Product, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as columns."""
    random = np.random.default_rng(0)
    room = min(size, 4 * wanted + 8)
    locked, values = np.empty((size, 0)), np.empty(0)
    basis = orthonormal(random.standard_normal((size, min(size, wanted + 4))), locked)
    images = product(basis)
    for _ in range(MOST_ROUNDS):
        inside = basis.T @ images
        found, turn = np.linalg.eigh((inside + inside.T) / 2)
        found, turn = found[::-1], turn[:, ::-1]
        ritz, image = basis @ turn, images @ turn
        residuals = image - ritz * found
        residuals -= locked @ (locked.T @ residuals)
        top = max(found.max(initial=0), values.max(initial=0))
        left = wanted - len(values)
        exact = np.linalg.norm(residuals, axis=0) <= ROUNDING * np.sqrt(size) * top
        if basis.shape[1] + len(values) == size:    # nothing lies outside the subspace
            exact[:] = True
        done = int(np.argmin(np.append(exact[:left], False)))
        locked, values = np.hstack((locked, ritz[:, :done])), np.append(values, found[:done])
        if len(values) == wanted:
            order = np.argsort(-values)
            return values[order], locked[:, order]
        basis, images = ritz[:, done:], image[:, done:]
        aim = slice(done, done + wanted - len(values))
        new = corrections(product, ritz[:, aim], found[aim], residuals[:, aim], locked)
        if basis.shape[1] + new.shape[1] + len(values) > room:
            keep = max(2 * (wanted - len(values)), room - new.shape[1] - len(values))
            basis, images = basis[:, :keep], images[:, :keep]
        new = orthonormal(new, locked, basis)
        if not new.shape[1]:
            new = orthonormal(random.standard_normal((size, 1)), locked, basis)
        basis, images = np.hstack((basis, new)), np.hstack((images, product(new)))
    raise ArithmeticError(f"no convergence after {MOST_ROUNDS} rounds")


def whiten(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """One row a vector: its whitened coordinates and how the components were found.

    ``n`` distinct vectors were fitted.  ``deviation`` is the exact squared distance from their
    mean, times n squared.  ``explained`` is each component's share of the variance, and
    ``identity_error`` the largest entry by which the whitened covariance is off the identity.
    """
    spark = table.sparkSession
    folder = run_folder(spark, "whiten")
    rows = on_grid(table, id_col, vector_col)
    fit = materialize(rows.select("vector").distinct(), f"{folder}/fit")
    count = fit.count()
    schema = (f"`{id_col}` {table.schema[id_col].dataType.simpleString()}, n long, deviation decimal(38,0), "
              "whitened array<double>, explained array<double>, identity_error double")
    if not count:
        return spark.createDataFrame([], schema)
    centre = Centre(count, add_up(fit, partial(np.sum, axis=0), whole=True))
    size = len(centre.sums)

    def product(vectors: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = centre(x)
            return centred.T @ (centred @ vectors)

        return add_up(fit, part).reshape(vectors.shape) / count

    variance = add_up(fit, lambda x: np.array([(centre(x) ** 2).sum()]))[0] / count
    values, vectors = largest_components(product, size, min(components, size)) if variance else (
        np.empty(0), np.empty((size, 0)))
    some = values > 1e-12 * values.max(initial=0)
    turn, explained = vectors[:, some] / np.sqrt(values[some]), values[some] / (variance or 1)
    error = 0.0
    if some.any():
        covariance = add_up(fit, lambda x: (y := centre(x) @ turn).T @ y) / count
        error = float(np.abs(covariance.reshape(some.sum(), -1) - np.eye(some.sum())).max())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch.column("vector"))
            scaled = centre.scaled(x)
            if size * float(np.abs(scaled).max()) ** 2 > 2 ** 62:
                scaled = scaled.astype(object)      # whole numbers of any length
            n = batch.num_rows
            ends = np.arange(n + 1, dtype=np.int32) * len(explained)
            yield pa.RecordBatch.from_pydict({
                id_col: batch.column("id"), "n": pa.repeat(count, n),
                "deviation": pa.array((scaled ** 2).sum(axis=1).tolist(), pa.decimal128(38, 0)),
                "whitened": pa.ListArray.from_arrays(ends, (centre(x) @ turn).reshape(-1)),
                "explained": pa.ListArray.from_arrays(ends, np.tile(explained, n)),
                "identity_error": pa.repeat(error, n)})

    return rows.mapInArrow(place, schema)
