"""Whitening of embedding vectors: leading principal components, each with variance one.

The covariance comes from one distributed pass over vectors that are centred before they are
multiplied.  Its eigenvectors are found from the small matrix alone: Householder reflections
make it tridiagonal, Sturm counts bracket the leading eigenvalues, and inverse iteration gives
the vectors, kept at right angles to each other where eigenvalues lie close together.  The
components are then broadcast, and every vector is projected where it is stored.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.llm.vectors import in_fixed_point, is_complete, matrix, usual_size
from tessera.session import ship_by_value
from tessera.sources.tables import load

EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, off-diagonal, q) of the tridiagonal matrix q.T @ ``matrix`` @ q, by Householder reflections."""
    a, q = np.array(matrix, float), np.eye(len(matrix))
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if size := np.linalg.norm(v):
            v /= size
            a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
            a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
            q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return a.diagonal().copy(), a.diagonal(1).copy(), q


def below(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each of ``values``: the negative pivots, by Sturm."""
    tiny = EPS * (np.abs(diagonal).max() + np.abs(off).max(initial=0)) * EPS + np.finfo(float).tiny
    pivot = diagonal[0] - values
    count = (pivot < 0).astype(int)
    for d, e in zip(diagonal[1:], off, strict=True):
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        pivot = d - values - e * e / pivot
        count += pivot < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` largest eigenvalues of a tridiagonal matrix, falling, by bisection."""
    reach = np.abs(np.concatenate([off, [0]])) + np.abs(np.concatenate([[0], off]))
    low, high = np.full(n, (diagonal - reach).min()), np.full(n, (diagonal + reach).max())
    wanted = len(diagonal) - np.arange(n)  # so many eigenvalues are at most the k-th largest
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        under = below(diagonal, off, middle) >= wanted
        low, high = np.where(under, low, middle), np.where(under, middle, high)


def eigenvectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors, as columns, of a tridiagonal matrix for its eigenvalues ``values``, by inverse iteration."""
    t = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    norm = np.abs(t).sum(0).max()
    found, draw = np.zeros((len(t), len(values))), np.random.default_rng(0)
    for k, value in enumerate(values):
        near = found[:, :k][:, values[:k] - value < 1e-3 * norm]
        # A shift of a few rounding errors keeps the system solvable, and sets equal eigenvalues apart.
        shifted = t - (value + (1 + k) * EPS * norm) * np.eye(len(t))
        x = draw.standard_normal(len(t))
        for _ in range(5):
            x = np.linalg.solve(shifted, x / np.linalg.norm(x))
            for _ in range(2):  # the second time removes what rounding left
                x -= near @ (near.T @ x)
                x /= np.linalg.norm(x)
        found[:, k] = x
    return found


def leading_components(covariance: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The up to ``n`` largest eigenvalues above rounding error, falling, and their unit eigenvectors as columns."""
    diagonal, off, q = tridiagonal(covariance)
    values = leading_eigenvalues(diagonal, off, min(n, len(diagonal)))
    values = values[values > len(diagonal) * EPS * max(np.trace(covariance), 0)]
    return values, q @ eigenvectors(diagonal, off, values)


@dataclass
class Whitening:
    """``n`` vectors with the column ``sums``; ``projection`` turns centred vectors into whitened ones."""

    n: int
    sums: np.ndarray
    projection: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """n * (vector - mean), exactly: as Python's whole numbers where 64 bits are too few."""
        whole, rest = np.divmod(self.sums, self.n)
        near = vectors - whole
        bits = (self.n * (int(np.abs(near).max(initial=0)) + 1)).bit_length()
        near = near if 2 * bits + len(whole).bit_length() < 63 else near.astype(object)
        return near * self.n - rest


def column_totals(rows: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``of(vectors)`` over all rows of ``rows`` (x array), where ``of`` gives a small matrix.

    Each task sends its own sum, one row of the matrix at a time.
    """

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = sum(of(matrix(batch["x"])) for batch in batches if len(batch))
        if np.ndim(found):
            yield pd.DataFrame({"line": range(len(found)), "part": list(found)})

    @F.pandas_udf(f"array<{kind}>")
    def total(parts: pd.Series) -> list:
        return parts.sum()

    lines = rows.select("x").mapInPandas(partial, f"line int, part array<{kind}>").groupBy("line").agg(total("part").alias("part"))
    return np.array([r["part"] for r in lines.orderBy("line").collect()])


def fit(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """The whitening of ``vectors`` (x array<long>, all of one length); None if there are none."""
    n = vectors.count()
    if not n:
        return None
    sums = column_totals(vectors, lambda x: x.sum(0, keepdims=True), "long")[0]
    model = Whitening(n, sums, np.empty((len(sums), 0)), np.empty(0), 0.0)

    def products(x: np.ndarray) -> np.ndarray:
        centred = model.centred(x).astype(float) / n
        return centred.T @ centred

    covariance = column_totals(vectors, products, "double") / n
    values, axes = leading_components(covariance, components)
    projection = axes / np.sqrt(values)
    # The covariance of projected vectors follows from that of the vectors.
    error = np.abs(projection.T @ covariance @ projection - np.eye(len(values))).max(initial=0)
    return Whitening(n, sums, projection, values / np.trace(covariance) if len(values) else values, float(error))


COLUMNS = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(embeddings: DataFrame, components: int = 16, scale: int = 64, shift: int = 1_000_000) -> DataFrame:
    """Each vector of ``embeddings`` (vec_id, embedding) on up to ``components`` whitened axes.

    Entries become whole numbers, floor(``scale`` * c) + ``shift``, so that sums are exact.
    The axes are learned from every different vector once, however often it occurs.  Returns
    a row per vector and component with ``n`` (different vectors), ``deviation`` (the vector's
    exact squared distance from the mean, times n squared; null beyond 64 bits), the
    ``whitened`` value, the share of variance ``explained`` and the largest
    ``identity_error`` in the covariance of the whitened vectors.

    Rows whose vector is null or has null or non-finite entries are left out, and so are
    vectors of another length than most.  Directions without variance are no components, so
    equal vectors alone give no rows, nor does an empty table.  Other columns are ignored.
    """
    spark = embeddings.sparkSession
    whole = embeddings.where(is_complete("embedding")).select("vec_id", in_fixed_point("embedding", scale, shift).alias("x"))
    different = stored(whole.select("x").distinct())
    size = usual_size(different, "x")
    model = fit(different.where(F.size("x") == size), components) if size else None
    if not model:
        return spark.createDataFrame([], COLUMNS)
    shared = spark.sparkContext.broadcast(model)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        kept = len(model.explained)
        for batch in batches:
            if not len(batch):
                continue
            centred = model.centred(matrix(batch["x"]))
            deviation = (centred**2).sum(1)
            if deviation.dtype == object:
                deviation = np.array([d if d < 2**63 else None for d in deviation], object)
            yield pd.DataFrame({
                "vec_id": np.repeat(batch["vec_id"].to_numpy(), kept),
                "component": np.tile(np.arange(1, kept + 1), len(batch)),
                "n": model.n,
                "deviation": pd.array(np.repeat(deviation, kept), "Int64"),
                "whitened": (centred.astype(float) / model.n @ model.projection).ravel(),
                "explained": np.tile(model.explained, len(batch)),
                "identity_error": model.identity_error,
            })

    return whole.where(F.size("x") == size).mapInPandas(project, COLUMNS)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their 16 leading whitened components."""
    return whiten(load(spark, folder, "embeddings"))


ship_by_value(sys.modules[__name__])
