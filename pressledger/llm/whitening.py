"""Embedding whitening: leading components of all vectors, scaled to unit variance.

Vectors are first rounded to whole steps, so that sums over any number of rows
are exact and equal vectors count once in the fit. The covariance is added up
where the rows lie, centred before multiplying. Its leading eigenvalues come
from a tridiagonal form by counting sign changes, their vectors by inverse
iteration. Only matrices of dimensions by dimensions reach Spark's driver; the
components, as small, travel back to the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressledger.llm.tables import read_table, stored

COMPONENTS = 16
# An entry c becomes the whole number floor(STEPS * c) + OFFSET.
STEPS, OFFSET = 64, 1_000_000
# Entries of more steps than this count as this many, so that sums stay exact.
MOST_STEPS = 1 << 40

# Eigenvalues closer than this share of the largest are one cluster.
CLUSTER = 1e-3
_EPS = float(np.finfo(float).eps)


def usable(vector: Column) -> Column:
    """True for vectors with entries, all of them finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))), F.lit(False))


def whole_steps(vector: Column) -> Column:
    """The vector in whole steps, as longs."""
    return F.transform(vector, lambda c: F.floor(F.greatest(F.lit(-float(MOST_STEPS)), F.least(F.lit(float(MOST_STEPS)), STEPS * c.cast("double")))) + OFFSET)


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column as a matrix, one row per list; all lists have one length."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def added_up(rows: DataFrame, column: str, add, kind: str) -> np.ndarray:
    """The sum over all rows of ``add(matrix)``, which turns rows of ``column`` into one flat array.

    Each task sends one array; arrays are added by place, not gathered.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = add(_matrix(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total])], ["total"])

    parts = rows.select(column).mapInArrow(partial, f"total array<{kind}>")
    sums = parts.select(F.posexplode("total")).groupBy("pos").agg(F.sum("col").alias("total")).collect()
    return np.array([total for _, total in sorted(map(tuple, sums))])


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and Householder vectors of a symmetric matrix's tridiagonal form."""
    a, mirrors = matrix.copy(), []
    off = np.zeros(max(len(a) - 1, 0))
    for k in range(len(a) - 1):
        v = a[k + 1 :, k].copy()
        off[k] = -np.copysign(np.linalg.norm(v), v[0])
        v[0] -= off[k]
        length = np.linalg.norm(v)
        v = v / length if length else v
        rest = a[k + 1 :, k + 1 :]
        p = rest @ v
        p -= (v @ p) * v
        rest -= 2 * (np.outer(v, p) + np.outer(p, v))
        mirrors.append(v)
    return np.diag(a).copy(), off, mirrors


def eigenvalues_below(diagonal: np.ndarray, off: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each bound, how many eigenvalues of a tridiagonal matrix are below it (Sturm count)."""
    tiny = _EPS * (np.abs(off).max(initial=0) + np.abs(diagonal).max()) ** 2 + np.finfo(float).tiny
    pivot = diagonal[0] - bounds
    below = (pivot < 0).astype(int)
    for d, squared in zip(diagonal[1:], off**2):
        pivot = np.where(np.abs(pivot) < tiny * _EPS, -tiny * _EPS, pivot)
        pivot = d - bounds - squared / pivot
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` largest eigenvalues of a tridiagonal matrix, by bisection to the last bit."""
    around = np.append(np.abs(off), 0) + np.append(0, np.abs(off))
    low, high = np.full(n, (diagonal - around).min()), np.full(n, (diagonal + around).max())
    rank = len(diagonal) - np.arange(n)
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        under = eigenvalues_below(diagonal, off, middle) >= rank
        low, high = np.where(under, low, middle), np.where(under, middle, high)


def eigenvectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors (columns) by inverse iteration; those of a cluster are made orthogonal at each step."""
    rng = np.random.default_rng(5)
    whole = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    size = np.abs(values).max()
    found = np.zeros((len(diagonal), len(values)))
    first = 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLUSTER * size:
            first = k
        # a shift a little off the eigenvalue keeps the system solvable
        shifted = whole - (value + 4 * _EPS * size * (1 + k - first)) * np.eye(len(diagonal))
        vector = rng.normal(size=len(diagonal))
        for _ in range(5):
            vector = np.linalg.solve(shifted, vector)
            for _ in range(2):
                vector -= found[:, first:k] @ (found[:, first:k].T @ vector)
                vector /= np.linalg.norm(vector)
        found[:, k] = vector
    return found


def leading_components(covariance: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``n`` largest eigenvalues and their unit vectors (columns); directions without variance are left out."""
    diagonal, off, mirrors = tridiagonal(covariance)
    values = leading_eigenvalues(diagonal, off, min(n, len(diagonal)))
    values = values[values > len(diagonal) * _EPS * np.trace(covariance)]
    if not len(values):
        return values, np.zeros((len(diagonal), 0))
    vectors = eigenvectors(diagonal, off, values)
    for k, mirror in reversed(list(enumerate(mirrors))):
        vectors[k + 1 :] -= 2 * np.outer(mirror, mirror @ vectors[k + 1 :])
    largest = np.abs(vectors).argmax(0)
    return values, vectors * np.sign(vectors[largest, np.arange(len(values))])


@dataclass
class Whitening:
    """What the fit found: distinct vectors, their sums, and the components with their variances."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.n * x - self.sums) / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.components / np.sqrt(self.variances))

    def deviation(self, x: np.ndarray) -> list[int]:
        """Squared distance of each vector from the mean, times n squared; exact at any size."""
        apart = self.n * x - self.sums
        if (apart.astype(float) ** 2).sum(1).max(initial=0) >= 2.0**62:
            apart = apart.astype(object)
        return (apart**2).sum(1).tolist()


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on each distinct vector of column ``x`` (longs, one length) once; None without variance."""
    fit = stored(vectors.select("x").distinct(), "whitening-fit")
    n = fit.count()
    if not n:
        return None
    sums = added_up(fit, "x", lambda x: x.sum(0), "bigint")
    model = Whitening(n, sums, np.zeros(0), np.zeros((len(sums), 0)), np.zeros(0))

    def products(y: np.ndarray) -> np.ndarray:
        return (y.T @ y).ravel()

    covariance = added_up(fit, "x", lambda x: products(model.centred(x)), "double").reshape(len(sums), -1) / n
    model.variances, model.components = leading_components(covariance, components)
    if not len(model.variances):
        return None
    model.explained = model.variances / np.trace(covariance)
    mean = added_up(fit, "x", lambda x: model.whitened(x).sum(0), "double") / n
    after = added_up(fit, "x", lambda x: products(model.whitened(x) - mean), "double").reshape(len(mean), -1) / n
    model.identity_error = float(np.abs(after - np.eye(len(mean))).max())
    return model


def whiten(model: Whitening):
    """A column function from ``x`` to its ``deviation`` and ``whitened`` entries."""

    @F.arrow_udf("deviation decimal(38,0), whitened array<double>")
    def apply(column: pa.Array) -> pa.Array:
        x = _matrix(column)
        out = model.whitened(x)
        bounds = np.arange(len(x) + 1, dtype=np.int32) * out.shape[1]
        whitened = pa.ListArray.from_arrays(pa.array(bounds), pa.array(out.ravel()))
        return pa.StructArray.from_arrays([pa.array(model.deviation(x), pa.decimal128(38, 0)), whitened], ["deviation", "whitened"])

    return apply


def whitened_embeddings(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened entries of every usable vector, one row per vector and component.

    Reads ``vec_id`` and ``embedding``. Left out are vectors that are null or
    empty, hold nulls or numbers that aren't finite, or have another length than
    most vectors (of equally frequent lengths, the longest counts). Repeated rows
    stay repeated. Components that don't vary are left out, so a table with one
    distinct vector, or none, gives no rows.

    Returns ``vec_id``, ``component`` (from 1, by falling variance), ``n``
    (distinct vectors), ``deviation``, ``whitened``, ``explained`` (the
    component's share of all variance) and ``identity_error`` (how far the
    covariance of the whitened vectors is from the identity).
    """
    vectors = embeddings.where(usable(F.col("embedding"))).select("vec_id", whole_steps(F.col("embedding")).alias("x"))
    lengths = vectors.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    vectors = vectors.where(F.size("x") == (lengths.length if lengths else 0))
    model = fit_whitening(vectors, components) if lengths else None
    shares = F.array(*map(F.lit, model.explained.tolist())) if model else F.lit(None).cast("array<double>")
    found = whiten(model)("x") if model else F.lit(None).cast("struct<deviation: decimal(38,0), whitened: array<double>>")
    return (
        vectors.select("vec_id", found.alias("found"))
        .select("vec_id", "found.deviation", F.posexplode("found.whitened").alias("place", "whitened"))
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(model.n if model else 0).cast("bigint").alias("n"),
            "deviation",
            "whitened",
            F.get(shares, F.col("place")).alias("explained"),
            F.lit(model.identity_error if model else 0.0).alias("identity_error"),
        )
    )


def whitened_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored embeddings, whitened; ``deviation`` as a long."""
    found = whitened_embeddings(read_table(spark, data_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").cast("bigint"))
