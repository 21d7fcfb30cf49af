"""Whitening of embedding vectors: projections on the leading principal
components, scaled so that each has variance 1 and no two are correlated.

Sums over all vectors are made in the tasks; only figures that grow with the
width of a vector, not with the number of vectors, reach the driver, where the
covariance is split into its components, and go back to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components that are kept.
COMPONENTS = 8

#: Numbers are kept as multiples of 1 / SCALE, moved by OFFSET, so that their sums are exact.
SCALE, OFFSET = 1024, 100_000

#: Components with less than this share of the largest variance are rounding noise.
NOISE = 1e-12


def fixed_point(vector: Column) -> Column:
    """Entries as whole numbers: ``floor(SCALE * entry) + OFFSET``."""
    return F.transform(vector, lambda c: F.floor(SCALE * c.cast("double")) + OFFSET)


def usable_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, x``: the vectors in fixed-point numbers.

    Left out are NULL and empty vectors, vectors with a NULL, infinite or NaN
    entry and, where lengths differ, those that are not of the most frequent
    length (of equally frequent ones: the longest).
    """
    vector = F.col(f"`{vector_col}`")
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    sound = rows.where((F.size(vector) > 0) & finite).select(F.col(f"`{id_col}`").alias("vec_id"), vector.alias("v"))
    width = sound.groupBy(F.size("v").alias("width")).count().agg(F.max_by("width", F.struct("count", "width"))).collect()[0][0]
    return sound.where(F.size("v") == F.lit(width)).select("vec_id", fixed_point(F.col("v")).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def column_sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """How many vectors ``x`` there are, and their exact sum."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                total = _matrix(batch["x"]).sum(axis=0)
                yield pa.record_batch({"at": np.arange(len(total)), "s": total, "n": np.full(len(total), len(batch))})

    parts = vectors.select("x").mapInArrow(sums, "at BIGINT, s BIGINT, n BIGINT")
    found = parts.groupBy("at").agg(F.sum("s").alias("s"), F.sum("n").alias("n")).orderBy("at").collect()
    return (found[0]["n"] if found else 0), np.array([r["s"] for r in found], np.int64)


def covariance(vectors: DataFrame, n: int, centre: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    """Covariance of the ``n`` vectors ``x``, or of their projections on
    ``weights``, with divisor ``n``.  ``centre``, their mean, is taken off
    before anything is multiplied."""
    broadcast = vectors.sparkSession.sparkContext.broadcast((centre, weights))

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, weights = broadcast.value
        total = None
        for batch in batches:
            if len(batch):
                x = _matrix(batch["x"]) - centre
                x = x if weights is None else x @ weights
                total = x.T @ x if total is None else total + x.T @ x
        if total is not None:
            i, j = np.indices(total.shape)
            yield pa.record_batch({"i": i.ravel(), "j": j.ravel(), "p": total.ravel()})

    parts = vectors.select("x").mapInArrow(products, "i BIGINT, j BIGINT, p DOUBLE")
    sums = parts.groupBy("i", "j").agg(F.sum("p").alias("p")).toPandas()
    width = len(centre) if weights is None else weights.shape[1]
    out = np.zeros((width, width))
    out[sums["i"], sums["j"]] = sums["p"] / max(n, 1)
    return (out + out.T) / 2


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of ``a`` by dynamically weighted Halley steps
    (QDWH): all singular values go to 1, in six steps or so."""
    x = a / np.linalg.norm(a)
    low, size = np.finfo(float).eps, len(a)
    while abs(1 - low) > 1e-15:
        d = np.cbrt(4 * (1 - low**2) / low**4)
        s = np.sqrt(1 + d)
        up = s + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * s)) / 2
        b = (up - 1) ** 2 / 4
        c = up + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        x = b / c * x + (up - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        low = min(1.0, low * (up + b * low**2) / (1 + c * low**2))
    return x


def _split(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of the invariant subspaces of ``a`` above and below a value near
    its mean eigenvalue, or None if all its eigenvalues are the same."""
    size, mean = len(a), np.trace(a) / len(a)
    spread = np.linalg.norm(a - mean * np.eye(size)) / np.sqrt(size)
    if spread <= 1e-15 * np.linalg.norm(a):
        return None
    rng, best = np.random.default_rng(0), None
    for nudge in (0, 0.1, -0.1, 0.03, -0.03):
        # An eigenvalue right at the shift belongs to neither side; the next shift misses it.
        upper = (polar_factor(a - (mean + nudge * spread) * np.eye(size)) + np.eye(size)) / 2
        rank = int(round(np.trace(upper)))
        if 0 < rank < size:
            above, _ = np.linalg.qr(upper @ rng.standard_normal((size, rank)))
            basis, _ = np.linalg.qr(np.hstack([above, (np.eye(size) - upper) @ rng.standard_normal((size, size - rank))]))
            leak = np.linalg.norm(basis[:, rank:].T @ a @ basis[:, :rank])
            if best is None or leak < best[0]:
                best = leak, basis[:, :rank], basis[:, rank:]
            if leak <= 1e-14 * size * np.linalg.norm(a):
                break
    return best and best[1:]


def leading_components(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of the symmetric matrix ``a``,
    falling, and their unit eigenvectors as columns.

    Spectral projectors split the space in two until each part is one
    component.  Parts below the wanted ones are never split.
    """
    parts = _split(a) if len(a) > 1 else None
    if parts is None:
        return np.diag(a)[:count].copy(), np.eye(len(a))[:, :count]
    values, vectors = [], []
    for basis in parts:
        if len(values) < count:
            own, inner = leading_components(basis.T @ a @ basis, count - len(values))
            values, vectors = [*values, *own], [*vectors, *(basis @ inner).T]
    return np.array(values), np.array(vectors).T


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know about a set of ``n`` vectors."""

    n: int
    sums: np.ndarray
    weights: np.ndarray  # one column for each component
    explained: np.ndarray  # share of the variance
    identity_error: float  # of the covariance of the whitened vectors


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fit to all ``vectors``.  There are fewer components where the vectors
    vary in fewer directions, and none if they are all the same."""
    n, sums = column_sums(vectors)
    if not n:
        return Whitening(0, sums, np.zeros((0, 0)), np.zeros(0), 0.0)
    centre = sums / n
    spread = covariance(vectors, n, centre)
    values, basis = leading_components(spread, components)
    real = values > max(NOISE * values[0], 0)
    values, basis = values[real], basis[:, real]
    weights = basis / np.sqrt(values)
    error = np.abs(covariance(vectors, n, centre, weights) - np.eye(len(values))).max(initial=0.0)
    return Whitening(n, sums, weights, values / np.trace(spread), float(error))


WHITENED_SCHEMA = "vec_id BIGINT, component INT, n BIGINT, deviation BIGINT, whitened DOUBLE, explained DOUBLE, identity_error DOUBLE"


def whiten(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """A row for each of ``vectors`` (``vec_id, x``) and component.

    ``deviation`` is the sum over all entries of ``(n * x - sum of x)`` squared,
    an exact measure of the distance from the mean; it is NULL if it does not
    fit 64 bits.
    """
    broadcast = vectors.sparkSession.sparkContext.broadcast(fit)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit = broadcast.value
        count = fit.weights.shape[1]
        for batch in batches:
            if not len(batch) or not count:
                continue
            x = _matrix(batch["x"])
            off = fit.n * x - fit.sums
            too_far = np.square(off.astype(float)).sum(axis=1) >= 2.0**63
            deviation = pa.array(np.square(off).sum(axis=1), mask=too_far)
            rows = np.repeat(np.arange(len(x)), count)
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"].take(pa.array(rows)),
                    "component": np.tile(np.arange(1, count + 1, dtype=np.int32), len(x)),
                    "n": np.full(len(rows), fit.n),
                    "deviation": deviation.take(pa.array(rows)),
                    "whitened": ((x - fit.sums / fit.n) @ fit.weights).ravel(),
                    "explained": np.tile(fit.explained, len(x)),
                    "identity_error": np.full(len(rows), fit.identity_error),
                }
            )

    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "x").mapInArrow(project, WHITENED_SCHEMA)
