"""Whitening of embeddings by spectral divide and conquer.

The covariance of the distinct vectors is split with polar decompositions: the polar factor of
the matrix shifted by ``s`` is its sign, which gives the projector on all directions of variance
above ``s``. Each of the two invariant subspaces is split again until single components remain. The polar factors
come from the QR-based dynamically weighted Halley iteration (QDWH; Nakatsukasa and Higham, 2013).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granula.operators.moments import centred_products
from granula.operators.state import materialize

#: Entries are rounded down to multiples of one over this.
STEPS = 256
#: A component whose variance is a smaller share of the largest is rounding noise.
NO_VARIANCE = 1e-12

_EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a square matrix; for a symmetric one this is its sign."""
    size = len(a)
    x = a / max(np.linalg.norm(a), np.finfo(float).tiny)
    least = _EPS / size  # the smallest singular value of x is at least about this, or the direction is noise
    for _ in range(30):
        square = least * least
        root = np.cbrt(4 * (1 - square) / square ** 2)
        first = np.sqrt(1 + root)
        w = first + np.sqrt(8 - 4 * root + 8 * (2 - square) / (square * first)) / 2
        v = (w - 1) ** 2 / 4
        u = w + v - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(u) * x, np.eye(size)]))
        new = v / u * x + (w - v / u) / np.sqrt(u) * (q[:size] @ q[size:].T)
        moved, x = np.linalg.norm(new - x), new
        least = min(1.0, least * (w + v * square) / (1 + u * square))
        if moved < 1e-14 * size and 1 - least < 1e-8:
            break
    return x


def _split(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of two invariant subspaces of a symmetric matrix, or None if all its eigenvalues agree."""
    size = len(a)
    spread = np.linalg.norm(a - np.trace(a) / size * np.eye(size))
    if spread <= _EPS * size * np.linalg.norm(a):
        return None
    best, least = None, np.inf
    start = np.random.default_rng(size).standard_normal((size, size))
    # The median leaves halves; the mean always lies between two eigenvalues. The others are for eigenvalues close to these.
    mean, median = np.trace(a) / size, np.median(np.diag(a))
    for shift in (median, mean, mean + spread / (8 * size), mean - spread / (8 * size)):
        projector = (polar_factor(a - shift * np.eye(size)) + np.eye(size)) / 2
        rank = round(np.trace(projector))
        if not 0 < rank < size:
            continue
        basis, _ = np.linalg.qr(projector @ start[:, :rank])
        basis, _ = np.linalg.qr(projector @ basis, mode="complete")
        upper, lower = basis[:, :rank], basis[:, rank:]
        left = np.linalg.norm(lower.T @ a @ upper)
        if left < least:
            best, least = (upper, lower), left
        if left <= 10 * _EPS * size * np.linalg.norm(a):
            break
    return best


def components(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as columns."""
    vectors, pending = [], [np.eye(len(a))]
    while pending:
        basis = pending.pop()
        if basis.shape[1] > 1 and (parts := _split(basis.T @ a @ basis)):
            pending += [basis @ part for part in parts]
        else:
            vectors.append(basis)
    vectors = np.hstack(vectors)
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: ``rows`` distinct vectors with exact ``sums`` for each dimension, the ``variances`` of the
    components, falling, their share of all variance, and the matrix that whitens centred vectors."""

    rows: int
    sums: tuple[int, ...]
    variances: np.ndarray
    explained: np.ndarray
    matrix: np.ndarray
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.rows for s in self.sums])


def rounded(vector: str | Column, steps: int = STEPS) -> Column:
    """Whole numbers of ``1 / steps``, rounded down; what doesn't fit 64 bits becomes the nearest number that does."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * steps))


def usable_vectors(vectors: DataFrame, vec_col: str = "embedding") -> DataFrame:
    """The rows whose vector has only finite entries, in the width that most of them have (of equally frequent widths the larger).

    Null and empty vectors are left out.
    """
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    good = vectors.where((F.size(vec_col) > 0) & F.forall(vec_col, finite))
    widths = good.groupBy(F.size(vec_col).alias("width")).count()
    width = widths.orderBy(F.desc("count"), F.desc("width")).first()
    return good.where(F.size(vec_col) == (width["width"] if width else 0))


def fit_whitening(vectors: DataFrame, *, vec_col: str = "x", most: int | None = None) -> Whitening:
    """Fit on every distinct vector of ``vec_col`` (arrays of whole numbers, all of one width) once.

    ``most`` bounds the number of components; directions without variance are never among them. ``identity_error`` is the largest
    entry of the whitened vectors' covariance minus the identity. Without rows there are no components.
    """
    once = materialize(vectors.select(F.col(vec_col).alias("x")).distinct(), "distinct-vectors")
    width = (once.select(F.size("x")).first() or [0])[0]
    row = once.agg(F.count(F.lit(1)), *[F.sum(F.get("x", F.lit(i)).cast("decimal(20,0)")) for i in range(width)]).first()
    rows, sums = row[0], tuple(int(s) for s in row[1:])
    _, _, products = centred_products(once, "x", [s / rows for s in sums])
    values, directions = components(products / max(rows, 1)) if width else (np.zeros(0), np.zeros((0, 0)))
    total = values.sum()
    real = values > NO_VARIANCE * max(values.max(initial=0), np.finfo(float).tiny)
    values, directions = values[real][:most], directions[:, real][:, :most]
    fitted = Whitening(rows, sums, values, values / total if len(values) else values, directions / np.sqrt(values), 0.0)
    if not len(values):
        return fitted
    _, _, products = centred_products(whiten(once, fitted, vec_col="x").select("whitened"), "whitened", np.zeros(len(values)))
    error = np.abs(products / rows - np.eye(len(values))).max()
    return replace(fitted, identity_error=float(error))


def whiten(vectors: DataFrame, model: Whitening, *, vec_col: str = "x") -> DataFrame:
    """Add ``whitened``: the vector's components, each with variance 1 over the vectors of the fit.

    Every row has a vector of the fitted width. Repeated rows are whitened alike. A column named ``whitened`` is replaced.
    """
    shared = vectors.sparkSession.sparkContext.broadcast((model.mean, model.matrix))

    @F.pandas_udf("array<double>")
    def project(rows: pd.Series) -> pd.Series:
        mean, matrix = shared.value
        return pd.Series(list((np.stack(rows) - mean) @ matrix) if len(rows) else [], dtype=object)

    return vectors.withColumn("whitened", project(F.col(vec_col)))
