"""Whitening of embedding vectors: uncorrelated components of unit variance.

Two passes over the vectors give their mean and the covariance of the centred vectors. The covariance
matrix is as large as the vectors are long, whatever their number, so it is taken apart in one place:
the polar factor of the shifted matrix tells eigenvalues above the shift from those below, which splits
the space in two, and each part is split further until every component stands alone. The components are
then broadcast and applied to all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 16  # partial sums that reach the driver
NEGLIGIBLE = 1e-12  # variance, as a share of the largest, below which a direction counts as constant


class Whitening(NamedTuple):
    n: int  # vectors that it was fitted on
    sums: np.ndarray  # of each dimension; exact if the vectors hold whole numbers
    components: np.ndarray  # unit vectors as columns, by falling variance
    variances: np.ndarray
    explained: np.ndarray  # shares of the total variance


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by dynamically weighted Halley steps in QR form."""
    x, low, size = a / np.linalg.norm(a), np.finfo(float).eps, len(a)
    for _ in range(30):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        p = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        low = min(1.0, low * (p + q * low**2) / (1 + r * low**2))
        both = np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(size)]))[0]
        new = q / r * x + (p - q / r) / np.sqrt(r) * both[:size] @ both[size:].T
        new = (new + new.T) / 2
        moved, x = np.abs(new - x).max(), new
        if moved < 1e-14 * size:
            break
    return x


def split_space(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of two invariant subspaces of a symmetric matrix; None if all its eigenvalues are equal."""
    size, middle = len(a), np.trace(a) / len(a)
    spread = np.linalg.norm(a - middle * np.eye(size)) / np.sqrt(size)
    if spread <= 1e-15 * np.abs(a).max():
        return None
    random = np.random.default_rng(size)
    for step in range(20):  # an eigenvalue that equals the shift belongs to neither side: shift a little further
        above = (polar_factor(a - (middle + step * 0.01 * spread) * np.eye(size)) + np.eye(size)) / 2
        rank = int(np.rint(np.trace(above)))
        if 0 < rank < size and np.abs(above @ above - above).max() < 1e-10:
            guess = random.normal(size=a.shape)
            first = np.linalg.qr(above @ np.linalg.qr(above @ guess[:, :rank])[0])[0]
            return first, np.linalg.qr(np.hstack([first, guess[:, rank:]]))[0][:, rank:]
    return None


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Falling eigenvalues of a symmetric matrix and their unit vectors as columns."""
    done, open_parts = [], [np.eye(len(a))]
    while open_parts:
        basis = open_parts.pop()
        inner = basis.T @ a @ basis
        halves = split_space((inner + inner.T) / 2) if basis.shape[1] > 1 else None
        if halves:
            open_parts += [basis @ half for half in halves]
        else:
            done.append(basis)
    vectors = np.linalg.qr(np.hstack([*done, np.empty((len(a), 0))]))[0]
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def is_complete(vector: str) -> Column:
    """Whether a vector has entries and all of them are finite numbers."""
    c = F.col(vector).cast("array<double>")
    finite = F.forall(c, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & (F.size(c) > 0), F.lit(False))


def _rows(column: pa.Array) -> np.ndarray:
    """A column of equally long vectors as a matrix."""
    if len(set(column.value_lengths().to_pylist())) > 1:
        raise ValueError("the vectors differ in length")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _total(df: DataFrame, vector: str, part_of) -> tuple[int, np.ndarray | None]:
    """The number of vectors and the sum of ``part_of(rows)`` over all of them; added up in tasks first."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0
        for batch in batches:
            if batch.num_rows:
                n, total = n + batch.num_rows, total + part_of(_rows(batch.column(0)))
        if n:
            yield pa.RecordBatch.from_pylist([{"n": n, "total": total.tobytes(), "kind": total.dtype.str}])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total, kind = 0, 0, None
        for row in (r for batch in batches for r in batch.to_pylist()):
            kind = row["kind"]
            n, total = n + row["n"], total + np.frombuffer(row["total"], kind)
        if n:
            yield pa.RecordBatch.from_pylist([{"n": n, "total": total.tobytes(), "kind": kind}])

    schema = "n long, total binary, kind string"
    rows = df.select(vector).mapInArrow(add, schema).repartition(PARTS).mapInArrow(merge, schema).collect()
    return sum(r.n for r in rows), sum(np.frombuffer(r.total, r.kind) for r in rows) if rows else None


def covariance(df: DataFrame, vector: str) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors, sum of each dimension, and covariance (divisor n) of the vectors less their mean."""
    n, sums = _total(df, vector, lambda rows: rows.sum(axis=0))
    if not n:
        return 0, np.empty(0), np.empty((0, 0))
    mean = sums / n

    def products(rows: np.ndarray) -> np.ndarray:
        centred = rows - mean
        return (centred.T @ centred).ravel()

    return n, sums, _total(df, vector, products)[1].reshape(len(sums), -1) / n


def fit_whitening(df: DataFrame, vector: str, components: int = 32) -> Whitening:
    """The directions of largest variance, at most ``components``, of a column of equally long vectors.

    All vectors must be complete (see ``is_complete``). Directions without variance are left out, so an
    empty table, a single vector or equal vectors give no component.
    """
    n, sums, spread = covariance(df, vector)
    values, vectors = eigenvectors(spread)
    kept = np.flatnonzero(values > NEGLIGIBLE * values.max(initial=0))[:components]
    return Whitening(n, sums, vectors[:, kept], values[kept], values[kept] / max(np.trace(spread), np.finfo(float).tiny))


def whiten(df: DataFrame, model: Whitening, vector: str, into: str = "whitened") -> DataFrame:
    """Add the whitened vector, one number for each component, as ``array<double>``. Other columns and all rows stay."""
    shared = df.sparkSession.sparkContext.broadcast((model.sums / max(model.n, 1), model.components / np.sqrt(model.variances)))

    @F.arrow_udf("array<double>")
    def project(column: pa.Array) -> pa.Array:
        mean, scaled = shared.value
        out = (_rows(column) - mean) @ scaled if len(column) else np.empty((0, 0))
        ends = np.arange(len(column) + 1, dtype=np.int32) * scaled.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(out.ravel()))

    return df.withColumn(into, project(F.col(vector)))
