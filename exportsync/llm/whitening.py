"""Whiten vectors: rotate them onto their principal components and scale each to unit variance.

1. Sums per dimension give the mean, exactly for vectors of whole numbers.
2. Each task adds up the products of its centred vectors; the parts are added by matrix row, so
   only one matrix, as wide as a vector is long, reaches the driver.
3. Its eigenvectors are found in single precision and then corrected in double precision by matrix
   products (Ogita and Aishima's iteration).  That iteration can't separate eigenvalues that lie
   closer together than its error, so each such cluster is solved by itself in its own subspace.

Vectors that are null, empty or hold null or non-finite entries are left out.  Vectors of different
lengths are whitened apart, each length by its own mean and components.  Repeated rows count as often as
they occur.  A component without variance has nothing to scale: its values are null.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from exportsync.llm.frames import column

COMPONENTS = 32
MAX_STEPS = 12


def is_finite(vector: Column) -> Column:
    """Whether a vector has entries and all of them are finite numbers."""
    return F.coalesce(F.size(vector) > 0, F.lit(False)) & F.forall(vector, lambda x: x.isNotNull() & (
        F.abs(x.cast("double")) < F.lit(float("inf"))))


def _cluster_ends(values: np.ndarray, error: float) -> np.ndarray:
    """Where clusters of rising `values` end: at gaps wider than `error`."""
    return np.append(np.flatnonzero(np.diff(values) > error) + 1, len(values))


def eigen(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and their unit eigenvectors as columns."""
    scale = np.abs(matrix).max() or 1.0
    a, one = matrix / scale, np.eye(len(matrix))
    vectors = np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64)
    exact = np.finfo(np.float64).eps * len(a)
    for _ in range(MAX_STEPS):
        off, seen = one - vectors.T @ vectors, vectors.T @ a @ vectors
        seen = (seen + seen.T) / 2  # rounding that differs on both sides would be divided by small gaps
        values = np.diag(seen) / (1 - np.diag(off))
        order = np.argsort(values)
        values, vectors, off, seen = values[order], vectors[:, order], off[np.ix_(order, order)], seen[np.ix_(order, order)]
        error = 2 * (np.linalg.norm(seen - np.diag(values)) + np.linalg.norm(a) * np.linalg.norm(off))
        gaps = values[None, :] - values[:, None]
        close = np.abs(gaps) <= error
        vectors = vectors + vectors @ np.where(close, off / 2, (seen + values * off) / np.where(close, 1, gaps))
        start = 0
        for end in _cluster_ends(values, error):
            if end - start > 1:
                part = vectors[:, start:end]
                middle = values[start:end].mean()
                vectors[:, start:end] = part @ np.linalg.eigh(part.T @ (a @ part - middle * part))[1]
            start = end
        if error <= exact:
            break
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, vectors[:, order]


@dataclass(frozen=True)
class Centre:
    """The mean of `n` vectors as `sums` / `n`, split so that whole numbers are centred without rounding."""

    n: int
    sums: list

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        if isinstance(self.sums[0], int):
            whole = np.array([s // self.n for s in self.sums])
            return (vectors - whole) - np.array([s % self.n / self.n for s in self.sums])
        return vectors - np.array(self.sums) / self.n


@dataclass(frozen=True)
class Whitening:
    """How to whiten vectors of one length: values are (vector - mean) @ `basis`."""

    centre: Centre
    basis: np.ndarray
    explained: np.ndarray


def _matrix(lists: pa.ListArray) -> np.ndarray:
    """Vectors of one length as rows."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _add_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the matrix rows of the same number."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for row, values in zip(batch.column("row").to_numpy(), _matrix(batch.column("values")) if len(batch) else ()):
            sums[row] = sums[row] + values if row in sums else values
    if sums:
        yield pa.record_batch({"row": pa.array(list(sums), pa.int32()), "values": pa.array(list(sums.values()))})


def _covariance(vectors: DataFrame, centre: Centre, basis: np.ndarray | None = None) -> np.ndarray:
    """Covariance of the centred vectors, or of their products with `basis`."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if len(batch):
                values = centre.centred(_matrix(batch.column(0)))
                values = values if basis is None else values @ basis
                total = total + values.T @ values
        if not np.isscalar(total):
            yield pa.record_batch({"row": pa.array(range(len(total)), pa.int32()), "values": pa.array(list(total))})

    schema = "row int, values array<double>"
    rows = vectors.mapInArrow(products, schema).repartition("row").mapInArrow(_add_rows, schema).collect()
    return np.array([r["values"] for r in sorted(rows)]) / centre.n


def fit(vectors: DataFrame, centre: Centre, components: int = COMPONENTS) -> Whitening:
    """The whitening of a table whose only column holds vectors of one length."""
    covariance = _covariance(vectors, centre)
    values, axes = eigen(covariance)
    values, axes = values[:components], axes[:, :components]
    varies = values > np.finfo(np.float64).eps * len(covariance) * max(values[0], 0)
    basis = axes / np.sqrt(np.where(varies, values, np.nan))
    return Whitening(centre, basis, np.where(varies, values, 0) / (np.trace(covariance) or 1.0))


def _whitened(vector: Column, by: Whitening) -> Column:
    @F.arrow_udf("array<double>")
    def project(lists: pa.Array) -> pa.Array:
        if not len(lists):
            return pa.array([], pa.list_(pa.float64()))
        values = by.centre.centred(_matrix(lists)) @ by.basis
        offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel(), from_pandas=True))
    return project(vector)


def _deviation(vector: Column, centre: Centre) -> Column:
    """Squared distance from the mean times n squared; null if whole numbers exceed a long."""
    whole = isinstance(centre.sums[0], int)
    kind = "bigint" if whole else "double"
    away = F.zip_with(vector, F.lit(centre.sums).cast(f"array<{kind}>"),
                      lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(centre.n).cast(kind)), s))
    return F.aggregate(away, F.lit(0).cast(kind), lambda total, x: F.try_add(total, F.try_multiply(x, x)))


def whitened_components(vectors: DataFrame, *, id: str = "vec_id", vector: str = "embedding",
                        components: int = COMPONENTS) -> DataFrame:
    """A row for each vector and component, the one with most variance first.

    `whitened` is the vector's value there and `explained` the component's share of all variance.
    `n` vectors were fitted.  `deviation` is n * n times the vector's squared distance from the
    mean.  `identity_error` says how far the covariance of all whitened values is from the identity.
    """
    of = vectors.schema[vector].dataType
    whole = isinstance(of, T.ArrayType) and isinstance(of.elementType, T.IntegralType)
    rows = vectors.where(is_finite(column(vectors, vector))).select(
        column(vectors, id).alias(id), column(vectors, vector).cast(f"array<{'bigint' if whole else 'double'}>").alias("x"))
    sums: dict[int, list] = {}
    for r in rows.select(F.size("x").alias("length"), F.posexplode("x").alias("at", "value")).groupBy("length", "at").agg(
            F.sum("value").alias("sum"), F.count("*").alias("n")).orderBy("length", "at").collect():
        sums.setdefault(r["length"], []).append(r)

    tables = [rows.selectExpr(f"`{id}`", "1 AS component", "0L AS n", "0L AS deviation", "0D AS whitened", "0D AS explained",
                              "0D AS identity_error").where("false")] if not sums else []
    for length, found in sums.items():
        some = rows.where(F.size("x") == length)
        by = fit(some.select("x"), Centre(found[0]["n"], [r["sum"] for r in found]), components)
        varies = by.basis[:, by.explained > 0]
        seen = _covariance(some.select("x"), by.centre, varies) if varies.size else np.empty((0, 0))
        error = float(np.abs(seen - np.eye(len(seen))).max(initial=0))
        values = F.posexplode(_whitened(F.col("x"), by)).alias("component", "whitened")
        tables.append(some.select(id, _deviation(F.col("x"), by.centre).alias("deviation"), values).select(
            id, (F.col("component") + 1).alias("component"), F.lit(by.centre.n).cast("bigint").alias("n"), "deviation", "whitened",
            F.get(F.lit(by.explained.tolist()), F.col("component")).alias("explained"), F.lit(error).alias("identity_error")))
    return reduce(DataFrame.unionByName, tables)
