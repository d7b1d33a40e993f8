"""Whitening of embedding vectors with an exact covariance.

Vectors become integers first.  Each bit of each dimension, taken over 64 vectors, is one
machine word; the dot product of two dimensions is then the number of common bits of their
words, weighted by the powers of two that the bits stand for.  So every sum is an exact
integer, centring loses nothing, and the result does not depend on how rows are spread.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.session import checkpoint

#: Weighted bit counts are summed in parts of 16 powers of two, so that no sum leaves 64 bits.
PART_BITS = 16
#: Parts of a row of the product matrix that one task adds.
FAN_IN = 64
LARGEST = 2**63 - 1


@dataclass(frozen=True)
class Whitening:
    """Components of the integer vectors ``floor(scale * v)``, largest variance first.

    ``rows`` distinct vectors with the given ``low`` (subtracted from every entry) and
    ``sums`` were fitted.  ``explained`` is each component's share of the variance, and
    ``identity_error`` the largest deviation of the whitened covariance from the identity.
    """

    scale: int
    rows: int
    width: int
    low: int
    high: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def apply(self, vector: Column) -> Column:
        """Struct of ``deviation`` and ``whitened`` for a vector column.

        ``deviation`` is the sum over dimensions of ``(rows * x - sum)^2``, exact, null where it
        exceeds a long; ``whitened`` has variance 1 in every component.  Both are null for
        vectors that :func:`integer_vectors` rejects and for those of another width.
        """
        model = self

        @F.pandas_udf("deviation long, whitened array<double>")
        def transform(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            basis = model.components / np.sqrt(model.variances)
            mean = np.array([s / model.rows for s in model.sums])
            fits = model.width * (model.rows * (model.high - model.low)) ** 2 <= LARGEST
            for vectors in batches:
                out = pd.DataFrame({"deviation": pd.array([None] * len(vectors), "Int64"), "whitened": None})
                good = np.flatnonzero([v is not None and len(v) == model.width for v in vectors])
                if len(good):
                    x = _above(np.stack(vectors.iloc[good].to_numpy()), model.low)
                    exact = x.astype(np.int64) if fits else x.astype(object)
                    far = ((exact * model.rows - np.array(model.sums, dtype=exact.dtype)) ** 2).sum(axis=1)
                    out.loc[good, "deviation"] = [int(d) if d <= LARGEST else None for d in far]
                    out.loc[good, "whitened"] = pd.Series(list((x - mean) @ basis), index=good, dtype=object)
                yield out

        return transform(integer_vectors(vector, self.scale))


def integer_vectors(vector: Column, scale: int) -> Column:
    """``floor(scale * v)`` of every entry as a long; null for vectors that hold a null or a number that is not finite."""
    v = vector.cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(v, lambda x: F.floor(x * scale)))


def fit_whitening(df: DataFrame, vector_column: str, components: int = 16, scale: int = 64) -> Whitening | None:
    """Fit on every distinct integer vector once.

    Vectors of another width than most take no part.  Components without variance are left
    out, so there may be fewer than asked for.  None without any usable vector.
    """
    vectors = df.select(integer_vectors(F.col(vector_column), scale).alias("x")).where("x is not null").distinct()
    vectors = checkpoint(vectors)
    by_width = vectors.groupBy(F.size("x").alias("width")).agg(
        F.count("*").alias("n"), F.min(F.array_min("x")).alias("low"), F.max(F.array_max("x")).alias("high")
    )
    most = by_width.where("width > 0").orderBy(F.desc("n"), F.desc("width")).first()
    if most is None:
        return None
    width, low, high = most["width"], most["low"], most["high"]
    products = _products(vectors.where(F.size("x") == width), width, low, (high - low).bit_length())
    rows, sums = products[-1][-1], products[-1][:-1]
    covariance = np.array([[(rows * products[i][j] - sums[i] * sums[j]) / rows**2 for j in range(width)] for i in range(width)])
    variances, directions = np.linalg.eigh(covariance)
    top = [i for i in np.argsort(-variances)[:components] if variances[i] > width * np.finfo(float).eps * variances[-1]]
    directions, variances = directions[:, top], variances[top]
    white = directions / np.sqrt(variances)
    error = float(np.abs(white.T @ covariance @ white - np.eye(len(top))).max(initial=0.0))
    explained = variances / np.trace(covariance) if len(top) else variances
    return Whitening(scale, rows, width, low, high, sums, directions, variances, explained, error)


def _above(x: np.ndarray, low: int) -> np.ndarray:
    """Entries less ``low`` as unsigned numbers, right for any two longs."""
    return x.astype(np.int64).view(np.uint64) - np.uint64(low % 2**64)


def _products(vectors: DataFrame, width: int, low: int, bits: int) -> list[list[int]]:
    """Sums of ``(x_i - low) * (x_j - low)`` over all vectors, with a further last dimension that is always 1.

    Its products are the sums of the dimensions and the number of vectors.
    """
    parts = max(1, -(-(2 * bits - 1) // PART_BITS))

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width + 1, parts * (width + 1)), dtype=np.int64)
        for batch in batches:
            if len(batch):
                x = _above(np.stack(batch["x"].to_numpy()), low)
                total += scatter(np.column_stack([x, np.ones(len(x), np.uint64)]), bits, parts)
        if total.any():
            yield pd.DataFrame({"i": range(width + 1), "task": TaskContext.get().partitionId(), "sums": list(total)})

    def add(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"i": [key[0]], "task": [key[1]], "sums": [np.sum(np.stack(group["sums"].to_numpy()), axis=0)]})

    schema = "i int, task long, sums array<long>"
    tasks, rows = vectors.rdd.getNumPartitions(), vectors.mapInPandas(multiply, schema)
    while tasks > 1:
        rows, tasks = rows.groupBy("i", F.floor(F.col("task") / FAN_IN).alias("task")).applyInPandas(add, schema), -(-tasks // FAN_IN)
    out = {r["i"]: np.reshape(r["sums"], (parts, width + 1)).tolist() for r in rows.collect()}
    return [[sum(p[j] << PART_BITS * k for k, p in enumerate(out[i])) for j in range(width + 1)] for i in range(width + 1)]


def scatter(x: np.ndarray, bits: int, parts: int) -> np.ndarray:
    """Dot products of all pairs of columns of an unsigned matrix, a row for each column.

    Each row holds ``parts`` numbers for every other column; the ``k``-th counts in units of
    ``2**(16 k)``.
    """
    rows, width = x.shape
    bits = max(1, bits)
    planes = np.zeros((width, bits, -(-rows // 64) * 8), dtype=np.uint8)
    for b in range(bits):
        packed = np.packbits((x >> np.uint64(b) & np.uint64(1)).astype(np.uint8), axis=0)
        planes[:, b, : len(packed)] = packed.T
    planes = planes.reshape(width * bits, -1).view(np.uint64)
    out = np.zeros((width, parts, width), dtype=np.int64)
    for i in range(width):
        for a in range(bits):
            common = np.bitwise_count(planes[i * bits + a] & planes).sum(axis=1, dtype=np.int64).reshape(width, bits)
            for b in range(bits):
                part, power = divmod(a + b, PART_BITS)
                out[i, part] += common[:, b] << power
    return out.reshape(width, -1)
