"""Feature preparation over ``array<double>`` feature columns.

Statistics are computed in one distributed pass (``Summarizer`` aggregates with map-side
partial aggregation) and applied as a narrow projection with no join or shuffle: narrow
vectors through constant arithmetic, wide ones (such as 2,500-pixel images) through
Spark's vector scaler, which keeps the fitted means out of the query plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.session import broadcast_if_small, number_rows

# Category tables up to this many rows are sent to all tasks (some 50 bytes each).
BROADCAST_CATEGORIES = 1_000_000
# Vectors wider than this are scaled by Spark's vector scaler instead of inlined constants.
WIDE = 64


def clamp_negative(features: Column) -> Column:
    """Negative values become 0.0; everything else is unchanged."""
    return F.transform(features, lambda x: F.when(x < 0, F.lit(0.0)).otherwise(x))


def summarize(df: DataFrame, col: str = "features", metrics: tuple[str, ...] = ("mean", "std", "count")) -> dict:
    """Per-dimension statistics of a vector column, in one pass; returns plain lists."""
    summ = Summarizer.metrics(*metrics)
    row = df.select(summ.summary(array_to_vector(F.col(col))).alias("s")).first()["s"]
    out = {}
    for m in metrics:
        v = row[m]
        out[m] = list(v.toArray()) if hasattr(v, "toArray") else v
    return out


def column_summary(df: DataFrame, col: str = "features") -> DataFrame:
    """One row per dimension: n, min, max, mean, variance (n-1 divisor, null for n = 1), l1, l2, nonzeros.

    A single aggregation produces all statistics as vectors; the reshaping to one row
    per dimension happens on that one-row result.
    """
    summ = Summarizer.metrics("count", "min", "max", "mean", "variance", "normL1", "normL2", "numNonZeros")
    stats = df.select(summ.summary(array_to_vector(F.col(col))).alias("s")).select(
        F.col("s.count").alias("n"),
        vector_to_array(F.col("s.min")).alias("min"),
        vector_to_array(F.col("s.max")).alias("max"),
        vector_to_array(F.col("s.mean")).alias("mean"),
        vector_to_array(F.col("s.variance")).alias("variance"),
        vector_to_array(F.col("s.normL1")).alias("l1"),
        vector_to_array(F.col("s.normL2")).alias("l2"),
        vector_to_array(F.col("s.numNonZeros")).alias("nonzeros"),
    )
    zipped = F.arrays_zip("min", "max", "mean", "variance", "l1", "l2", "nonzeros")
    return stats.select("n", F.posexplode(zipped).alias("dim", "z")).select(
        F.col("dim").cast("int").alias("dim"),
        "n",
        F.col("z.min").alias("min"),
        F.col("z.max").alias("max"),
        F.col("z.mean").alias("mean"),
        F.when(F.col("n") > 1, F.col("z.variance")).alias("variance"),
        F.col("z.l1").alias("l1"),
        F.col("z.l2").alias("l2"),
        F.col("z.nonzeros").cast("bigint").alias("nonzeros"),
    )


@dataclass(frozen=True)
class Scaler:
    """Per-dimension shift and scale fitted on a table: ``(x - mean) / std``."""

    mean: list[float]
    std: list[float]
    with_mean: bool = True
    with_std: bool = True

    def transform(self, features: Column) -> Column:
        shift = self.mean if self.with_mean else [0.0] * len(self.mean)
        # A constant column (std 0) or an undefined std (one row) scales to 0.0.
        factor = [
            (1.0 / s if (s is not None and s == s and s > 0) else 0.0) if self.with_std else 1.0 for s in self.std
        ]
        if len(shift) <= 64:
            return F.array(*[(features[i] - F.lit(m)) * F.lit(f) for i, (m, f) in enumerate(zip(shift, factor))])
        consts = F.array(*[F.lit(float(m)) for m in shift])
        scales = F.array(*[F.lit(float(f)) for f in factor])
        return F.zip_with(F.zip_with(features, consts, lambda x, m: x - m), scales, lambda x, f: x * f)


def fit_scaler(df: DataFrame, col: str = "features", with_mean: bool = True, with_std: bool = True) -> Scaler:
    """Fit means and sample standard deviations (divisor n - 1) in one pass."""
    s = summarize(df, col, ("mean", "std", "count"))
    n = s["count"]
    std = s["std"] if n and n > 1 else [float("nan")] * len(s["mean"])
    return Scaler(mean=s["mean"], std=std, with_mean=with_mean, with_std=with_std)


def _wide_scale(df: DataFrame, col: str, with_std: bool) -> DataFrame:
    """Spark's vector scaler: the fitted means stay inside the model, not in the query plan."""
    vec = "_scale_in"
    model = StandardScaler(inputCol=vec, outputCol="_scale_out", withMean=True, withStd=with_std).fit(
        df.select(array_to_vector(F.col(col)).alias(vec))
    )
    scaled = model.transform(df.withColumn(vec, array_to_vector(F.col(col))))
    return scaled.withColumn(col, vector_to_array(F.col("_scale_out"))).drop(vec, "_scale_out")


def _width(df: DataFrame, col: str) -> int:
    row = df.select(F.size(col).alias("w")).where(F.col("w") >= 0).first()
    return 0 if row is None else int(row["w"])


def standardize(df: DataFrame, col: str = "features") -> DataFrame:
    """Zero mean, unit sample standard deviation per dimension; constant columns become 0.0."""
    if _width(df, col) > WIDE:
        return _wide_scale(df, col, with_std=True)
    scaler = fit_scaler(df, col)
    return df.withColumn(col, scaler.transform(F.col(col)))


def center(df: DataFrame, col: str = "features") -> DataFrame:
    """Subtract the per-dimension mean, without scaling."""
    if _width(df, col) > WIDE:
        return _wide_scale(df, col, with_std=False)
    scaler = fit_scaler(df, col, with_std=False)
    return df.withColumn(col, scaler.transform(F.col(col)))


def category_numbering(records: DataFrame, col: str = "category") -> DataFrame:
    """``category, category_index, n_records``: distinct values numbered from 0 by their UTF-8 bytes.

    Spark orders strings by their UTF-8 bytes, so their order gives stable numbers.
    """
    numbered = number_rows(records.groupBy(col).agg(F.count(F.lit(1)).alias("n_records")), col)
    return numbered.select(col, F.col("number").cast("int").alias("category_index"), "n_records")


def index_categories(df: DataFrame, numbering: DataFrame, col: str = "category") -> DataFrame:
    """``df`` plus ``category_index`` from :func:`category_numbering`, null for unknown categories."""
    return df.join(broadcast_if_small(numbering.select(col, "category_index"), BROADCAST_CATEGORIES), col, "left")


def one_hot_append(features: Column, index: Column, k: int) -> Column:
    """Numeric features followed by a full 1-of-``k`` block (no level dropped); a null index gives zeros."""
    if k == 0:
        return features
    block = F.concat(F.array_repeat(F.lit(0.0), index), F.array(F.lit(1.0)), F.array_repeat(F.lit(0.0), F.lit(k - 1) - index))
    return F.concat(features, F.coalesce(block, F.array_repeat(F.lit(0.0), k)))
