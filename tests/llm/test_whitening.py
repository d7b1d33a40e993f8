import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from vellum.llm import queries, whitening


@pytest.mark.parametrize("high", [1, 200, 2**40, 2**64 - 1])
def test_products_are_exact(high):
    rng = np.random.default_rng(3)
    x = rng.integers(0, high, size=(150, 4), dtype=np.uint64, endpoint=True)
    bits = int(high).bit_length()
    parts = -(-(2 * bits - 1) // 16)
    got = whitening.scatter(x, bits, parts).reshape(4, parts, 4).tolist()
    plain = x.astype(object)
    assert [[sum(p[j] << 16 * k for k, p in enumerate(row)) for j in range(4)] for row in got] == (plain.T @ plain).tolist()


def test_embeddings_match_numpy(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/embeddings.parquet")
    vectors = {r.vec_id: np.array(r.embedding, dtype=float) for r in table.collect()}
    x = {i: np.floor(64 * v).astype(int) + 1_000_000 for i, v in vectors.items()}
    fit = np.array(sorted({tuple(v) for v in x.values()}))
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - fit.mean(axis=0)
    e, u = np.linalg.eigh(centred.T @ centred / n)
    e, u = e[::-1][:16], u[:, ::-1][:, :16]
    rows = queries.whitened_embeddings(spark, sf0001).collect()
    assert len(rows) == 16 * len(vectors)
    signs = {}
    for r in rows:
        c = r.component - 1
        want = (x[r.vec_id] - sums / n) @ u[:, c] / math.sqrt(e[c])
        sign = signs.setdefault(c, math.copysign(1, want * r.whitened))
        assert r.whitened == pytest.approx(sign * want, abs=1e-8)
        assert r.n == n and r.deviation == ((n * x[r.vec_id] - sums) ** 2).sum()
        assert r.explained == pytest.approx(e[c] / np.trace(centred.T @ centred / n), rel=1e-9)
        assert r.identity_error < 1e-9


def test_odd_rows(spark):
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [3.0, 5.0]), (3, None), (4, [1.0, None]), (5, [1.0, float("nan")]), (6, [1.0]), (7, []), (8, [1e300, 0.0])]
    df = spark.createDataFrame(rows, "id long, v array<double>").withColumn("x", F.lit(1)).withColumn("deviation", F.lit(1))
    small = df.where("id is null or id < 8")
    model = whitening.fit_whitening(small, "v")
    assert (model.rows, model.width, len(model.variances)) == (2, 2, 1)
    got = small.select("id", model.apply(F.col("v")).alias("at")).collect()
    assert sorted(abs(r["at"].whitened[0]) for r in got if r["at"].whitened) == pytest.approx([1, 1, 1])
    assert sum(r["at"].whitened is None for r in got) == 5
    huge = whitening.fit_whitening(df, "v")  # entries beyond a long count as its ends
    assert huge.rows == 3 and {r["at"].deviation for r in df.select(huge.apply(F.col("v")).alias("at")).collect()} == {None}
    assert whitening.fit_whitening(df.limit(0), "v") is None
    same = whitening.fit_whitening(df.where("id = 1"), "v")
    assert same.rows == 1 and len(same.variances) == 0
    assert df.where("id = 1").select(same.apply(F.col("v")).alias("at")).first()["at"].whitened == []
