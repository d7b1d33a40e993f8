import numpy as np
import pytest

from vellum.operators import recommend as rec


def plain_factors(pairs, rank, iterations, reg, vectors):
    """Item and user factors by id, each solved on its own from dense normal equations."""

    def fit(fixed, me, other):
        out = {}
        for key in {p[me] for p in pairs}:
            x = np.array([fixed[p[other]] for p in pairs if p[me] == key])
            r = np.array([p[2] for p in pairs if p[me] == key])
            out[key] = np.linalg.solve(x.T @ x + reg * len(r) * np.eye(rank), x.T @ r)
        return out

    for _ in range(iterations):
        vectors = fit(fit(vectors, 0, 1), 1, 0)
    return fit(vectors, 0, 1), vectors


@pytest.mark.parametrize("task_ratings", [1_000_000, 150])
def test_large_tables_match_plain_least_squares(spark, monkeypatch, task_ratings):
    """Users with fewer and with more ratings than factors, one item that all rate, ids beyond 32 bits."""
    monkeypatch.setattr(rec, "STILL_RATINGS", 1)
    monkeypatch.setattr(rec, "SMALL_BLOCK", 100)
    monkeypatch.setattr(rec, "TASK_RATINGS", task_ratings)
    monkeypatch.setattr(rec, "ALS", None)
    rng = np.random.default_rng(5)
    pairs = [(u + 2**40, m * 7 - 3, float(rng.integers(1, 6))) for u in range(90) for m in range(40) if m == 11 or rng.random() < (u % 9) / 15]
    df = spark.createDataFrame(pairs, "user_id long, movie_id long, rating double")
    users, items = rec.fit_als(df, rank=4, iterations=3, reg=0.1, seed=9)
    assert users.schema.simpleString() == items.schema.simpleString() == "struct<id:bigint,features:array<float>>"

    ids, counts = np.unique([p[1] for p in pairs], return_counts=True)
    start = np.random.default_rng(9).normal(size=(len(ids), 4))
    start /= np.linalg.norm(start, axis=1, keepdims=True)
    expected = plain_factors(pairs, 4, 3, 0.1, dict(zip(ids[np.lexsort((ids, -counts))], start)))
    for got, wanted in zip((users, items), expected):
        rows = {r.id: r.features for r in got.collect()}
        assert rows.keys() == wanted.keys() and got.count() == len(wanted)
        assert all(np.allclose(rows[k], wanted[k], atol=2e-4) for k in wanted)
