"""Values of whole jobs against NumPy and plain Python on the small tables."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest

from vellum.operators.linear import LinearSpec, train_converged
from vellum.plans import classification, recommendation
from vellum.session import latest_run
from vellum.sources import pages


def in_training(url_id):
    return int(hashlib.md5(f"123:{url_id}".encode()).hexdigest()[:8], 16) / 2**32 < 0.6


def test_converged_models_reach_the_minimum(spark):
    """Made-up records; the minimum of each objective is bounded by what thousands of small steps find."""
    rng = np.random.default_rng(6)
    x = rng.normal(size=(400, 4)) * [1, 2, 0.5, 1]
    y = (x @ [1, -1, 0.5, 0] + rng.normal(size=400) * 2 > 0).astype(float)
    df = spark.createDataFrame([(v.tolist(), float(t)) for v, t in zip(x, y)], "features array<double>, label double")
    z = x * (2 * y - 1)[:, None]
    penalties = {"l2": lambda w: 0.005 * w @ w, "l1": lambda w: 0.01 * np.abs(w).sum()}
    for loss, penalty in (("logistic", "l2"), ("logistic", "l1"), ("hinge", "l2")):
        mean = lambda w: (np.log1p(np.exp(-z @ w)) if loss == "logistic" else np.maximum(0, 1 - z @ w)).mean() + penalties[penalty](w)
        w, best = np.zeros(4), math.inf
        for t in range(1, 20_000):
            pull = 1 / (1 + np.exp(z @ w)) if loss == "logistic" else (z @ w < 1).astype(float)
            w = w + 3 / t**0.75 * ((z * pull[:, None]).mean(axis=0) - 0.01 * (w if penalty == "l2" else np.sign(w)))
            best = min(best, mean(w))
        assert mean(np.array(train_converged(df, LinearSpec(loss, penalty=penalty, reg=0.01)))) <= best * 1.001
    assert train_converged(df.limit(0), LinearSpec("hinge", penalty="l2", reg=0.01)) == []


def test_converged_objectives_are_never_higher(spark, sf0001):
    rows = {(r.model, r.training): r for r in classification.converged_linear_models(spark, sf0001).collect()}
    assert len(rows) == 6
    for model in ("l2", "l1", "svm"):
        assert rows[model, "converged"].objective <= rows[model, "ten_steps"].objective * 1.001


def test_page_words_match_plain_naive_bayes(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/page_lines.parquet")
    records = pages.records_from(pages.classify_lines(lines), with_text=True).collect()
    words = {(r.source_file, r.line_no): [w.lower() for w in re.findall(r"[^\x00-/:-@\[-`{-\x7F]+", r.text)] for r in records}
    train = [r for r in records if in_training(r.url_id)]
    counts = {0: Counter(), 1: Counter()}
    for r in train:
        counts[int(r.label)].update(words[r.source_file, r.line_no])
    known, ones = set(counts[0]) | set(counts[1]), sum(r.label == 1 for r in train)
    sums = {c: counts[c].total() + len(known) for c in (0, 1)}
    weight = {w: math.log((counts[1][w] + 1) / sums[1] * sums[0] / (counts[0][w] + 1)) for w in known}
    want = {key: math.log((ones + 1) / (len(train) - ones + 1)) + sum(weight.get(w, 0) for w in found) for key, found in words.items()}
    got = classification.classify_pages_by_text(spark, sf001).collect()
    assert len(got) == len(records) - len(train) > 20
    for r in got:
        assert r.score == pytest.approx(want[r.source_file, r.line_no], abs=1e-8) and r.prediction == float(r.score > 0)


def test_new_users_get_the_best_movies_of_their_own_factors(spark, sf001):
    rows = recommendation.recommend_to_new_users(spark, sf001).collect()
    run = latest_run(spark, "recommend_to_new_users", sf001)
    movies = {r.id: np.array(r.features) for r in spark.read.parquet(f"{run}/movie_factors").collect()}
    rated, by_user = {}, {}
    for r in spark.read.parquet(f"{run}/new_ratings").collect():
        if r.movie_id in movies:
            rated.setdefault(r.user_id, []).append((r.movie_id, r.rating))
    for r in rows:
        by_user.setdefault(r.user_id, {})[r.rank] = r
    assert by_user.keys() == rated.keys() and len(rated) > 10
    v = np.array(list(movies.values()))
    for user, found in by_user.items():
        own = np.array([movies[m] for m, _ in rated[user]])
        u = np.linalg.solve(own.T @ own + 0.1 * len(own) * np.eye(own.shape[1]), own.T @ np.array([x for _, x in rated[user]]))
        assert [found[k].score for k in range(1, 11)] == pytest.approx(np.sort(v @ u)[::-1][:10].tolist(), abs=1e-6)
        assert len({r.movie_id for r in found.values()}) == 10


def test_taste_dimensions_match_numpy(spark, sf001):
    rows = recommendation.taste_dimensions(spark, sf001).collect()
    ratings = recommendation.clean(spark, sf001).toPandas()
    ratings["x"] = ratings.rating - ratings.groupby("movie_id").rating.transform("mean")
    x = ratings.pivot(index="user_id", columns="movie_id", values="x").fillna(0.0)
    s = np.linalg.svd(x.to_numpy(), compute_uv=False)[:10]
    by_component = {}
    for r in rows:
        by_component.setdefault(r.component, {})[r.movie_id] = r
    assert sorted(by_component) == list(range(1, 11))
    for i, found in by_component.items():
        assert found.keys() == set(x.columns)
        v = np.array([found[m].loading for m in x.columns])
        value = found[x.columns[0]].singular_value
        assert value == pytest.approx(s[i - 1], rel=1e-3) and np.linalg.norm(v) == pytest.approx(1)
        assert np.linalg.norm(x.T @ (x @ v) - value**2 * v) <= 0.01 * value**2
        assert v[np.argmax(np.abs(v))] > 0
