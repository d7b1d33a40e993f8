import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from vellum.llm import mixing


def plain_budgets(supply, weights, budget, epochs):
    """supply: {path: tokens}; budgets by filling up siblings step by step."""
    out = {}

    def room(path):
        return sum(s * epochs for p, s in supply.items() if p[: len(path)] == path)

    def share(path, given):
        if path in supply:
            out[path] = given
            return
        children = sorted({p[: len(path) + 1] for p in supply if p[: len(path)] == path}, key=str)
        open_, got = {c for c in children if weights.get(c, 1) > 0}, dict.fromkeys(children, 0.0)
        rest = min(given, sum(room(c) for c in open_))
        while rest > 1e-6 and open_:
            level = min([rest / sum(weights.get(c, 1) for c in open_)] + [(room(c) - got[c]) / weights.get(c, 1) for c in open_])
            for c in open_:
                got[c] += level * weights.get(c, 1)
                rest -= level * weights.get(c, 1)
            open_ = {c for c in open_ if room(c) - got[c] > 1e-6}
        for c in children:
            share(c, got[c])

    share((), budget)
    return out


@pytest.mark.parametrize("epochs", [1, 3])
@pytest.mark.parametrize("part", [0.1, 0.6, 2.0])
def test_mixture_matches_budgets(spark, epochs, part):
    rng = random.Random(9)
    rows = []
    for i in range(3000):
        domain, lang = rng.choice(["a", "a", "a", "b", None]), rng.choice(["en", "en", "fr"])
        rows.append((i, domain, lang, "s0" if rng.random() < 0.6 else f"s{rng.randrange(4)}", rng.randrange(0, 50)))
    supply = defaultdict(int)
    for _, *path, n in rows:
        supply[tuple(path)] += n
    weights = {("b",): 3.0, ("a", "fr"): 2.0, ("a", "en", "s1"): 0.0}
    budget = int(sum(supply.values()) * part)
    df = spark.createDataFrame(rows, "doc_id long, domain string, lang string, source string, n long").selectExpr("*", "0 AS copies", "1 AS leaf")
    got = mixing.mix(df, "doc_id", F.col("n"), ["domain", "lang", "source"], weights, budget, epochs, seed=4)
    assert got.columns == ["doc_id", "domain", "lang", "source", "n", "leaf", "copies"]
    taken = defaultdict(int)
    ids = []
    for r in got.collect():
        taken[r.domain, r.lang, r.source] += r.n * r.copies
        ids.append(r.doc_id)
        assert 1 <= r.copies <= epochs
    assert len(ids) == len(set(ids))
    for path, given in plain_budgets(dict(supply), weights, budget, epochs).items():
        assert given - 50 <= taken[path] <= given + 1 or math.isclose(taken[path], given), path


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, None, None), (1, None, None), (None, "x", 5), (2, "x", 5), (3, "y", 0)], "doc_id long, source string, n long")
    got = mixing.mix(df, "doc_id", F.col("n"), ["source"], {}, 1000)
    assert sorted((r.doc_id or 0, r.copies) for r in got.collect()) == [(0, 1), (1, 1), (1, 1), (2, 1), (3, 1)]
    assert mixing.mix(df.limit(0), "doc_id", F.col("n"), ["source"], {}, 10).count() == 0
