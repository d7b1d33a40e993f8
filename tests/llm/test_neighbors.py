import numpy as np

from vellum.llm import neighbors


def brute(vectors, query, k):
    """vectors: [(id, array)]; nearest of other ids, ties to the smaller id, repeated rows once."""
    own, v = query
    found = {(float(np.sqrt(((x - v) ** 2).sum())), i) for i, x in vectors if i != own}
    return sorted(found)[:k]


def test_recall_and_exact_scores(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "QUERY_BLOCK", 13)
    rng = np.random.default_rng(1)
    centers = rng.normal(size=(12, 24))
    data = [(i, centers[i % 12] + 0.4 * rng.normal(size=24)) for i in range(1500)]
    data += [(i, data[0][1]) for i in range(1500, 1700)]
    df = spark.createDataFrame([(i, x.tolist()) for i, x in data], "vec_id long, embedding array<double>").repartition(5)
    rows = neighbors.nearest(df, df.where("vec_id % 50 = 0"), "vec_id", "embedding").collect()
    got = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append((r.score, r.id))
    hits = 0
    for q in range(0, 1700, 50):
        expected = brute(data, data[q], 10)
        assert got[q] == sorted(got[q]) and len(got[q]) == 10
        assert all(abs(s - np.linalg.norm(data[i][1] - data[q][1])) < 1e-12 for s, i in got[q])
        hits += len({i for _, i in got[q]} & {i for _, i in expected})
    assert hits >= 0.9 * 34 * 10
    assert [i for _, i in got[0]] == list(range(1500, 1510))


def test_all_buckets_give_the_exact_answer_over_odd_rows(spark):
    good = [(i, [float(i), 1.0, -2.0]) for i in range(8)]
    rows = good + good[:3] + [(20, None), (21, [0.0, 0.0, 0.0]), (22, [1.0, None, 2.0]), (23, [float("nan"), 1.0, 1.0]), (24, [float("inf"), 1.0, 1.0]), (None, [1.0, 1.0, 1.0]), (25, [1.0, 2.0]), (26, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 AS id", "2 AS score")
    found = neighbors.nearest(df, df, "vec_id", "embedding", k=4, probes=8).collect()
    vectors = [(i, np.array(x)) for i, x in good]
    for i, x in vectors:
        got = sorted((r["rank"], r.score, r.id) for r in found if r.query_id == i)
        assert [(s, j) for _, s, j in got] == brute(vectors, (i, x), 4)
    assert {r.query_id for r in found} == set(range(8))
    assert neighbors.nearest(df.limit(0), df, "vec_id", "embedding").count() == 0
    assert neighbors.nearest(df, df.limit(0), "vec_id", "embedding").count() == 0


def test_blocks_of_queries_are_stored_one_by_one(spark, monkeypatch, capsys):
    monkeypatch.setattr(neighbors, "QUERY_BLOCK", 3)
    df = spark.createDataFrame([(i, [float(i), 1.0, -2.0]) for i in range(8)], "vec_id long, embedding array<double>")
    found = neighbors.nearest(df, df, "vec_id", "embedding", k=4, probes=8)
    found.explain()
    assert "MapInPandas" not in capsys.readouterr().out
    assert found.count() == 32


def test_small_tables_give_all_vectors(spark):
    rng = np.random.default_rng(3)
    data = [(i, rng.normal(size=64)) for i in range(11)]
    df = spark.createDataFrame([(i, x.tolist()) for i, x in data], "vec_id long, embedding array<double>")
    found = neighbors.nearest(df, df, "vec_id", "embedding").collect()
    for query in data:
        got = [r.id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query[0]]
        assert got == [i for _, i in brute(data, query, 10)]
