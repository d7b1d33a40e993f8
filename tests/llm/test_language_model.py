import math
import random
from collections import Counter

import pytest

from vellum.llm import language_model


def plain_scores(texts, order):
    words = [(t or "").lower().split() for t in texts]
    grams = lambda ws: Counter(tuple(ws[i : i + n]) for n in range(1, order + 1) for i in range(len(ws) - n + 1))
    everywhere, corpus_words = sum(map(grams, words), Counter()), sum(map(len, words))
    out = []
    for ws in words:
        own, scores, backed = grams(ws), [], 0
        elsewhere = lambda gram: everywhere[gram] - own[gram]

        def share(gram):
            if len(gram) == 1:
                return max(1, elsewhere(gram)) / max(1, corpus_words - len(ws))
            return elsewhere(gram) / elsewhere(gram[:-1]) if elsewhere(gram) else 0.4 * share(gram[1:])

        for end in range(1, len(ws) + 1):
            gram = tuple(ws[max(0, end - order) : end])
            backed += len(gram) < order or not elsewhere(gram)
            scores.append(math.log(0.4 ** (order - len(gram)) * share(gram)))
        out.append((len(ws), backed, sum(scores) / len(ws) if ws else None))
    return out


@pytest.mark.parametrize("order, sizes", [(1, {}), (2, {}), (3, {"block_words": 40, "range_words": 100}), (4, {"block_words": 300})])
def test_scores_match_brute_force(spark, order, sizes):
    rng = random.Random(7)
    texts = [" ".join(rng.choices(["The", "the", "cat", "sat", "on", "É", "mat\n", "rare" + str(rng.randrange(50))], k=rng.randrange(25))) for _ in range(120)]
    texts += [None, "", " \n", texts[3], "lonely", "the " * 3000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS doc", "2 AS words")
    got = {r.doc_id: r for r in language_model.score_documents(df, "doc_id", "text", order, **sizes).collect()}
    for i, (n, backed, score) in enumerate(plain_scores(texts, order)):
        assert (got[i].n_words, got[i].n_backoff) == (n, backed), i
        assert got[i].mean_log_score == score or abs(got[i].mean_log_score - score) < 1e-9
    assert language_model.score_documents(df.limit(0), "doc_id", "text").count() == 0


def test_rows_without_words_or_ids(spark):
    df = spark.createDataFrame([(1, None), (1, None), (None, ""), (None, " \n")], "doc_id long, text string")
    got = language_model.score_documents(df, "doc_id", "text").collect()
    assert sorted(map(str, map(tuple, got))) == ["(1, 0, 0, None)"] * 2 + ["(None, 0, 0, None)"] * 2
    twice = spark.createDataFrame([(None, "a b"), (2, "a b"), (2, "a b")], "doc_id long, text string")
    scores = language_model.score_documents(twice, "doc_id", "text", order=2).collect()
    # Alike texts score alike; "a" is two of four words elsewhere, and "b" always follows it.
    assert [(r.n_words, r.n_backoff, round(r.mean_log_score, 9)) for r in scores] == [(2, 1, round(math.log(0.4 * 2 / 4) / 2, 9))] * 3


def test_counts_travel_in_slices(spark, monkeypatch):
    """Each slice stores the totals of its own hash ranges before the next one is counted."""
    stored, write = [], language_model.write_table
    monkeypatch.setattr(language_model, "write_table", lambda df, path: stored.append(write(df, path)) or stored[-1])
    df = spark.createDataFrame([(i, f"w{i} w{i + 1} w{i % 7}") for i in range(300)], "doc_id long, text string")
    assert language_model.score_documents(df, "doc_id", "text", block_words=200, range_words=100).count() == 300
    ranges = [{r["range"] for r in table.select("range").collect()} for table in stored[1:]]
    assert len(ranges) == language_model.SLICES and sorted(sum(map(list, ranges), [])) == list(range(10))
