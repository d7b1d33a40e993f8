import hashlib
import random

import pytest

from vellum.llm import queries, repetition


def plain_runs(words, least):
    """Every maximal stretch of every period, smallest period first."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - q:
            end = start
            while end < len(words) - q and words[end] == words[end + q]:
                end += 1
            if end - start + q >= max(least, 2 * q):
                found.setdefault((start, end + q), q)
            start = end + 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


@pytest.mark.parametrize("least", [2, 5, 12, 13])
def test_runs_match_brute_force(least):
    rng = random.Random(least)
    for case in range(400):
        words = rng.choices("abc"[: rng.randrange(1, 4)], k=rng.randrange(60))
        if case % 2 and words:  # repeat a part, with a change now and then
            period = rng.choices("abcdefgh", k=rng.randrange(1, 25))
            words = words[:20] + period * rng.randrange(1, 6) + words[20:]
            words[rng.randrange(len(words))] = rng.choice("abz")
        assert repetition.word_runs(words, least) == plain_runs(words, least), words


def test_long_repetitions_are_found_quickly():
    assert repetition.word_runs(["same"] * 200_000) == [(0, 200_000, 1)]
    fibonacci = ["a"], ["a", "b"]
    while len(fibonacci[1]) < 5_000:
        fibonacci = fibonacci[1], fibonacci[1] + fibonacci[0]
    runs = repetition.word_runs(fibonacci[1])
    assert runs == plain_runs(fibonacci[1], 12)


def test_table_with_odd_rows(spark):
    """Made-up texts, among them null, empty, repeated and long ones."""
    again = "x " + "one two\tthree\n" * 5 + "end"
    rows = [(1, again), (1, again), (2, None), (3, " "), (None, "a b c"), (4, "w " * 100_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS runs", "2 AS start")
    got = {r.doc_id: r for r in queries.word_repetitions(df).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got[1][1:] == (1, 1, 15, 3, 5000, sha("1,15,3\n"), sha("x one two three end"))
    assert got[2][1:] == got[3][1:] == (0, None, None, None, None, sha(""), sha(""))
    assert got[None].collapsed_sha256 == sha("a b c")
    assert got[4][1:5] == (1, 0, 100_000, 1)
    assert queries.word_repetitions(df).count() == len(rows)
    assert queries.word_repetitions(df.limit(0)).count() == 0
