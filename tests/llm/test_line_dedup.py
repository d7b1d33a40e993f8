import random
from collections import Counter

import pytest

from vellum.llm import line_dedup


def plain(rows, least, first):
    """rows: (id, text); the remaining texts."""
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))
    texts = [(i, (t or "").split("\n")) for i, t in rows]
    seen = Counter(k for _, lines in texts for k in {key(x) for x in lines} if k)
    smallest = {k: min((i for i, lines in texts if i is not None and k in map(key, lines)), default=None) for k in seen}
    out = []
    for i, lines in texts:
        kept, done = [], set()
        for line in lines:
            k = key(line)
            stays = seen[k] < least or first and i is not None and smallest[k] == i and k not in done
            done.add(k)
            if stays:
                kept.append(line)
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


@pytest.mark.parametrize("first", [False, True])
def test_matches_brute_force(spark, monkeypatch, first):
    monkeypatch.setattr(line_dedup, "FAN_IN", 3)
    rng = random.Random(8)
    lines = [f" Line {i} É\r" for i in range(60)] + ["", "  ", "LINE 3 É", "\x1cline 3 É"]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randrange(12)))) for i in range(80)]
    rows += [(80, None), (None, "Line 1 É\nalone"), (81, "Line 1 É\nLine 1 É"), (81, "Line 1 É\nLine 1 É"), (0, "x" * 50_000 + "\nline 5 É")]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "7 AS key", "'x' AS n_lines", "1 AS id").repartition(11)
    got = line_dedup.drop_repeated_lines(df, "doc_id", "text", 12, keep_first=first)
    assert got.columns == ["doc_id", "text", "key", "n_lines", "id", "n_dropped"]
    found = Counter((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in got.collect())
    assert found == Counter(plain(rows, 12, first))


def test_wrong_suspicions_change_nothing(spark, monkeypatch):
    """A filter far too small suspects all lines; the exact count decides."""
    monkeypatch.setattr(line_dedup, "LEAST_BITS", 64)
    monkeypatch.setattr(line_dedup, "MOST_BITS", 64)
    rows = [(i, f"own {i}\nshared {i % 3}") for i in range(40)]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text", 14)
    assert {r.doc_id: r.text for r in got.collect()} == {i: f"own {i}" + f"\nshared {i % 3}" * (i % 3 != 0) for i, _ in rows}


def test_empty_table(spark):
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string"), "doc_id", "text").count() == 0
