import random
import re
from collections import Counter

from vellum.llm import quality, queries


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(covered))


def test_measures_match_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t", "a", "a a", "a a a", "a a a a", "x y z x y z", "É\xa0b #<>|\n c\n c\nc\n\n", "w " * 5000]
    texts += ["".join(rng.choice(["a", "bb", "é", "🎉"]) + rng.choice([" ", " ", "\n", "\r\n ", "\t"]) for _ in range(rng.randrange(90))) for _ in range(200)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' AS n_words", "1 AS measured")
    rows = quality.ledger(df, "text").collect()
    assert len(rows) == len(texts)
    for r in rows:
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_lines, r.n_dup_lines, r.n_repeat_words)
        assert got == plain(texts[r.doc_id]), texts[r.doc_id]
        assert r.measured == 1 and bool(r.failures & 1) == (r.n_words < 50)


def test_policies_and_ablation(spark):
    rng = random.Random(5)
    failures = [rng.randrange(1 << len(quality.RULES)) for _ in range(300)]
    df = spark.createDataFrame([(f,) for f in failures], "failures long")
    for policy, rules in quality.POLICIES.items():
        bits = {r: 1 << list(quality.RULES).index(r) for r in rules}
        assert df.where(quality.passes(policy)).count() == sum(not f & sum(bits.values()) for f in failures)
        got = {r.rule: (r.n_failed, r.n_only) for r in quality.ablation(df, policy).collect()}
        assert got == {r: (sum(bool(f & b) for f in failures), sum(f & sum(bits.values()) == b for f in failures)) for r, b in bits.items()}


def test_ordinary_prose_passes_and_junk_fails(spark):
    """Texts made up for the test."""
    rng = random.Random(6)
    prose = "\n".join(" ".join("".join(rng.choices("etaoinshr", k=rng.randrange(2, 9))) for _ in range(12)).capitalize() + "." for _ in range(12))
    junk = ["too short", "again and again " * 40, prose.replace(" ", "### "), prose.upper(), "\n".join([prose.split("\n")[0]] * 30)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate([prose, *junk])], "doc_id long, text string")
    assert [r.doc_id for r in quality.ledger(df, "text").where(quality.passes("v1")).collect()] == [0]
    assert quality.ledger(df.limit(0), "text").count() == 0


def test_rule_effects_add_up_to_the_documents(spark, sf0001):
    rows = queries.document_quality(spark, sf0001).collect()
    heeded = [r.failures & quality.mask("v1") for r in rows]
    got = {r.rule: (r.n_failed, r.n_only) for r in queries.quality_rule_effects(spark, sf0001).collect()}
    bits = {rule: 1 << list(quality.RULES).index(rule) for rule in quality.POLICIES["v1"]}
    assert got == {rule: (sum(bool(f & b) for f in heeded), heeded.count(b)) for rule, b in bits.items()}
    assert sum(r.kept for r in rows) == heeded.count(0)
