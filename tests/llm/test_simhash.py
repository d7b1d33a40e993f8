import random
import re

import pytest
import xxhash

from vellum.llm import simhash
from vellum.llm.components import connected_components


def plain_simhash(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, max_bits):
    """prints: {id: fingerprint}; the smallest id that links reach."""
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits and root[a] < root[b]:
                    root[b], changed = root[a], True
    return root


def test_fingerprints_match_the_definition():
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["The", "cat", "É", "sat", "\tdog\n", "x\xa0y"], k=k)) for k in range(1, 60)] + [" ", "A b", "a B c"]
    for text in texts:
        assert simhash.simhash(text, 3) % 2**64 == plain_simhash(text, 3), text


@pytest.mark.parametrize("max_bits", [0, 1, 2])
@pytest.mark.parametrize("paired", [2, 32])
def test_groups_match_brute_force(spark, monkeypatch, max_bits, paired):
    """Made-up fingerprints close to each other, with index entries on both sides of the limit."""
    monkeypatch.setattr(simhash, "PAIRED_ENTRIES", paired)
    rng = random.Random(max_bits)
    prints = {}
    for i in range(90):
        near = prints[rng.choice(list(prints))] if prints and rng.random() < 0.8 else rng.getrandbits(64)
        for b in rng.sample([0, 1, 31, 32, 40, 63, rng.randrange(64)], rng.randrange(5)):
            near ^= 1 << b
        prints[i] = near
    signed = {i: f - 2**64 if f >> 63 else f for i, f in prints.items()}
    monkeypatch.setattr(simhash, "fingerprint", lambda text, size: text.cast("long"))
    df = spark.createDataFrame([(i, str(f)) for i, f in signed.items()], "id long, text string")
    rows = simhash.near_duplicates(df, "id", "text", 3, max_bits).collect()
    assert {r.id: r.component_id for r in rows} == plain_components(prints, max_bits)


def test_close_fingerprints_share_one_of_six_index_entries(spark):
    """Made-up fingerprints and every one within two bits of them."""
    flips = [0, *(1 << i for i in range(64)), *(1 << i | 1 << j for i in range(64) for j in range(i))]
    signed = lambda f: f - 2**64 if f >> 63 else f
    for base in (0, 0xF123456789ABCDEF):
        prints = spark.createDataFrame([(signed(base ^ x),) for x in flips], "f long")
        entries = {}
        for r in simhash.index_entries(prints).collect():
            entries.setdefault(r.f, set()).add((r.variant, r.part))
        assert len(entries) == len(flips) and all(len(e) == 6 and e & entries[signed(base)] for e in entries.values())


def test_odd_rows(spark):
    same = "one two three four five"
    rows = [(4, None), (3, ""), (7, same), (7, same), (5, same.upper()), (None, same), (9, "something else entirely here")]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS f", "2 AS id", "3 AS component_id")
    got = simhash.near_duplicates(df, "doc_id", "text").collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got) == [(0, 5), (3, 3), (4, 3), (5, 5), (7, 5), (7, 5), (9, 9)]
    assert simhash.near_duplicates(df.limit(0), "doc_id", "text").count() == 0


def test_components_of_chains_stars_and_rings(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(300, i) for i in range(200, 260)] + [(i, 400 + (i + 1) % 30) for i in range(400, 430)]
    links += [(5, 5), (None, 7), (100, 101)]
    rng.shuffle(links)
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 200 for i in [*range(200, 260), 300]} | {i: 400 for i in range(400, 430)}
