import random
import re

import pytest

from vellum.llm import licenses, queries
from vellum.session import read_table


def as_pattern(template):
    """The template as a regular expression over words that each end with a blank."""
    out = []
    for token in licenses.trim_regions(licenses.markup_of(template.lower())):
        out.append({"[": "(?:", "]": ")?"}.get(token) or (rf"(?:\S+ ){{0,{token[1:-1]}}}" if token[0] == "{" else f"{token} "))
    return re.compile("".join(out))


def test_finds_agree_with_regular_expressions():
    """Made-up templates and texts of few words, so that regions often match in several ways."""
    rng = random.Random(4)
    templates = ["a b", "a [b] c", "a [b [c]] [a] d", "b {2} a", "a [b {1} c] {1} d c", "[x] a a [b]"]
    automaton = licenses.TemplateAutomaton(templates)
    backwards = [licenses.TemplateAutomaton([licenses.mirrored(t)]) for t in templates]
    for _ in range(300):
        words = rng.choices("abcd", k=rng.randrange(12))
        spots = {}
        for t, template in enumerate(templates):
            pattern = as_pattern(template)
            for start in range(len(words)):
                for end in range(start + 1, len(words) + 1):
                    if pattern.fullmatch("".join(f"{w} " for w in words[start:end])):
                        spots[t, end - 1] = max(start, spots.get((t, end - 1), 0))
        found, _ = automaton.read(words)
        assert sorted(found) == sorted(spots), words
        assert {(t, last): licenses.start_of(backwards[t], words, last) for t, last in found} == spots


def test_full_text_with_changed_names(spark):
    """Made-up license copies: one with other names and layout, one with a changed mandatory word."""
    mit = licenses.LICENSES["MIT"][1].replace("[", "").replace("]", "").replace("{12}", "Ada Example or her heirs")
    bsd = licenses.LICENSES["BSD-3-Clause"][0].replace("{12}", "the example group").replace("[", "").replace("]", "")
    rows = [
        (1, f"Copyright 2020\n// {mit.upper()} and more"),
        (2, mit.replace("free of charge", "at a charge")),
        (3, bsd),
        (4, "Licensed under the Apache License, Version 2.0."),
        (5, "Licensed under CC BY-NC 4.0."),
        (6, "no such wording"), (7, ""), (8, None), (9, "word " * 300_000 + "MIT\tLicense"),
    ]
    df = spark.createDataFrame(rows, "id long, text string")
    forms = queries.LICENSE_FAMILIES | licenses.LICENSES
    found = {r.id: r.found for r in df.select("id", licenses.find_licenses(df.text, forms).alias("found")).collect()}
    labels = {i: {p.label for p in f.places} for i, f in found.items()}
    assert labels == {1: {"MIT"}, 2: set(), 3: {"BSD-3-Clause"}, 4: {"apache", "Apache-2.0"}, 5: {"CC-BY-NC-4.0"}, 6: set(), 7: set(), 8: set(), 9: {"mit"}}
    assert found[1].places[0].start == 2 and found[1].score == 1 and 0 < found[2].score < 1
    assert found[9].places[0][1:] == (300_000, 300_002)
    assert (found[7].n_words, found[8].n_words, found[8].score) == (0, 0, 0)
    assert df.limit(0).select(licenses.find_licenses(df.text)).count() == 0
    with pytest.raises(ValueError):
        licenses.TemplateAutomaton(["[only] {3}"])


def test_documents_match_a_plain_scan(spark, odd):
    texts = {r.doc_id: r.text or "" for r in read_table(spark, odd, "documents").collect()}
    phrases = {label: forms[0].split() for label, forms in queries.LICENSE_FAMILIES.items()}
    rows = queries.document_licenses(spark, odd).collect()
    assert len(rows) == read_table(spark, odd, "documents").count()
    for r in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts[r.doc_id].translate(licenses.UPPER))
        at = [(i, label) for label, p in phrases.items() for i in range(len(words)) if words[i : i + len(p)] == p]
        starts = [i for i, _ in at]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(at), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in at}))
        assert set(r.base_labels.split(",")) <= {*r.labels.split(","), ""} and (r.score == 1) == (r.labels != "")
