import random
import re

from vellum.llm import personal_data as pd_

# The fixed patterns as plain regular expressions.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def plain_spans(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            ok = {"email": True, "ip": all(int(x) <= 255 for x in m[0].split(".")) if kind == "ip" else True, "card": 16 <= len(digits) <= 19 and plain_luhn(digits), "phone": 8 <= len(digits) <= 15}
            if ok[kind]:
                out.append((kind, *m.span()))
    return out


def test_fixed_patterns_match_plain_expressions():
    """Random strings of the characters that matter, and a few numbers made up for the test."""
    rng = random.Random(1)
    texts = ["".join(rng.choices("a1.@-+ 5()%\n2é0", k=rng.randrange(60))) for _ in range(6000)]
    texts += ["4111 1111 1111 1111 and 4111-1111-1111-1112", "+1 (555) 010-9999, a@b.c.d.@e.f", "001.2.3.4 256.1.1.1 1.2.3.4.5.6.7.8", "@a.b a@@b.c x@y z@y.w"]
    for text in texts:
        assert pd_.fixed_spans(text) == plain_spans(text), repr(text)


def test_very_long_runs_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "a@" * 100_000, "1." * 100_000, "+1" * 100_000):
        pd_.fixed_spans(text)


def test_contexts_reveal_unseen_identifiers(spark):
    """Made-up texts: account numbers stand where valid cards do, though their check digit is wrong."""
    cards = [n for n in (str(4000000000000000 + i) for i in range(4000)) if plain_luhn(n)][:200]
    rows = [(i, f"text {i} mycard {n} expires soon") for i, n in enumerate(cards)]
    rows += [(500, "é mycard 4000000000000009 expires now"), (501, "again 4000000000000009 elsewhere"), (502, "order 7777777 shipped"), (503, None), (503, None), (504, ""), (None, "a@b.c")]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS key", "2 AS spans")
    got = pd_.find_personal_data(df, "doc_id", "text").collect()
    assert len(got) == len(rows)
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in got}
    fixed = {r.doc_id: [(s.kind, s.start, s.end) for s in r.fixed] for r in got}
    assert fixed == {i: plain_spans(t or "") for i, t in rows}
    assert spans[500] == [("card", 9, 25)] and fixed[500] == []
    assert spans[502] == [] and spans[503] == [] and spans[None] == [("email", 0, 5)]
    assert pd_.find_personal_data(df.limit(0), "doc_id", "text").count() == 0


def test_unseen_identifiers_do_not_count_against_their_context(spark):
    """Made-up phone numbers: most lack the plus sign of the fixed pattern; years stand elsewhere."""
    rows = [(i, f"phone +1 212 555 {1000 + i} rings") for i in range(20)]
    rows += [(100 + i, f"phone 1212556{1000 + i} rings") for i in range(80)]
    rows += [(200 + i, f"built in {1900 + i % 40} {'abcdefgh'[i // 40]}x there") for i in range(200)] + [(400, "phone 1907 rings")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in pd_.find_personal_data(df, "doc_id", "text").collect()}
    assert all(spans[100 + i] == [("phone", 6, 17)] for i in range(80))
    assert all(spans[i] == [] for i in range(200, 400))


def test_identifiers_of_any_form_are_found(spark):
    """Made-up addresses and numbers that no fixed pattern matches."""
    cards = [n for n in (str(4000000000000000 + i) for i in range(400)) if plain_luhn(n)][:20]
    rows = [(i, f"write to mail u{i}@example.org today") for i in range(20)]
    rows += [(100 + i, f"my phone +1 212 555 {1000 + i} rings") for i in range(20)]
    rows += [(200 + i, f"the card {n} expires") for i, n in enumerate(cards)]
    unseen = {
        300: ("mail", "jane@localhost", "email"),
        301: ("mail", "jane(at)example.org", "email"),
        302: ("phone", "212 555 0143", "phone"),
        303: ("card", "AB1234567", "card"),
        304: ("phone", "(212) 555-0144", "phone"),
    }
    rows += [(i, f"{word} {token}, thanks") for i, (word, token, _) in unseen.items()] + [(400, "mail the phone card now")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in pd_.find_personal_data(df, "doc_id", "text").collect()}
    for i, (word, token, kind) in unseen.items():
        start = len(word) + 1
        assert found[i] == [(kind, start, len(word) + 1 + len(token))], token
    assert found[400] == []


def test_very_long_tokens_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "1 " * 100_000, "a:" * 100_000, "(a" * 100_000, "1:" * 100_000, "(at)" * 50_000):
        list(pd_.free_tokens(text, []))
