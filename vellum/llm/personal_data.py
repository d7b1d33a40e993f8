"""Personal data in texts: fixed patterns, and identifiers learned from their surroundings.

Addresses, cards and phone numbers that match a fixed pattern are seeds.  The words beside
them become contexts, and contexts and identifiers score each other in turn.  What a context
surrounds speaks for it when it is known, and against it when it is known to be something
else: another kind, or a token that mostly stands in contexts without seeds.  Unknown tokens
do neither, so a context may reveal any number of them.  An identifier is as good as its
contexts, and those that good contexts surround join the known ones, wherever they occur.
Any token with a digit or an at sign can be an identifier; plain words only show how often a
context stands beside none.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.session import checkpoint

KINDS = ["email", "ip", "card", "phone"]

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Tokens that may be identifiers: digit groups with single spaces between them, groups with
#: colons, and anything else with a digit, an at sign or an "at" in brackets.
GROUPS = r"(?<![^\s,;:=\"'<>|/`])[(+]?[0-9][0-9().-]*+(?:\x20[(]?[0-9][0-9().-]*+)++(?![^\s,;:=\"'<>|/`!?])"
COLONS = r"(?<![\w:])[0-9A-Fa-f]*+(?::{1,2}[0-9A-Fa-f]++){2,}+(?![\w:])"
PLAIN = r"[^\s,;:=\"'<>|/`0-9@(\[{]*+"
OTHERS = rf"(?<![^\s,;:=\"'<>|/`]){PLAIN}(?:[(\[{{](?!at[)\]}}]){PLAIN})*+[0-9@(\[{{][^\s,;:=\"'<>|/`]*+"
IDENTIFIER = re.compile(f"{GROUPS}|{COLONS}|{OTHERS}", re.IGNORECASE)
#: Digits of the longest card number, and characters of the longest e-mail address.
MOST_DIGITS, MOST_CHARACTERS = 19, 254

#: A context counts from this many different known identifiers on.
LEAST_SEEDS = 5
#: Known identifiers for each plain word that a context must stand beside at least.
LEAST_SHARE = 0.01
#: Least score at which an unseen identifier joins the known ones, and rounds of scoring.
LEAST_SCORE, ROUNDS = 0.9, 3


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of e-mail addresses, found from their at signs in time linear in the text."""
    start = 0
    while (at := text.find("@", start)) >= 0:
        local = text[start:at]
        name = len(local) - len(local.rstrip(LOCAL))
        match = DOMAIN.match(text, at) if name else None
        if match:
            yield at - name, match.end()
        start = match.end() if match else at + 1


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def fixed_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of what the fixed patterns find, by kind and then start."""
    spans = [("email", *span) for span in emails(text)] if "@" in text else []
    for m in IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (x.lstrip("0") for x in m[0].split("."))):
            spans.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append(("phone", *m.span()))
    return spans


def free_tokens(text: str, spans: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    """Spans of tokens outside the given spans that may be identifiers."""
    taken = {i for _, start, end in spans for i in range(start, end)}
    for m in IDENTIFIER.finditer(text):
        parts = [m.span()]
        if " " in m[0] and (sum(c.isdigit() for c in m[0]) > MOST_DIGITS or not taken.isdisjoint(range(*m.span()))):
            parts = [(m.start() + x.start(), m.start() + x.end()) for x in re.finditer("[^ ]+", m[0])]
        for start, end in parts:
            token = text[start:end]
            start, end = start + len(token) - len(token.lstrip(".!?()[]{}*#$&-")), end - len(token) + len(token.rstrip(".!?()[]{}*#$&%-"))
            # An area code keeps both its brackets.
            start -= start > 0 and text[start - 1] == "(" and text.find(")", start, end) >= 0 and text.find("(", start, end) < 0
            if 0 < end - start <= MOST_CHARACTERS and taken.isdisjoint(range(start, end)):
                yield start, end


def contexts(text: str, start: int, end: int) -> list[str]:
    """The words before and after a span, in lower case and without punctuation."""
    before = text[max(0, start - 40) : start].rstrip("([{\"' ").split()
    after = text[end : end + 40].lstrip(")]}\"',.;:!? ").split()
    words = ("<" + before[-1] if before else "", ">" + after[0] if after else "")
    return [w for w in (re.sub(r"[^\w<>]|\d", "", x).lower() for x in words) if len(w) > 1]


def _scan(text: Column) -> Column:
    """Fixed spans, and every identifier with its contexts; kind is null where none is known."""
    span = "kind: string, start: int, end: int"
    schema = f"fixed array<struct<{span}>>, tokens array<struct<{span}, token: string, contexts: array<string>>>"

    @F.pandas_udf(schema)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            fixed, tokens = [], []
            for t in texts:
                spans = fixed_spans(t) if t else []
                free = [(None, *span) for span in free_tokens(t or "", spans)]
                name = ("kind", "start", "end")
                fixed.append([dict(zip(name, s)) for s in spans])
                tokens.append([dict(zip(name, s)) | {"token": t[s[1] : s[2]], "contexts": contexts(t, *s[1:])} for s in spans + free])
            yield pd.DataFrame({"fixed": fixed, "tokens": tokens})

    return scan(text)


def _word_counts(text: Column, df: DataFrame) -> DataFrame:
    """How often each word occurs, written as in contexts: ``word, n``."""
    words = df.select(F.explode(F.split(text, r"(?U)\s+")).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    plain = F.lower(F.regexp_replace("word", r"(?U)[^\w]|\d", ""))
    return words.groupBy(plain.alias("word")).agg(F.sum("n").alias("n")).where("word != ''")


def learned_identifiers(tokens: DataFrame, words: DataFrame, least_seeds: int = LEAST_SEEDS) -> DataFrame:
    """Identifiers beyond the seeds that contexts give away, as ``token, kind``.

    ``tokens`` has a row per occurrence: ``token``, ``kind`` (null where unknown) and its
    ``contexts``; ``words`` has the number ``n`` of occurrences of every ``word``.  A token
    that seeds show under several kinds counts for each.
    """
    places = tokens.groupBy("token", "contexts").agg(F.count("*").alias("m"))
    links = checkpoint(places.select("token", F.xxhash64("contexts").alias("place"), "m", F.explode("contexts").alias("context")))
    seeds = checkpoint(tokens.where("kind IS NOT NULL").select("token", "kind").distinct())
    seen = seeds.select("token").distinct()
    # Only contexts beside enough different tokens can tell anything.
    sizes = links.groupBy("context").agg(F.countDistinct("token").alias("tokens"), F.sum("m").alias("beside")).where(F.col("tokens") >= least_seeds)
    sizes = sizes.withColumn("word", F.expr("substring(context, 2)")).join(words, "word", "left")
    sizes = checkpoint(sizes.select("context", F.greatest(F.coalesce("n", F.lit(0)) - F.col("beside"), F.lit(0)).alias("plain")))
    links = checkpoint(links.join(sizes, "context"))
    known = seeds
    for _ in range(ROUNDS):
        beside = links.join(known, "token").groupBy("context", "kind").agg(F.countDistinct("token").alias("known"), F.sum("m").alias("m"), F.first("plain").alias("plain"))
        beside = checkpoint(beside)
        telling = beside.where((F.col("known") >= least_seeds) & (F.col("m") >= LEAST_SHARE * F.col("plain")))
        marked = links.join(telling.select("context", F.lit(1).alias("telling")).distinct(), "context", "left")
        stands = marked.groupBy("token", "place").agg(F.coalesce(F.max("telling"), F.lit(0)).alias("telling"))
        others = stands.groupBy("token").agg(F.avg("telling").alias("share")).where("share < 0.5").join(seen, "token", "left_anti").select("token")
        others = checkpoint(others)
        against = links.join(others, "token").groupBy("context").agg(F.countDistinct("token").alias("others"))
        all_known = beside.groupBy("context").agg(F.sum("known").alias("all_known"))
        good = telling.join(all_known, "context").join(against, "context", "left")
        good = good.select("context", "kind", (F.col("known") / (F.col("all_known") + F.coalesce("others", F.lit(0)))).alias("score"))
        scores = links.select("token", "context").distinct().join(good, "context").groupBy("token", "kind").agg(F.avg("score").alias("score"))
        # An address has letters, every other kind has digits.
        fits = F.when(F.col("kind") == "email", F.col("token").rlike(r"\p{L}")).otherwise(F.col("token").rlike("[0-9]"))
        fresh = scores.where((F.col("score") >= LEAST_SCORE) & fits).select("token", "kind")
        known = checkpoint(seeds.union(fresh.join(seen, "token", "left_anti").join(others, "token", "left_anti")))
    return known.join(seen, "token", "left_anti")


def find_personal_data(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Spans of personal data in every row's text.

    Returns the id, ``fixed`` (spans of the fixed patterns) and ``spans`` (those and the
    learned ones): arrays of ``kind, start, end`` in code points, end exclusive, ordered by
    kind (e-mail, IP address, card, phone) and start.  Null text has no spans.
    """
    # Equal rows have equal spans, so an id with its text is key enough, repeated or null.
    key = F.xxhash64(id_column, text_column)
    scanned = df.select(F.col(id_column).alias("id"), key.alias("key"), _scan(F.col(text_column)).alias("s"))
    scanned = checkpoint(scanned.select("id", "key", "s.fixed", "s.tokens"))
    tokens = scanned.select("key", F.explode("tokens").alias("t")).select("key", "t.*")
    learned = learned_identifiers(tokens, _word_counts(F.col(text_column), df))
    more = tokens.where("kind IS NULL").drop("kind").join(learned, "token")
    more = more.groupBy("key").agg(F.collect_set(F.struct("kind", "start", "end")).alias("more"))
    both = F.concat("fixed", F.coalesce("more", F.array().cast("array<struct<kind:string,start:int,end:int>>")))
    place = lambda x: F.array_position(F.array(*map(F.lit, KINDS)), x["kind"])
    ordered = F.transform(F.sort_array(F.transform(both, lambda x: F.struct(place(x).alias("at"), x["start"], x["end"], x["kind"].alias("kind")))), lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    return scanned.join(more, "key", "left").select(F.col("id").alias(id_column), "fixed", ordered.alias("spans"))
