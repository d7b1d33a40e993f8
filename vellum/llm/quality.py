"""Quality rules for texts, kept as a ledger of failure bits.

Every text is measured and every rule judged once.  The ledger keeps the measurements and a
bit for each failed rule, so policies (versioned sets of rules) and ablations are bit
operations on the ledger and never read a text again.  All steps are built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\v\f\r"

#: Rules in the order of their bits: conditions on the measurements, true where a text fails.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "4 * n_symbols > n_words",
    "duplicate_lines": "2 * n_dup_lines > n_lines",
    "capitals": "2 * n_capitals > word_chars",
}
#: Rules that each version of the policy applies; versions stay as they are once used.
POLICIES = {
    "base": ["few_words", "repeated_words"],
    "v1": ["few_words", "repeated_words", "many_symbols", "duplicate_lines", "capitals"],
}
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals"]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _covered(starts: Column) -> Column:
    """Words in three-word windows that begin at the given sorted positions."""
    steps = F.zip_with(starts, F.slice(starts, 2, F.greatest(F.size(starts), F.lit(1))), lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3)))
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def _repeated_words(words: Column) -> Column:
    """Words in three-word windows that occur twice or more, told apart by 64-bit hashes."""
    window = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))

    def repeats(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            same = lambda x, j: F.coalesce(x["h"] == F.get(s, j)["h"], F.lit(False))
            return F.sort_array(F.transform(F.filter(s, lambda x, j: same(x, j - 1) | same(x, j + 1)), lambda x: x["i"]))

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_let(_let(placed, starts), _covered))

    return F.when(F.size(words) < 4, 0).otherwise(_let(F.transform(F.sequence(F.lit(0), F.size(words) - 3), window), repeats))


def measures(text: Column) -> Column:
    """Struct of the measurements of a text; null is a text without words.

    Words are separated by ASCII white space.  ``n_dup_lines`` counts the lines with a word
    that equal an earlier line.
    """
    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, F.lit(WHITE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    of_words = _let(words, lambda w: F.struct(F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"), _repeated_words(w).alias("again")))
    of_lines = _let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("again")))
    symbols, capitals = (F.regexp_count(text, F.lit(pattern)) for pattern in ("[#*$%&|<>]", "\\p{Lu}"))

    def named(w: Column, x: Column) -> Column:
        counts = [w["n"], w["chars"], symbols, x["n"], x["again"], w["again"], capitals]
        return F.struct(*(count.cast("long").alias(name) for name, count in zip(MEASURES, counts)))

    return _let(of_words, lambda w: _let(of_lines, lambda x: named(w, x)))


def ledger(df: DataFrame, text_column: str) -> DataFrame:
    """``df`` with the measurements and ``failures``, a long with a bit for each failed rule.

    Columns of these names are replaced.
    """
    # The one-element generator keeps the struct from being computed once for each field.
    measured = df.select(F.struct("*").alias("row"), F.explode(F.array(measures(F.col(text_column)))).alias("measured"))
    kept = [F.col(f"row.`{c}`") for c in df.columns if c not in {*MEASURES, "failures"}]
    bits = [F.when(F.expr(fails), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, fails in enumerate(RULES.values())]
    rows = measured.select("row", "measured.*").withColumn("failures", sum(bits[1:], bits[0]))
    return rows.select(*kept, *MEASURES, "failures")


def mask(policy: str) -> int:
    """The failure bits that a policy heeds."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a row of the ledger meets a policy."""
    return F.col("failures").bitwiseAND(mask(policy)) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: the texts that fail it, and those that fail nothing else.

    Returns ``rule, n_failed, n_only``; dropping a rule from the policy keeps ``n_only``
    more texts.  Only one row for each combination of bits is compared with the rules.
    """
    bits = F.explode(F.map_from_arrays(F.array(*map(F.lit, POLICIES[policy])), F.array(*(F.lit(1 << list(RULES).index(r)).cast("long") for r in POLICIES[policy]))))
    combined = rows.groupBy(F.col("failures").bitwiseAND(mask(policy)).alias("failed")).agg(F.count("*").alias("n"))
    each = combined.select("failed", "n", bits.alias("rule", "bit"))
    failed, only = F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("failed") == F.col("bit")
    return each.groupBy("rule").agg(F.sum(F.when(failed, F.col("n")).otherwise(0)).alias("n_failed"), F.sum(F.when(only, F.col("n")).otherwise(0)).alias("n_only"))
