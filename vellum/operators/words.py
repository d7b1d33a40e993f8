"""Text classification by word counts: multinomial naive Bayes as joins and sums.

The vocabulary is a table and may have any size; no text becomes a vector.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.session import broadcast_if_small

# Word tables up to this many rows are sent to all tasks (some 50 bytes each).
BROADCAST_WORDS = 500_000


def words_of(text: Column) -> Column:
    """Longest runs of ASCII letters, digits and other characters beyond ASCII, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[^\x00-/:-@\[-`{-\x7F]+"), F.lit(0)), F.lower)


@dataclass(frozen=True)
class WordModel:
    """``words``: ``word, theta_0, theta_1``, the share of each word in the texts of both labels."""

    words: DataFrame
    log_prior_ratio: float

    def score(self, texts: DataFrame, key: list[str]) -> DataFrame:
        """``texts`` plus ``score``, the log odds of label 1; ``key`` names the columns that tell texts apart.

        Words that training never saw count for nothing.
        """
        counts = texts.select(*key, F.explode(words_of(F.col("text"))).alias("word")).groupBy(*key, "word").agg(F.count("*").alias("n"))
        weights = broadcast_if_small(self.words.select("word", F.log(F.col("theta_1") / F.col("theta_0")).alias("weight")), BROADCAST_WORDS)
        sums = counts.join(weights, "word").groupBy(*key).agg(F.sum(F.col("n") * F.col("weight")).alias("_sum"))
        return texts.join(sums, key, "left").withColumn("score", self.log_prior_ratio + F.coalesce("_sum", F.lit(0.0))).drop("_sum")


def train_words(texts: DataFrame, store) -> WordModel:
    """Fit on ``text, label`` rows with labels 0 and 1, adding one to every count.

    ``store`` writes the word table and returns it, so that later passes need not count again.
    """
    words = texts.select("label", F.explode(words_of(F.col("text"))).alias("word"))
    counts = words.groupBy("word").agg(*(F.count(F.when(F.col("label") == c, 1)).alias(f"n_{c}") for c in (0, 1)))
    totals = counts.agg(F.count("*"), F.sum("n_0"), F.sum("n_1")).first()
    distinct, *sums = (x or 0 for x in totals)
    thetas = [((F.col(f"n_{c}") + 1) / F.lit(float(max(sums[c] + distinct, 1)))).alias(f"theta_{c}") for c in (0, 1)]
    ones, n = texts.agg(F.count(F.when(F.col("label") == 1, 1)), F.count("*")).first()
    return WordModel(store(counts.select("word", *thetas)), math.log((ones + 1) / (n - ones + 1)))
