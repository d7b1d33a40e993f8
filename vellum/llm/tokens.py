"""Token counts, encoding and decoding of text columns.

The model file is read by every Python worker, so its path must exist on all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from vellum.llm.prefix_bpe import piece_counter, word_encoder


def token_counts(text: Column, model_file: str, budget: int) -> Column:
    """Exact token counts of whole texts, and where each text must be cut to meet a budget.

    Returns a struct: ``n_tokens`` (without begin and end tokens) and ``fitting_chars``, the
    characters of the longest prefix with at most ``budget`` tokens (the whole text if it
    fits).  Null counts as empty: 0 and 0.
    """

    @F.pandas_udf("n_tokens long, fitting_chars long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = piece_counter(model_file)
        for texts in batches:
            n = [counter.count(t) if t else 0 for t in texts]
            fits = [
                0 if not t else len(t) if k <= budget else counter.longest_prefix(t, budget) for t, k in zip(texts, n)
            ]
            yield pd.DataFrame({"n_tokens": n, "fitting_chars": fits}, dtype="int64")

    return count(text)


def encode(text: Column, model_file: str) -> Column:
    """Token ids of whole texts as little-endian unsigned 32-bit integers; null gives no ids."""

    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = word_encoder(model_file)
        for texts in batches:
            yield pd.Series([encoder.encode(t) if t else b"" for t in texts], dtype=object)

    return ids(text)


def decode(ids: Column, model_file: str) -> Column:
    """The text that :func:`encode`'s ids stand for: token strings joined by spaces; null gives an empty text."""

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = word_encoder(model_file)
        for batch in batches:
            yield pd.Series([encoder.decode(x) if x else "" for x in batch], dtype=object)

    return text(ids)


def round_trip(text: Column, model_file: str) -> Column:
    """:func:`encode` and :func:`decode` in one pass of one worker: a struct of ``ids`` and ``decoded``."""

    @F.pandas_udf("ids binary, decoded string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(model_file)
        for texts in batches:
            ids = [encoder.encode(t) if t else b"" for t in texts]
            yield pd.DataFrame({"ids": ids, "decoded": [encoder.decode(x) for x in ids]}, dtype=object)

    return both(text)
