"""Stupid-backoff language-model scores of documents, computed as joins of count tables.

N-grams of words, up to an order of choice, are known by 64-bit hashes.  Documents are gathered into blocks of
bounded size, and a block counts each of its n-grams once, however many of its documents
share it.  These counts are dealt out by hash range; every range adds up its n-grams over all
blocks and hands the totals back to the blocks, which sum the log scores of their documents.
So an n-gram crosses the network once for each block and not once for each occurrence.  The
ranges take turns in a few slices, so that disks hold the counts of one slice at a time.

A document does not vouch for itself: its own occurrences are taken off the counts, so n-grams
that no other document has fall back to shorter ones.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.session import shared_dir, write_table

#: Factor of the score for each step down to an n-gram of one word less.
BACKOFF = 0.4
#: Words after which a block is full, and words of the corpus for each hash range.
BLOCK_WORDS, RANGE_WORDS = 500_000, 500_000
#: Parts of the hash ranges that are counted one after the other.
SLICES = 4

BLOCK = "block string, n_words long, ids array<string>, sizes array<int>, vocabulary binary, codes binary"


def _words(text: Column) -> Column:
    """Hashes of the lower-case words, separated by white space."""
    plain = F.btrim(F.lower(text), F.lit(" \t\n\v\f\r"))
    return F.when(F.coalesce(plain, F.lit("")) == "", F.array().cast("array<bigint>")).otherwise(F.transform(F.split(plain, r"[ \t-\r]+"), lambda w: F.xxhash64(w)))


def _pack(numbers: np.ndarray) -> bytes:
    """Compressed: all first bytes, then all second bytes and so on, as high bytes are alike."""
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), 1)


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), dtype=np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _gather(batches: Iterator[pd.DataFrame], block_words: int) -> Iterator[pd.DataFrame]:
    """Blocks of documents; their words are positions in the block's vocabulary, frequent words first."""
    ids, words, held, n = [], [], 0, 0

    def block() -> pd.DataFrame:
        vocabulary, codes, counts = np.unique(np.concatenate(words).astype(np.int64).view(np.uint64), return_inverse=True, return_counts=True)
        order = np.argsort(-counts, kind="stable")
        vocabulary, codes = vocabulary[order], np.argsort(order)[codes]
        name = f"{TaskContext.get().partitionId()}-{n}"
        row = (name, held, ids, [len(w) for w in words], _pack(vocabulary), _pack(codes.astype(np.int32)))
        return pd.DataFrame([row], columns=["block", "n_words", "ids", "sizes", "vocabulary", "codes"])

    for batch in batches:
        for key, hashes in zip(batch["id"], batch["words"]):
            ids.append(key)
            words.append(hashes)
            held += len(hashes)
            if held >= block_words:
                yield block()
                ids, words, held, n = [], [], 0, n + 1
    if ids:
        yield block()


class Block:
    """The n-grams of a stored block: ``grams`` are the hashes of those of one word, two words and so on up to ``order``."""

    def __init__(self, row, order: int):
        sizes = np.array(row.sizes, dtype=np.int64)
        vocabulary = _unpack(row.vocabulary, np.uint64)
        codes = _unpack(row.codes, np.int32)
        self.ids, self.sizes = row.ids, sizes
        self.document = np.repeat(np.arange(len(sizes)), sizes)
        before = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        #: For each length from one word on, the positions at which such an n-gram of one document ends.
        self.ends = [np.flatnonzero(before >= n) for n in range(order)]
        words = vocabulary[codes]
        hashes, self.grams = words, [words]
        for ends in self.ends[1:]:
            longer = np.zeros_like(words)
            mixed = hashes[ends - 1] * np.uint64(0x9E3779B97F4A7C15) + words[ends]
            longer[ends] = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            hashes = longer
            self.grams.append(longer[ends])

    def counts(self, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
        """The distinct hashes from ``first`` to ``last``, sorted, and how often the block has each."""
        within = [g[(g >= np.uint64(first)) & (g <= np.uint64(last))] for g in self.grams]
        return np.unique(np.concatenate(within), return_counts=True)

    def elsewhere(self, totals: np.ndarray, places: np.ndarray, documents: np.ndarray) -> np.ndarray:
        """For each n-gram of a document, how often all other documents have it."""
        _, which, own = np.unique(documents * len(totals) + places, return_inverse=True, return_counts=True)
        return totals[places] - own[which]

    def scores(self, totals: np.ndarray, corpus_words: int) -> pd.DataFrame:
        """Words, backed-off words and summed log scores of every document; ``totals`` in order of the distinct hashes."""
        _, places = np.unique(np.concatenate(self.grams), return_inverse=True)
        shorter, share, backed = None, None, None
        for ends, places in zip(self.ends, np.split(places, np.cumsum([len(g) for g in self.grams])[:-1])):
            found = np.zeros(len(self.document), dtype=np.int64)
            found[ends] = self.elsewhere(totals, places, self.document[ends])
            if shorter is None:
                share = np.maximum(found, 1) / np.maximum(corpus_words - self.sizes, 1)[self.document]
            else:
                known = np.flatnonzero(found)
                share *= BACKOFF
                share[known] = found[known] / shorter[known - 1]
            shorter, backed = found, found == 0
        total = lambda weights: np.bincount(self.document, weights, minlength=len(self.sizes))
        return pd.DataFrame({"id": self.ids, "n_words": self.sizes, "n_backoff": total(backed).astype(np.int64), "score": total(np.log(share))})


def _deal(ranges: int, first: int, end: int, order: int):
    """Counts of each block's n-grams, one row for each hash range from ``first`` to before ``end`` that it touches."""

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        width = -(-(2**64) // ranges)
        edges = np.array([i * width for i in range(first + 1, end)], dtype=np.uint64)
        for batch in batches:
            for row in batch.itertuples():
                keys, counts = Block(row, order).counts(first * width, min(end * width, 2**64) - 1)
                cuts = [0, *np.searchsorted(keys, edges), len(keys)]
                rows = [(i, row.block, _pack(keys[a:b]), _pack(counts[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]), first) if a < b]
                yield pd.DataFrame(rows, columns=["range", "block", "keys", "counts"])

    return deal


def _add_up(rows: pd.DataFrame) -> pd.DataFrame:
    """Totals over all blocks of a range's n-grams, in the order in which each block sent them."""
    keys = [_unpack(x, np.uint64) for x in rows["keys"]]
    counts = np.concatenate([_unpack(x, np.int64) for x in rows["counts"]])
    _, places = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(places, counts).astype(np.int64)[places]
    ends = np.cumsum([len(x) for x in keys])
    parts = [_pack(part) for part in np.split(totals, ends[:-1])]
    return pd.DataFrame({"range": rows["range"], "block": rows["block"], "totals": parts})


def _score(corpus_words: int, order: int):
    def score(blocks: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        parts = [_unpack(x, np.int64) for x in totals.sort_values("range")["totals"]]
        found = np.concatenate([np.zeros(0, dtype=np.int64), *parts])
        return pd.concat([Block(row, order).scores(found, corpus_words) for row in blocks.itertuples()])

    return score


def score_documents(
    df: DataFrame, id_column: str, text_column: str, order: int = 3, block_words: int = BLOCK_WORDS, range_words: int = RANGE_WORDS
) -> DataFrame:
    """Mean log score of each row's words under an n-gram model of all other rows.

    A word scores its share among the words that follow the ``order - 1`` words before it
    elsewhere.  If the n-gram occurs nowhere else, the word scores ``BACKOFF`` times what it
    does after one word less, down to its share of all words elsewhere; so do words with too
    few words before them.  A word found nowhere else counts as found once.
    Returns the id, ``n_words``, ``n_backoff`` (words whose n-gram of ``order`` words is not
    found elsewhere) and ``mean_log_score``, null for a row without words, such as one of
    null or empty text.
    Repeated rows, and rows whose id is null, are each a document of their own.
    ``block_words`` and ``range_words`` bound what a task holds; they do not change scores.
    """
    if order < 1:
        raise ValueError("order must be 1 or more")
    spark = df.sparkSession
    documents = df.select(F.col(id_column).cast("string").alias("id"), _words(F.col(text_column)).alias("words"))
    folder = f"{shared_dir(spark)}/vellum/language_model/{uuid.uuid4().hex}"
    blocks = write_table(documents.mapInPandas(lambda rows: _gather(rows, block_words), BLOCK), f"{folder}/blocks")
    corpus_words = blocks.agg(F.sum("n_words")).first()[0] or 0
    ranges = 1 + corpus_words // range_words

    slices = min(SLICES, ranges)
    for i in range(slices):
        deal = _deal(ranges, ranges * i // slices, ranges * (i + 1) // slices, order)
        counts = blocks.mapInPandas(deal, "range long, block string, keys binary, counts binary")
        write_table(counts.groupBy("range").applyInPandas(_add_up, "range long, block string, totals binary"), f"{folder}/totals/slice={i}")
    totals = spark.read.parquet(f"{folder}/totals").drop("slice")
    scores = blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInPandas(_score(corpus_words, order), "id string, n_words long, n_backoff long, score double")
    return scores.select(F.col("id").cast(df.schema[id_column].dataType).alias(id_column), "n_words", "n_backoff", F.try_divide("score", "n_words").alias("mean_log_score"))
