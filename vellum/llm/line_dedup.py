"""Removal of lines that many documents repeat.

A first pass fills two Bloom filters, one with the lines seen once and one with those seen
twice or more.  A second pass sends on only the lines that the second filter suspects, and
an exact count of their documents decides.  A filter can suspect a line wrongly but never
miss one, so its size changes how much is shuffled and not the result.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.session import broadcast_if_small, checkpoint

WHITE = b" \t\n\v\f\r"
#: Bits set for a line in each filter, and filter bits for each line of the corpus.
HASHES, BITS_PER_LINE = 4, 16
#: A filter takes at most 2**30 bits (128 MB); beyond 67 million lines it suspects more lines.
LEAST_BITS, MOST_BITS = 1 << 16, 1 << 30
SLICE_BYTES = 1 << 18
#: Repeated lines go to all tasks up to this many (about 30 MB), and are joined by a shuffle beyond.
BROADCAST_LINES = 500_000
#: Filters of this many tasks are merged at a time.
FAN_IN = 64


def line_digests(text: str, min_chars: int) -> list[bytes]:
    """For each line a 128-bit digest of its key, empty for keys under ``min_chars`` characters.

    The key is the line without ASCII white space at its ends, with A-Z as a-z.
    """
    keys = [line.strip(WHITE).lower() for line in text.encode().split(b"\n")]
    return [xxhash.xxh3_128_digest(k) if len(k.decode()) >= min_chars else b"" for k in keys]


def bit_positions(digests: list[bytes], bits: int) -> np.ndarray:
    """A row of filter positions for each digest."""
    halves = np.frombuffer(b"".join(digests), dtype="<u8").reshape(-1, 2)
    steps = np.arange(HASHES, dtype=np.uint64)
    return (halves[:, :1] + steps * (halves[:, 1:] | np.uint64(1))) & np.uint64(bits - 1)


def are_set(bitmap: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return (bitmap[positions >> np.uint64(3)] >> (positions & np.uint64(7)).astype(np.uint8)) & 1 == 1


def set_bits(bitmap: np.ndarray, positions: np.ndarray) -> None:
    """Set the bits at sorted positions."""
    if len(positions):
        at = positions >> np.uint64(3)
        starts = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        bitmap[at[starts]] |= np.bitwise_or.reduceat(np.uint8(1) << (positions & np.uint64(7)).astype(np.uint8), starts)


def _filters(texts: DataFrame, bits: int, min_chars: int) -> np.ndarray:
    """The filter of lines seen twice or more in different documents."""

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            lines = [x for text in batch["text"] if text for x in {*line_digests(text, min_chars)} if x]
            positions, times = np.unique(bit_positions(lines, bits), return_counts=True)
            set_bits(twice, positions[(times > 1) | are_set(once, positions)])
            set_bits(once, positions)
        for i in range(0, len(once), SLICE_BYTES):
            if once[i : i + SLICE_BYTES].any():
                parts = [zlib.compress(x[i : i + SLICE_BYTES].tobytes(), 1) for x in (once, twice)]
                yield pd.DataFrame({"at": [i], "task": [TaskContext.get().partitionId()], "once": parts[:1], "twice": parts[1:]})

    def merge(key, group: pd.DataFrame) -> pd.DataFrame:
        once, twice = np.uint8(0), np.uint8(0)
        for a, b in zip(group["once"], group["twice"]):
            more = np.frombuffer(zlib.decompress(a), np.uint8)
            twice = twice | np.frombuffer(zlib.decompress(b), np.uint8) | (once & more)
            once = once | more
        parts = [zlib.compress(x.tobytes(), 1) for x in (once, twice)]
        return pd.DataFrame({"at": [key[0]], "task": [key[1]], "once": parts[:1], "twice": parts[1:]})

    schema = "at long, task long, once binary, twice binary"
    tasks, filters = texts.rdd.getNumPartitions(), texts.mapInPandas(fill, schema)
    while tasks > 1:
        filters = filters.groupBy("at", F.floor(F.col("task") / FAN_IN).alias("task")).applyInPandas(merge, schema)
        tasks = math.ceil(tasks / FAN_IN)
    bitmap = np.zeros(bits // 8, np.uint8)
    for row in filters.select("at", "twice").toLocalIterator():
        part = np.frombuffer(zlib.decompress(row["twice"]), np.uint8)
        bitmap[row["at"] : row["at"] + len(part)] = part
    return bitmap


def drop_repeated_lines(
    df: DataFrame, id_column: str, text_column: str, min_documents: int = 10, min_chars: int = 1, keep_first: bool = False
) -> DataFrame:
    """Drop the lines whose key occurs in at least ``min_documents`` rows.

    Lines end at a line feed.  With ``keep_first`` the first such line stays in the row of
    smallest id (in each of them, if rows share that id).  Returns the columns of ``df``
    with the remaining text, joined by line feeds, and with ``n_lines`` (before dropping)
    and ``n_dropped``; these two replace columns of the same name.  Null text is empty text,
    which is one empty line.
    """
    spark, text = df.sparkSession, F.coalesce(F.col(text_column), F.lit(""))
    rows = df.select(F.struct("*").alias("row"), F.xxhash64(id_column, text_column).alias("key"), text.alias("text"), F.col(id_column).alias("id"))
    lines = rows.agg(F.sum(F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1)).first()[0] or 0
    bits = min(MOST_BITS, max(LEAST_BITS, 1 << math.ceil(math.log2(BITS_PER_LINE * lines + 1))))
    twice = spark.sparkContext.broadcast(_filters(rows.select("text"), bits, min_chars))

    @F.pandas_udf("array<binary>")
    def suspects(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = []
            for t in texts:
                digests = [x for x in {*line_digests(t, min_chars)} if x]
                known = are_set(twice.value, bit_positions(digests, bits)).all(axis=1)
                found.append([x for x, seen in zip(digests, known) if seen])
            yield pd.Series(found, dtype=object)

    seen = checkpoint(rows.select("key", "id", F.explode(suspects("text")).alias("line")))
    repeated = seen.groupBy("line").agg(F.count("*").alias("n"), F.min("id").alias("first")).where(F.col("n") >= min_documents)
    repeated = broadcast_if_small(checkpoint(repeated), BROADCAST_LINES)
    stays = F.coalesce(F.col("id") == F.col("first"), F.lit(False)) & F.lit(keep_first)
    dropped = seen.join(repeated, "line").groupBy("key").agg(
        F.collect_set(F.when(~stays, F.col("line"))).alias("every"), F.collect_set(F.when(stays, F.col("line"))).alias("later")
    )
    kept = _without(F.col("text"), F.col("every"), F.col("later"), min_chars)
    out = rows.join(dropped, "key", "left").select("row", kept.alias("kept"))
    columns = {c: F.col(f"row.`{c}`") for c in df.columns}
    columns |= {text_column: F.col("kept.text"), "n_lines": F.col("kept.n_lines"), "n_dropped": F.col("kept.n_dropped")}
    return out.select(*(column.alias(name) for name, column in columns.items()))


def _without(text: Column, every: Column, later: Column, min_chars: int) -> Column:
    """The text without all lines of ``every`` and without all but the first of each of ``later``."""

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def cut(texts: pd.Series, every: pd.Series, later: pd.Series) -> pd.DataFrame:
        out = []
        for t, drop, repeat in zip(texts, every, later):
            lines = t.split("\n")
            if drop is None:
                out.append((t, len(lines), 0))
                continue
            gone, once, kept = {*map(bytes, drop)}, {*map(bytes, repeat)}, []
            for line, digest in zip(lines, line_digests(t, min_chars)):
                if digest not in gone:
                    kept.append(line)
                if digest in once:
                    gone.add(digest)
            out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    return cut(text, every, later)
