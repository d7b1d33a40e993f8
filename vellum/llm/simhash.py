"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Two fingerprints within two bits agree in at least two of their four quarters.  The index
therefore holds each of the six pairs of quarters; an equality join on these finds all
candidates, and the bit distance confirms them.
Only distinct fingerprints enter the index, so exact copies cost one entry together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.llm.components import connected_components
from vellum.session import checkpoint

SEED = 42
#: Fingerprints that share an index entry are compared in pairs up to this many; larger
#: entries are linked through common neighbours instead, at a cost linear in their size.
PAIRED_ENTRIES = 32
#: Documents for each task that writes index entries, of which a fingerprint has six.
TASK_FINGERPRINTS = 200_000


def fingerprint(text: Column, shingle_words: int) -> Column:
    """64-bit SimHash of a text's word shingles, as a signed long.

    Words are separated by ASCII white space, A-Z count as a-z, and repeated shingles count
    each time.  A text with fewer words than a shingle is one shingle; null and texts
    without words have fingerprint 0.
    """

    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle_words) if t else 0 for t in texts], dtype="int64")

    return hashed(text)


def simhash(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(size))))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=SEED), shingles), dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def near_duplicates(df: DataFrame, id_column: str, text_column: str, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Groups of documents linked by fingerprints that differ in at most ``max_bits`` (0 to 2) bits.

    Returns a row per input row: the id, ``fingerprint`` (long) and ``component_id``, the
    smallest id that a chain of links reaches.  Null ids stay, but never name a group that
    has another id.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    documents = checkpoint(df.select(F.col(id_column).alias("id"), fingerprint(F.col(text_column), shingle_words).alias("f")))
    prints = documents.groupBy("f").agg(F.min("id").alias("smallest"))
    if max_bits:
        tasks = max(df.sparkSession.sparkContext.defaultParallelism, documents.count() // TASK_FINGERPRINTS)
        roots = connected_components(_links(prints.select("f").repartition(tasks, "f"), max_bits)).withColumnRenamed("node", "f")
        prints = prints.join(roots, "f", "left").withColumn("root", F.coalesce("root", "f"))
        groups = prints.groupBy("root").agg(F.min("smallest").alias("component_id"))
        prints = prints.join(groups, "root")
    else:
        prints = prints.withColumnRenamed("smallest", "component_id")
    return documents.join(prints, "f").select(F.col("id").alias(id_column), F.col("f").alias("fingerprint"), "component_id")


def index_entries(prints: DataFrame) -> DataFrame:
    """``f, variant, part``: the entries of every fingerprint ``f``, one for each pair of quarters."""
    quarters = [0xFFFF << shift for shift in (0, 16, 32)] + [-(1 << 48)]
    variants = [
        F.struct(F.lit(i).alias("variant"), F.col("f").bitwiseAND(F.lit(x | y).cast("long")).alias("part"))
        for i, (x, y) in enumerate(combinations(quarters, 2))
    ]
    return prints.select("f", F.explode(F.array(*variants)).alias("x")).select("f", "x.*")


def _links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect all distinct fingerprints within ``max_bits`` of each other."""
    index = index_entries(prints)
    entry = ["variant", "part"]
    shared = index.groupBy(*entry).agg(F.count("*").alias("n")).where("n > 1")
    members = checkpoint(index.join(shared, entry))

    few = members.where(F.col("n") <= PAIRED_ENTRIES)
    left, right = few.select(*entry, F.col("f").alias("a")), few.select(*entry, F.col("f").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    pairs = left.join(right, entry).where((F.col("a") < F.col("b")) & near).select("a", "b")

    # Fingerprints within two bits share a neighbour at one bit or less; the same holds for
    # one bit with the fingerprints themselves in place of neighbours beyond them.
    many = members.where(F.col("n") > PAIRED_ENTRIES).select("f").distinct()
    flips = [F.lit(0).cast("long"), *(F.lit(1 << i if i < 63 else -(1 << 63)).cast("long") for i in range(64))]
    around = many.select("f", F.explode(F.array(*flips)).alias("flip")).select("f", F.col("f").bitwiseXOR(F.col("flip")).alias("at"), (F.col("flip") == 0).alias("own"))
    if max_bits == 1:
        hubs = around.where("own").select("at", F.col("f").alias("hub"))
    else:
        hubs = around.groupBy("at").agg(F.min("f").alias("hub"))
    return pairs.union(around.join(hubs, "at").where("f != hub").select("f", "hub"))
