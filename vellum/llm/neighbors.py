"""Approximate nearest neighbours by cross-polytope hashing.

A table turns unit vectors by a pseudo-random rotation (sign flips and Hadamard transforms)
and files each under its nearest signed axis.  A query looks into the buckets of several
axes near it in every table; the vectors found there are compared exactly.

The queries are a stated set.  Blocks of them, with the buckets they look into, go to all
tasks, which hash and compare the vectors where they lie, so no vector and no candidate pair
is shuffled and a bucket of any size does no harm.  What a block finds is stored before the next
one is read, so a single block is held at a time.  Queries that find too few vectors in their
buckets are compared with all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vellum.session import checkpoint

#: Queries that tasks compare with all vectors at a time.
QUERY_BLOCK = 4096
#: Vectors that a task compares with a block at a time.
ROW_BLOCK = 1024


def hadamard(x: np.ndarray) -> np.ndarray:
    """Hadamard transform of each row; the width is a power of two."""
    width = x.shape[1]
    step = 1
    while step < width:
        pairs = x.reshape(len(x), -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), width)
        step *= 2
    return x


class CrossPolytopes:
    """Rotations of several hash tables for vectors of one width."""

    def __init__(self, width: int, tables: int, seed: int):
        self.width = 1 << max(0, width - 1).bit_length()
        self.signs = np.random.default_rng(seed).choice([-1.0, 1.0], size=(tables, 3, self.width))

    def rotated(self, vectors: np.ndarray, table: int) -> np.ndarray:
        units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        x = np.pad(units, ((0, 0), (0, self.width - units.shape[1])))
        for signs in self.signs[table]:
            x = hadamard(x * signs)
        return x

    def buckets(self, vectors: np.ndarray, table: int, probes: int = 1) -> np.ndarray:
        """The nearest signed axes of each vector, nearest first; axis i + width is the negative of i."""
        x = self.rotated(vectors, table)
        both = np.concatenate([x, -x], axis=1)
        return np.argmax(both, axis=1)[:, None] if probes == 1 else np.argsort(-both, axis=1, kind="stable")[:, :probes]


def nearest(
    vectors: DataFrame, queries: DataFrame, id_column: str, vector_column: str, k: int = 10, tables: int = 16, probes: int = 4, seed: int = 11
) -> DataFrame:
    """The ``k`` nearest of the candidates found for every query, by Euclidean distance.

    ``queries`` has the columns of ``vectors``; a query never finds rows of its own id.
    Returns ``query_id, rank, id, score``: the distance in double precision, ties to the
    smaller id.  A query has fewer than ``k`` rows only where fewer vectors exist.  Rows
    without an id, and vectors that are null, zero or hold a null or a number that is not
    finite, take no part; nor do vectors whose width is not the query's.  Repeated rows are
    found once.
    """
    spark = vectors.sparkSession
    vector = F.col(vector_column).cast("array<double>")
    usable = F.col(id_column).isNotNull() & F.coalesce(
        F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0), F.lit(False)
    )
    pick = lambda df: df.where(usable).select(F.col(id_column).cast("long").alias("id"), vector.alias("v"))
    found, block = [], []

    def search(block: list, everywhere: bool = False) -> DataFrame:
        shared = spark.sparkContext.broadcast([(width, [r for r in block if len(r["v"]) == width]) for width in {len(r["v"]) for r in block}])
        rows = pick(vectors).mapInPandas(lambda rows: _search(rows, shared.value, k, 0 if everywhere else tables, probes, seed), "query_id long, id long, score double")
        stored = checkpoint(rows)
        shared.destroy()
        if everywhere:
            return stored
        full = {r["query_id"] for r in stored.distinct().groupBy("query_id").count().where(F.col("count") >= k).collect()}
        short = [r for r in block if r["id"] not in full]
        return stored.union(search(short, everywhere=True)) if short else stored

    for row in pick(queries).distinct().toLocalIterator():
        block.append(row)
        if len(block) == QUERY_BLOCK:
            found.append(search(block))
            block = []
    if block or not found:
        found.append(search(block))
    order = Window.partitionBy("query_id").orderBy("score", "id")
    ranked = reduce(DataFrame.union, found).distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "id", "score")


def _search(batches: Iterator[pd.DataFrame], blocks: list, k: int, tables: int, probes: int, seed: int) -> Iterator[pd.DataFrame]:
    """For each query of the blocks, the best candidates of each batch; without tables, all vectors are candidates."""
    prepared = []
    for width, rows in blocks:
        ids, queries = np.array([r["id"] for r in rows]), np.array([r["v"] for r in rows], dtype=np.float64)
        hashes = CrossPolytopes(width, tables, seed)
        looks = np.zeros((tables, 2 * hashes.width, len(rows)), dtype=bool)
        for t in range(tables):
            looks[t][hashes.buckets(queries, t, probes), np.arange(len(rows))[:, None]] = True
        prepared.append((width, ids, queries, hashes, looks))
    best = pd.DataFrame({"query_id": [], "id": [], "score": []}).astype({"query_id": "int64", "id": "int64"})
    for batch in batches:
        widths = batch["v"].map(len).to_numpy()
        for width, ids, queries, hashes, looks in prepared:
            same = batch[widths == width]
            for start in range(0, len(same), ROW_BLOCK):
                part = same.iloc[start : start + ROW_BLOCK]
                found, rows = part["id"].to_numpy(), np.stack(part["v"].to_numpy()).astype(np.float64)
                candidates = np.full((len(rows), len(ids)), tables == 0)
                for t in range(tables):
                    candidates |= looks[t][hashes.buckets(rows, t)[:, 0]]
                candidates &= found[:, None] != ids[None, :]
                best = _best(pd.concat([best, _compare(found, rows, ids, queries, candidates, k)]), k)
    yield best


def _compare(found: np.ndarray, rows: np.ndarray, ids: np.ndarray, queries: np.ndarray, candidates: np.ndarray, k: int) -> pd.DataFrame:
    """Distances of the candidates that can be among a query's ``k`` nearest.

    A matrix product ranks all; those not clearly beyond the last place are measured exactly.
    """
    rough = np.where(candidates, (rows**2).sum(1)[:, None] + (queries**2).sum(1)[None, :] - 2 * rows @ queries.T, np.inf)
    # Repeated rows may hold several places, so as many more are looked at.
    last = min(len(rows), k + len(found) - len(np.unique(found))) - 1
    limit = np.partition(rough, last, axis=0)[last]
    slack = 1e-9 * ((queries**2).sum(1) + (rows**2).sum(1).max())
    r, q = np.nonzero(candidates & (rough <= limit + slack))
    return pd.DataFrame({"query_id": ids[q], "id": found[r], "score": np.sqrt(((rows[r] - queries[q]) ** 2).sum(axis=1))})


def _best(found: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest of each query, repeated rows once."""
    found = found.drop_duplicates().sort_values(["query_id", "score", "id"], ignore_index=True)
    return found[found.groupby("query_id").cumcount() < k]
