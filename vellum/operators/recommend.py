"""Collaborative filtering: factor models, scoring, top-k recommendation and ranking metrics.

Factor tables have columns ``id bigint, features array<double|float>``.  Scoring all
catalog items for every user is done in blocks of bounded size, with one matrix product for
each pair of blocks, and only the best ``k`` items per user and block leave the task.  An
item table whose measured size allows it is sent to all tasks, which score the users where
they lie; beyond that size, blocks of users and items meet in a shuffle.  Items are searched
from the longest vector on, and blocks that cannot hold one of a user's best are skipped.
No user-item pair is ever materialised as a row, and no block grows with the data.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.functions.vectors import cosine, dot, norm, to_double
from vellum.operators.factorize import factorize
from vellum.session import checkpoint, number_rows, shared_dir

# Executors need no installed copy of this package to run its functions.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
# Ratings in a block of the factorization: at least the first number where a block for each
# core would have fewer, at most about the second.
SMALL_BLOCK, LARGE_BLOCK = 20_000, 5_000_000
CHECKPOINT_RATINGS = 5_000_000  # ratings passed over, all iterations together, between two checkpoints
STILL_RATINGS = 1_000_000  # explicit ratings from which on user factors no longer travel, if the item factors fit in every task
BLOCK_ROWS = 4096  # rows per user or item block in blocked scoring
SHARED_VALUES = 20_000_000  # numbers in a candidate table that every task may hold (160 MB)
QUERY_ROWS = 1024  # queries that a task scores at a time against a block it holds
FOLD_RATINGS = 50_000  # ratings of new users solved together
TASK_RATINGS = 1_000_000  # ratings that a task groups by user (some 300 bytes for each user)
SCORE_DECIMALS = 9  # scores are compared after rounding to this many decimals


def by_user(ratings: DataFrame, n: int, *keys: str) -> DataFrame:
    """``ratings`` with all of a user's (or of other ``keys``) in one partition.

    ``n``, the number of ratings, sets the number of partitions, so that none grows with the table.
    """
    tasks = max(ratings.sparkSession.sparkContext.defaultParallelism, 1 + n // TASK_RATINGS)
    return ratings.repartition(tasks, *(keys or ("user_id",)))


# ---------------------------------------------------------------- factor models


def _dense_index(ids: DataFrame, col: str) -> DataFrame:
    """Map distinct ids to dense integers 0..n-1: ``col, idx``.

    Each partition numbers its rows locally; partition offsets come from the per-partition
    counts (one small row per partition).  The id list is checkpointed first so the
    numbering is stable if a task is recomputed.
    """
    distinct = checkpoint(ids.select(col).distinct())
    local = distinct.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid").orderBy(col)) - 1
    )
    counts = local.groupBy("_pid").count()
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("count").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_pid", "_offset")
    return local.join(F.broadcast(offsets), "_pid").select(col, (F.col("_offset") + F.col("_local")).cast("int").alias("idx"))


def _fits_int(df: DataFrame, cols: list[str]) -> bool:
    aggs = [f(F.col(c)) for c in cols for f in (F.min, F.max)]
    row = df.agg(*aggs).first()
    return all(v is None or INT_MIN <= v <= INT_MAX for v in row)


def fit_als(
    ratings: DataFrame,
    rank: int = 50,
    iterations: int = 10,
    reg: float = 0.01,
    implicit: bool = False,
    alpha: float = 1.0,
    seed: int = 42,
    user_col: str = "user_id",
    item_col: str = "movie_id",
    rating_col: str = "rating",
) -> tuple[DataFrame, DataFrame]:
    """Alternating least squares; returns (user factors, item factors) as ``id bigint, features array<float>``.

    Ids outside the 32-bit range are first mapped to dense integers and mapped back.
    Block counts follow the number of ratings, and intermediate factors are
    checkpointed into the shared folder so long runs survive lost executors.  Every iteration
    shuffles the factors, and these files stay until the next checkpoint; the more ratings, the
    fewer iterations lie between two, so that disk holds no more than one iteration of a large table.
    Large tables of explicit ratings whose item factors fit in every task are factorized
    without such files (:mod:`vellum.operators.factorize`).
    """
    spark = ratings.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd")
    data = ratings.select(
        F.col(user_col).alias("u"), F.col(item_col).alias("i"), F.col(rating_col).cast("float").alias("r")
    )
    n = data.count()
    blocks = max(2, min(spark.sparkContext.defaultParallelism, n // SMALL_BLOCK), n // LARGE_BLOCK)
    if n >= STILL_RATINGS and reg > 0 and not implicit:
        items = data.groupBy("i").agg(F.count("*").alias("n"))
        if items.count() * rank <= SHARED_VALUES:
            return factorize(by_user(data, n, "u"), items.toArrow(), rank, iterations, reg, seed, blocks)
    user_map = item_map = None
    if not _fits_int(data, ["u", "i"]):
        user_map = _dense_index(data, "u")
        item_map = _dense_index(data, "i")
        data = (
            data.join(user_map, "u").drop("u").withColumnRenamed("idx", "u")
            .join(item_map, "i").drop("i").withColumnRenamed("idx", "i")
        )
    als = ALS(
        rank=rank,
        maxIter=iterations,
        regParam=reg,
        implicitPrefs=implicit,
        alpha=alpha,
        seed=seed,
        userCol="u",
        itemCol="i",
        ratingCol="r",
        coldStartStrategy="drop",
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        checkpointInterval=max(1, min(10, CHECKPOINT_RATINGS // max(n, 1))),
    )
    model = als.fit(data.select(F.col("u").cast("int"), F.col("i").cast("int"), "r"))
    users = model.userFactors.select(F.col("id").cast("bigint").alias("id"), "features")
    items = model.itemFactors.select(F.col("id").cast("bigint").alias("id"), "features")
    if user_map is not None:
        users = users.join(user_map.withColumnRenamed("idx", "id"), "id").select(F.col("u").alias("id"), "features")
        items = items.join(item_map.withColumnRenamed("idx", "id"), "id").select(F.col("i").alias("id"), "features")
    return users, items


def fold_in_users(ratings: DataFrame, items: DataFrame, reg: float) -> DataFrame:
    """Factors of users the model has not seen, from their ratings and the item factors as they are.

    ``ratings`` holds ``user_id, movie_id, rating``.  This is the step that alternating least
    squares makes for each user: the least squared error plus ``reg`` times the squared length
    of the factors for each rating.  Ratings of items without factors do not count.  Users are
    solved in groups of about ``FOLD_RATINGS`` ratings.  Returns ``id, features``.
    """
    n = ratings.count()
    groups = max(1, n // FOLD_RATINGS)
    keyed = ratings.select("user_id", "movie_id", "rating", F.pmod(F.xxhash64("user_id"), F.lit(groups)).alias("g"))
    vectors = items.select(F.col("id").alias("movie_id"), to_double("features").alias("f"))
    if _all_can_hold(items):
        # Ratings go to their group before they meet factors, which would else travel with them.
        keyed, vectors = by_user(keyed, n, "g"), F.broadcast(vectors)

    def solve(batch: pd.DataFrame) -> pd.DataFrame:
        users, factors = [], []
        for user, rows in batch.groupby("user_id"):
            v = np.stack(rows["f"].to_numpy())
            users.append(user)
            factors.append(np.linalg.solve(v.T @ v + reg * len(v) * np.eye(v.shape[1]), v.T @ rows["rating"].to_numpy()))
        return pd.DataFrame({"id": users, "features": factors})

    return keyed.join(vectors, "movie_id").select("user_id", "rating", "f", "g").groupBy("g").applyInPandas(solve, "id bigint, features array<double>")


def factor_table(users: DataFrame, items: DataFrame, item_kind: str = "movie") -> DataFrame:
    """Stack user and item factors as ``kind, id, features``."""
    return users.select(F.lit("user").alias("kind"), "id", "features").unionByName(
        items.select(F.lit(item_kind).alias("kind"), "id", "features")
    )


# ---------------------------------------------------------------- scoring known pairs


def predict_pairs(
    pairs: DataFrame, users: DataFrame, items: DataFrame, user_col: str = "user_id", item_col: str = "movie_id"
) -> DataFrame:
    """``pairs`` plus ``predicted = user . item`` (not clipped); pairs lacking a factor are dropped."""
    u = users.select(F.col("id").alias(user_col), F.col("features").alias("_uf"))
    i = items.select(F.col("id").alias(item_col), F.col("features").alias("_if"))
    if _all_can_hold(items):
        # Pairs that have met their user's factors would else travel with them to the item's.
        i = F.broadcast(i)
    predicted = dot(to_double("_uf"), to_double("_if"))
    return pairs.join(u, user_col).join(i, item_col).withColumn("predicted", predicted).drop("_uf", "_if")


def squared_error_summary(predicted: DataFrame, rating: str = "rating", pred: str = "predicted") -> DataFrame:
    """One row: ``n_pairs, mse, rmse`` (null errors when there is no pair)."""
    err = F.pow(F.col(rating) - F.col(pred), 2)
    return predicted.agg(F.count(F.lit(1)).alias("n_pairs"), F.avg(err).alias("mse")).withColumn("rmse", F.sqrt("mse"))


# ---------------------------------------------------------------- blocked top-k

TOP_K_SCHEMA = "qid bigint, rank int, cid bigint, score double, lim int"


def _all_can_hold(vectors: DataFrame) -> bool:
    """Whether a table of ``features`` is small enough for every task to hold."""
    return vectors.agg(F.coalesce(F.sum(F.size("features")), F.lit(0))).first()[0] <= SHARED_VALUES


def _rounded(scores: np.ndarray, decimals: int) -> np.ndarray:
    """Halves go away from zero, as in Spark's ``round``."""
    return np.copysign(np.floor(np.abs(scores) * 10.0**decimals + 0.5), scores) / 10.0**decimals


def _best(rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, limits: np.ndarray, decimals: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the best candidates of each row stand, in order, and their ranks from 1; ``limits`` by row."""
    order = np.lexsort((ids, -_rounded(scores, decimals), rows))
    ranks = np.arange(len(rows)) - np.searchsorted(rows[order], rows[order]) + 1
    stays = ranks <= limits[rows[order]]
    return order[stays], ranks[stays]


@dataclass
class CandidateBlock:
    """Candidates in order of their ids, and the length of the longest."""

    ids: np.ndarray
    vectors: np.ndarray
    longest: float

    @staticmethod
    def of(rows: pd.DataFrame) -> CandidateBlock:
        order = np.argsort(rows["cid"].to_numpy(dtype=np.int64), kind="stable")
        vectors = np.stack(rows["cf"].to_numpy()).astype(np.float64)[order]
        return CandidateBlock(rows["cid"].to_numpy(dtype=np.int64)[order], vectors, float(np.nan_to_num(np.linalg.norm(vectors, axis=1), nan=np.inf).max()))


def search_blocks(left: pd.DataFrame, blocks: Iterable[CandidateBlock], k: int, decimals: int, kth: np.ndarray | None = None) -> pd.DataFrame:
    """The best candidates of every query in ``left`` over blocks whose candidates get ever shorter.

    A dot product never exceeds the product of the lengths, so a query leaves the search at
    the first block that cannot reach its ``k``-th score; ``kth`` holds such scores from
    elsewhere.  Returns ``qid, rank, cid, score, lim``, the ranks counted over these blocks.
    """
    q = np.stack(left["f"].to_numpy()).astype(np.float64)
    qids, lengths = left["id"].to_numpy(dtype=np.int64), np.linalg.norm(q, axis=1)
    # Per-query limit: k plus the number of candidates the caller will drop later.
    wanted = k + left["extra"].to_numpy(dtype=np.int64) if "extra" in left.columns else np.full(len(q), k, dtype=np.int64)
    best = np.full((len(q), int(wanted.max())), -np.inf)
    kth = np.full(len(q), -np.inf) if kth is None else kth.copy()
    slack, found = 10.0**-decimals, []
    for block in blocks:
        open_ = np.flatnonzero(~(lengths * block.longest * (1 + 1e-12) + slack < kth))
        if not len(open_):
            break
        rows, ids, scores = _score_block(q[open_], qids[open_], wanted[open_], block, decimals, "skip" in left.columns)
        rows = open_[rows]
        found.append((rows, ids, scores))
        # The scores of a query stand together, best first.
        new = np.full_like(best, -np.inf)
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        new[rows, place] = _rounded(scores, decimals)
        best = -np.sort(-np.concatenate([best, new], axis=1), axis=1)[:, : best.shape[1]]
        kth = np.maximum(kth, best[np.arange(len(q)), wanted - 1])
    rows, ids, scores = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
    stays = _rounded(scores, decimals) >= kth[rows]
    rows, ids, scores = rows[stays], ids[stays], scores[stays]
    at, ranks = _best(rows, ids, scores, wanted, decimals)
    return pd.DataFrame({"qid": qids[rows[at]], "rank": ranks.astype(np.int32), "cid": ids[at], "score": scores[at], "lim": wanted[rows[at]].astype(np.int32)})


def _score_block(q: np.ndarray, qids: np.ndarray, wanted: np.ndarray, block: CandidateBlock, decimals: int, skip: bool) -> tuple[np.ndarray, ...]:
    """``(row, id, score)`` of each query's best ``wanted`` candidates of one block, best first."""
    scores = q @ block.vectors.T
    work = _rounded(scores, decimals)
    valid = ~np.isnan(work)
    if skip:
        valid &= qids[:, None] != block.ids[None, :]
    work = np.where(valid, work, -np.inf)
    m, n = work.shape
    limits = np.minimum(wanted, n)
    top = int(limits.max())
    # Each row's threshold is its own limit-th best score; candidates at least that good stay
    # (more than the limit only when scores tie at the boundary).
    part = -np.sort(-np.take_along_axis(work, np.argpartition(-work, top - 1, axis=1)[:, :top], axis=1), axis=1)
    rows, cols = np.nonzero(valid & (work >= part[np.arange(m), limits - 1][:, None]))
    # Order by row, then rounded score descending, then id (columns are in id order).
    order = np.lexsort((cols, -work[rows, cols], rows))
    rows, cols = rows[order], cols[order]
    keep = np.arange(rows.size) - np.searchsorted(rows, rows) < limits[rows]
    return rows[keep], block.ids[cols[keep]], scores[rows[keep], cols[keep]]


def _search_in_place(queries: DataFrame, candidates: DataFrame, k: int, decimals: int, finish: Callable[[pd.DataFrame], pd.DataFrame] = lambda found: found) -> DataFrame:
    """Best candidates of each query, for a candidate table that all tasks can hold.

    A query meets all candidates in one task, so its ranks are final and nothing is shuffled.
    ``finish`` gets the rows of some queries, each query's together and best first.
    """
    held = candidates.orderBy(F.desc(norm("cf"))).toArrow().to_pandas()
    blocks = [CandidateBlock.of(held.iloc[i : i + BLOCK_ROWS]) for i in range(0, len(held), BLOCK_ROWS)]
    shared = queries.sparkSession.sparkContext.broadcast([astuple(block) for block in blocks])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blocks = [CandidateBlock(*block) for block in shared.value]
        for batch in batches:
            for start in range(0, len(batch), QUERY_ROWS):
                yield finish(search_blocks(batch.iloc[start : start + QUERY_ROWS], blocks, k, decimals))

    return queries.mapInPandas(run, TOP_K_SCHEMA)


def top_k_by_dot(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    decimals: int = SCORE_DECIMALS,
    exclude_self: bool = False,
    extra: str | None = None,
) -> DataFrame:
    """For every query vector, the ``k`` candidates of highest dot product.

    Inputs are ``id, features`` tables without repeated ids.  Order: score rounded to ``decimals`` descending,
    then candidate id ascending.  Returns ``qid, rank, cid, score`` (score unrounded).
    With ``exclude_self`` a candidate never pairs with the query of the same id.
    With ``extra`` (an integer column of ``queries``) each query keeps ``k + extra``
    candidates, so a caller can drop up to ``extra`` of them afterwards and still hold an
    exact top ``k``.  Rows whose score is NaN are skipped.
    """
    q = queries.select("id", to_double("features").alias("f"), *([F.col(extra).cast("long").alias("extra")] if extra else []))
    if exclude_self:
        q = q.withColumn("skip", F.lit(True))
    c = candidates.select(F.col("id").alias("cid"), to_double("features").alias("cf"))
    if _all_can_hold(candidates):
        return _search_in_place(q, c, k, decimals).select("qid", "rank", "cid", "score")
    partial = _search_shuffled(q, c, k, decimals)
    w = Window.partitionBy("qid").orderBy(F.desc(F.round("score", decimals)), F.asc("cid"))
    ranked = partial.withColumn("rank", F.row_number().over(w))
    return (
        (ranked.where(F.col("rank") <= F.col("lim")) if extra else ranked.where(F.col("rank") <= k))
        .select("qid", F.col("rank").cast("int").alias("rank"), "cid", "score")
    )


def _search_shuffled(q: DataFrame, c: DataFrame, k: int, decimals: int) -> DataFrame:
    """Best candidates of each query, for a candidate table of any size.

    Candidates form blocks by length.  All queries meet the block of the longest where they
    lie, and then travel only to the blocks that can still reach their ``k``-th score.
    Queries with equally many blocks ahead share a query block.
    """
    c = number_rows(c, F.desc(norm("cf")), "cid").withColumn("cb", F.floor(F.col("number") / BLOCK_ROWS)).drop("number")
    c = checkpoint(c)
    longest = c.groupBy("cb").agg(F.max(norm("cf")).alias("longest")).orderBy("cb").toArrow()["longest"].to_numpy()
    first = checkpoint(_search_in_place(q, c.where("cb = 0").select("cid", "cf"), k, decimals))
    reached = first.where(F.col("rank") == F.col("lim")).select(F.col("qid").alias("id"), F.round("score", decimals).alias("kth"))
    ahead = q.join(reached, "id", "left").withColumn("blocks", blocks_ahead(norm("f"), F.col("kth"), longest, decimals)).where("blocks > 0")
    ahead = number_rows(ahead, "blocks", "id").withColumn("qb", F.floor(F.col("number") / BLOCK_ROWS)).drop("number")
    ahead = checkpoint(ahead)
    q_parts = ahead.withColumn("cb", F.explode(F.sequence(F.lit(1), "blocks").cast("array<bigint>")))
    reach = ahead.groupBy("qb").agg(F.max("blocks").alias("blocks")).select(F.col("qb").alias("qb"), F.explode(F.sequence(F.lit(1), "blocks").cast("array<bigint>")).alias("cb"))

    def search(key, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"qid": [], "rank": [], "cid": [], "score": [], "lim": []}).astype({"qid": "int64", "rank": "int32", "cid": "int64", "lim": "int32"})
        return search_blocks(left, [CandidateBlock.of(right)], k, decimals, left["kth"].fillna(-np.inf).to_numpy())

    found = q_parts.groupBy("qb", "cb").cogroup(c.join(reach, "cb").groupBy("qb", "cb")).applyInPandas(search, TOP_K_SCHEMA)
    return first.unionByName(found)


def blocks_ahead(length: Column, kth: Column, longest: np.ndarray, decimals: int) -> Column:
    """How many blocks after the first can hold a candidate that reaches a query's ``k``-th score (all without one)."""

    @F.pandas_udf("int")
    def count(lengths: pd.Series, scores: pd.Series) -> pd.Series:
        needed = (scores.fillna(-np.inf).to_numpy() - 10.0**-decimals) / np.maximum(lengths.to_numpy() * (1 + 1e-12), 1e-300)
        return pd.Series(np.searchsorted(-longest[1:], -needed, side="right").astype(np.int32))

    return count(length, kth)


def top_k_collapsed(
    queries: DataFrame, candidates: DataFrame, k: int = 10, decimals: int = SCORE_DECIMALS, exclude_self: bool = False
) -> DataFrame:
    """Exact :func:`top_k_by_dot` that scores each distinct candidate vector once.

    Candidates sharing one vector share every score, and ties go to the lower id, so only
    the ``k + 1`` lowest ids of each distinct vector can ever be chosen; those are kept by
    a per-vector ranking whose limit is applied inside each partition before the shuffle,
    so a vector held by a large share of all candidates costs no more than any other.
    Queries are then ranked against distinct vectors (represented by their lowest id; the
    j lowest tied ids always lie in the j tied vectors of lowest representative), and each
    query meets at most ``(k + 1)^2`` concrete candidates, inside the task that searches the
    vectors where all tasks can hold these.  Returns ``qid, rank, cid, score``.
    """
    keep = k + 1
    c = candidates.select("id", to_double("features").alias("features"))
    by_vector = Window.partitionBy("features").orderBy("id")
    members = (
        c.withColumn("r", F.row_number().over(by_vector))
        .where(F.col("r") <= keep)
        .withColumn("vid", F.min("id").over(Window.partitionBy("features")))
    )
    distinct = members.where(F.col("r") == 1).select(F.col("vid").alias("id"), "features")
    if _all_can_hold(distinct):
        listed = members.select("vid", "id").toArrow().to_pandas().sort_values(["vid", "id"])
        held = queries.sparkSession.sparkContext.broadcast((listed["vid"].to_numpy(), listed["id"].to_numpy()))
        finish = lambda found: _members_of(found, *held.value, k, decimals, exclude_self)
        q, c = queries.select("id", to_double("features").alias("f")), distinct.select(F.col("id").alias("cid"), F.col("features").alias("cf"))
        return _search_in_place(q, c, keep, decimals, finish).select("qid", "rank", "cid", "score")
    top_vectors = top_k_by_dot(queries, distinct, keep, decimals)
    pairs = top_vectors.select("qid", F.col("cid").alias("vid"), "score").join(members.select("vid", "id"), "vid")
    if exclude_self:
        pairs = pairs.where(F.col("qid") != F.col("id"))
    w = Window.partitionBy("qid").orderBy(F.desc(F.round("score", decimals)), F.asc("id"))
    return (
        pairs.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("qid", F.col("rank").cast("int").alias("rank"), F.col("id").alias("cid"), "score")
    )


def _members_of(found: pd.DataFrame, vids: np.ndarray, ids: np.ndarray, k: int, decimals: int, exclude_self: bool) -> pd.DataFrame:
    """Each query's ``k`` best members of the vectors it found; ``vids, ids`` lists them by vector."""
    first, behind = (np.searchsorted(vids, found["cid"].to_numpy(), side) for side in ("left", "right"))
    each = behind - first
    of = np.repeat(np.arange(len(found)), each)
    member = ids[first[of] + np.arange(len(of)) - np.repeat(np.cumsum(each) - each, each)]
    if exclude_self:
        other = member != found["qid"].to_numpy()[of]
        of, member = of[other], member[other]
    query = np.cumsum(found["rank"].to_numpy() == 1)[of]
    at, ranks = _best(query, member, found["score"].to_numpy()[of], np.full(len(found) + 1, k), decimals)
    return found.iloc[of[at]].assign(rank=ranks.astype(np.int32), cid=member[at])


# ---------------------------------------------------------------- ranking metrics


def average_precision_at_k(recs: DataFrame, actual: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """AP@k per user: ``user_id, ap``.

    ``recs``: ``user_id, rank, movie_id``; ``actual``: distinct ``user_id, movie_id``;
    ``users``: the users to report.  Walking ranks 1..k, every hit adds (hits so far)/rank;
    the sum is divided by min(|actual|, k).  A user without actual items scores 1.0.
    """
    column = lambda value, kind: F.lit(value).cast(kind)
    picked = recs.where(F.col("rank") <= k).select("user_id", "movie_id", F.col("rank").cast("int").alias("rank"), column(0, "int").alias("actual"), column(0, "int").alias("listed"))
    rated = actual.select("user_id", "movie_id", column(None, "int").alias("rank"), column(1, "int").alias("actual"), column(0, "int").alias("listed"))
    asked = users.select("user_id", column(None, "bigint").alias("movie_id"), column(None, "int").alias("rank"), column(0, "int").alias("actual"), column(1, "int").alias("listed"))
    # All rows of a user meet in one partition, so both groupings need no further shuffle.
    rows = by_user(picked.unionByName(rated).unionByName(asked.distinct()), actual.count())
    movies = rows.groupBy("user_id", "movie_id").agg(*(f(c).alias(c) for f, c in ((F.min, "rank"), (F.max, "actual"), (F.max, "listed"))))
    hits = F.array_sort(F.collect_list(F.when(F.col("actual") == 1, F.col("rank"))))
    per_user = movies.groupBy("user_id").agg(F.max("listed").alias("listed"), F.sum("actual").alias("n_actual"), hits.alias("hits"))
    gain = F.aggregate(F.transform("hits", lambda rank, i: (i + 1) / rank), F.lit(0.0), lambda total, x: total + x)
    ap = F.when(F.col("n_actual") == 0, F.lit(1.0)).otherwise(gain / F.least(F.col("n_actual"), F.lit(k)))
    return per_user.where("listed = 1").select("user_id", ap.alias("ap"))


# ---------------------------------------------------------------- similarity


def cosine_to(vectors: DataFrame, probe: list[float] | None) -> DataFrame:
    """``id, cosine`` of every vector with one probe vector (null for zero vectors or no probe)."""
    if probe is None:
        return vectors.select("id", F.lit(None).cast("double").alias("cosine"))
    p = F.array(*[F.lit(float(v)) for v in probe])
    return vectors.select("id", cosine(to_double("features"), p).alias("cosine"))


def most_similar(vectors: DataFrame, probes: dict[int, list[float]], k: int = 10, decimals: int = SCORE_DECIMALS) -> DataFrame:
    """The ``k`` vectors closest by cosine to each probe, the probe itself excluded by id.

    ``probes`` maps probe id to its vector (a bounded parameter list).  Each probe is a
    constant in one projection; the per-probe ranking keeps only ``k`` rows per partition
    before the shuffle.  Returns ``probe_id, rank, id, cosine``.
    """
    if not probes:
        return vectors.sparkSession.createDataFrame([], "probe_id bigint, rank int, id bigint, cosine double")
    v = vectors.select("id", to_double("features").alias("f"), norm(to_double("features")).alias("n"))
    scored = None
    for pid, vec in probes.items():
        pn = math.sqrt(sum(x * x for x in vec))
        if pn == 0:
            continue
        p = F.array(*[F.lit(float(x)) for x in vec])
        part = v.where(F.col("id") != pid).select(
            F.lit(pid).cast("bigint").alias("probe_id"),
            "id",
            F.when(F.col("n") > 0, dot("f", p) / (F.col("n") * F.lit(pn))).alias("cosine"),
        )
        scored = part if scored is None else scored.unionByName(part)
    if scored is None:
        return vectors.sparkSession.createDataFrame([], "probe_id bigint, rank int, id bigint, cosine double")
    w = Window.partitionBy("probe_id").orderBy(F.desc(F.round("cosine", decimals)), F.asc("id"))
    return (
        scored.where(F.col("cosine").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("probe_id", F.col("rank").cast("int").alias("rank"), "id", "cosine")
    )


def normalized(vectors: DataFrame) -> DataFrame:
    """Unit-length copies of non-zero vectors (``id, features``); zero vectors are dropped."""
    f = to_double("features")
    n = norm(f)
    return vectors.select("id", f.alias("f"), n.alias("n")).where(F.col("n") > 0).select(
        "id", F.transform("f", lambda x: x / F.col("n")).alias("features")
    )
