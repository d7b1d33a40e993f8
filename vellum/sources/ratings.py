"""Rating events: validation, quarantine and the latest rating per user and movie.

A rating event is valid when it names a movie, carries a rating between 1 and 5 stars
(half stars allowed) and a rating time.  For every (user, movie) the kept rating is the
one with the latest ``rated_at``; equal times go to the higher rating.  Exact duplicate
events therefore never change the choice, and late arrivals are judged by rating time,
not arrival time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_RATING = 1.0
MAX_RATING = 5.0
KEY = ["user_id", "movie_id"]


def invalid_reason(movie_id: Column = None, rating: Column = None, rated_at: Column = None) -> Column:
    """Why a rating event is rejected; null when it is valid."""
    movie_id = F.col("movie_id") if movie_id is None else movie_id
    rating = F.col("rating") if rating is None else rating
    rated_at = F.col("rated_at") if rated_at is None else rated_at
    return (
        F.when(movie_id.isNull(), F.lit("missing movie_id"))
        .when(rating.isNull(), F.lit("missing rating"))
        .when(rated_at.isNull(), F.lit("missing rated_at"))
        .when((rating < MIN_RATING) | (rating > MAX_RATING), F.lit("rating outside 1 to 5"))
    )


def is_valid() -> Column:
    """True for valid rating events."""
    return (
        F.col("movie_id").isNotNull()
        & F.col("rated_at").isNotNull()
        & F.col("rating").between(MIN_RATING, MAX_RATING)
    )


def valid_events(events: DataFrame) -> DataFrame:
    return events.where(is_valid())


def rejected_events(events: DataFrame) -> DataFrame:
    """Quarantine rows: every invalid event with the reason it was rejected."""
    return events.withColumn("reason", invalid_reason()).where(F.col("reason").isNotNull())


def latest_rating(col_rated_at: str = "rated_at", col_rating: str = "rating") -> Column:
    """Aggregate picking (rated_at, rating) of the latest event, ties to the higher rating."""
    return F.max(F.struct(F.col(col_rated_at).alias("rated_at"), F.col(col_rating).alias("rating")))


def clean_ratings(events: DataFrame) -> DataFrame:
    """One row per (user_id, movie_id) among valid events.

    Columns: ``user_id, movie_id, rating, rated_at, n_events`` where ``n_events`` counts
    the valid events of the pair, duplicates included.  The aggregation is keyed by the
    pair, so a hot movie spreads over all of its raters; partial aggregation runs before
    the shuffle.
    """
    return (
        valid_events(events)
        .groupBy(*KEY)
        .agg(latest_rating().alias("best"), F.count(F.lit(1)).alias("n_events"))
        .select(*KEY, F.col("best.rating").alias("rating"), F.col("best.rated_at").alias("rated_at"), "n_events")
    )


def ratings_of_users(events: DataFrame, titles: DataFrame, users: DataFrame, max_broadcast: int = 100_000) -> DataFrame:
    """Clean ratings of the users listed in ``users`` (column ``user_id``), with titles.

    ``users`` is a table, so any number of users can be asked for.  Events are narrowed to
    those users before the per-pair aggregation (broadcast when the list is proven small),
    so asking about a few users never aggregates everyone's events.  Titles come from a
    left join (null when the movie is unknown).
    """
    wanted = users.select("user_id").distinct()
    if wanted.limit(max_broadcast + 1).count() <= max_broadcast:
        wanted = F.broadcast(wanted)
    picked = clean_ratings(events.join(wanted, "user_id", "left_semi"))
    return picked.join(titles.select("movie_id", "title"), "movie_id", "left").select(
        "user_id", "movie_id", "rating", "title"
    )


def store_by_user(ratings: DataFrame, path: str, buckets: int) -> DataFrame:
    """``ratings`` written to the new folder ``path`` as a table bucketed and sorted by user.

    Returns the table, which the session's catalog keeps as ``ratings_<id>``.  A filter on some
    users reads only the files of their buckets, and joins and groups by user leave the
    ratings where they lie.  Clean ratings hold a movie once for each user, so no bucket
    outgrows the others by more than the catalog.
    """
    spark, name = ratings.sparkSession, f"ratings_{uuid.uuid4().hex}"
    placed = ratings.repartition(buckets, "user_id").write.bucketBy(buckets, "user_id").sortBy("user_id")
    placed.option("path", path).mode("errorifexists").saveAsTable(name)
    return spark.table(name)
