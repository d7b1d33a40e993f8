"""Movie catalog and genre dictionary.

Catalog lines carry pipe-separated 0/1 genre flags; position i of the flags is the
genre whose ``genre_index`` is i.  Set positions are joined to the dictionary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.session import broadcast_if_small

# Dictionaries up to this many rows are sent to all tasks (some 50 bytes each).
BROADCAST_GENRES = 200_000


def genre_dictionary(genre_codes: DataFrame) -> DataFrame:
    """Rows of the dictionary with a non-empty name (blank entries are skipped)."""
    return genre_codes.where((F.col("genre") != "") & F.col("genre").isNotNull()).select(
        "genre", F.col("genre_index").cast("int").alias("genre_index")
    )


def dictionary_width(genre_codes: DataFrame) -> int:
    """Number of flag positions that the dictionary covers."""
    last = genre_dictionary(genre_codes).agg(F.max("genre_index")).first()[0]
    return 0 if last is None else last + 1


def flag_array(genre_flags: Column) -> Column:
    """Flags split on ``|``; position i is set when its piece is exactly ``1``."""
    return F.transform(F.split(genre_flags, r"\|", -1), lambda p: p == "1")


def set_positions(genre_flags: Column) -> Column:
    """Positions of the set flags, ascending from 0."""
    return F.filter(F.transform(flag_array(genre_flags), lambda f, i: F.when(f, i)), lambda i: i.isNotNull())


def genre_vector(genre_flags: Column, width: int) -> Column:
    """``width`` doubles: 1.0 where the flag at that position is set, else 0.0 (missing positions unset)."""
    flags = F.transform(F.split(genre_flags, r"\|", -1), lambda p: F.when(p == "1", F.lit(1.0)).otherwise(F.lit(0.0)))
    return F.slice(F.concat(flags, F.array_repeat(F.lit(0.0), width)), 1, width)


def distinct_movies(movie_catalog: DataFrame) -> DataFrame:
    """One catalog line per movie_id (lines with the same id are copies of each other)."""
    return movie_catalog.dropDuplicates(["movie_id"])


def decoded_catalog(movie_catalog: DataFrame, genre_codes: DataFrame) -> DataFrame:
    """``movie_id, title, genres``: one row per movie with its genre names in flag order.

    Fails on a set flag position without a name.
    """
    names = broadcast_if_small(genre_dictionary(genre_codes).where("genre_index is not null"), BROADCAST_GENRES)
    flags = distinct_movies(movie_catalog).select("movie_id", "title", F.explode_outer(set_positions(F.col("genre_flags"))).alias("genre_index"))
    unnamed = F.raise_error(F.format_string("genre flag position %d has no dictionary entry", "genre_index"))
    genre = F.when(F.col("genre_index").isNotNull(), F.struct("genre_index", F.coalesce("genre", unnamed).alias("genre")))
    named = flags.join(names, "genre_index", "left").select("movie_id", "title", genre.alias("genre"))
    listed = named.groupBy("movie_id").agg(F.first("title").alias("title"), F.array_sort(F.collect_list("genre")).alias("genres"))
    return listed.select("movie_id", "title", F.col("genres.genre").alias("genres"))


def movie_genre_vectors(movie_catalog: DataFrame, genre_codes: DataFrame) -> DataFrame:
    """``movie_id, features``: genre flags as a 0/1 double vector as wide as the dictionary."""
    width = dictionary_width(genre_codes)
    return distinct_movies(movie_catalog).select("movie_id", genre_vector(F.col("genre_flags"), width).alias("features"))
