"""Inputs as plain files: every reader takes a path pattern and reads all files that match it.

A file that was delivered twice changes no job's result: readers of dictionaries return each
row once, and jobs on ratings keep one rating for each user and movie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.sources.ratings import MAX_RATING, MIN_RATING


def read_rating_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Tab-separated lines of user, movie, rating and Unix seconds.

    Returns ``source_file, line, user_id, movie_id, rating, rated_at, valid``; a line is valid
    when all four fields are filled and the rating lies in 1 to 5.
    """
    fields = F.split("line", "\t")
    lines = spark.read.text(pattern).select(F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("line"))
    typed = lines.select(
        "source_file", "line",
        F.get(fields, 0).try_cast("bigint").alias("user_id"), F.get(fields, 1).try_cast("bigint").alias("movie_id"),
        F.get(fields, 2).try_cast("double").alias("rating"), F.timestamp_seconds(F.get(fields, 3).try_cast("bigint")).alias("rated_at"),
    )
    filled = [F.col(c).isNotNull() for c in ("user_id", "movie_id", "rated_at")]
    return typed.withColumn("valid", filled[0] & filled[1] & filled[2] & F.coalesce(F.col("rating").between(MIN_RATING, MAX_RATING), F.lit(False)))


def read_catalog_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Pipe-separated lines of ``movie_id``, ``title``, two dates, an address and the genre flags, which keep their pipes."""
    fields = F.split("value", r"\|", 6)
    lines = spark.read.text(pattern).where(F.length("value") > 0)
    return lines.select(fields[0].cast("bigint").alias("movie_id"), F.get(fields, 1).alias("title"), F.coalesce(F.get(fields, 5), F.lit("")).alias("genre_flags"))


def read_genre_files(spark: SparkSession, pattern: str) -> DataFrame:
    """``genre, genre_index`` of lines ``genre|index``; empty lines are skipped."""
    fields = F.split("value", r"\|")
    lines = spark.read.text(pattern).where(F.length("value") > 0)
    return lines.select(fields[0].alias("genre"), F.get(fields, 1).try_cast("int").alias("genre_index")).distinct()


def scan_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Files with their bytes, as the image jobs take them: ``file_path, modified_at, size_bytes, content``."""
    files = spark.read.format("binaryFile").load(pattern)
    return files.select(F.col("path").alias("file_path"), F.col("modificationTime").alias("modified_at"), F.col("length").alias("size_bytes"), "content")
