import pytest
from pyspark.sql import functions as F

from vellum.sources import catalog


def test_catalog_with_many_genres(spark):
    """A made-up catalog of 20,000 genres, with names out of order, blank entries and short flags."""
    width = 20_000
    codes = spark.range(width).selectExpr("concat('g', id) AS genre", f"CAST({width - 1} - id AS int) AS genre_index")
    codes = codes.union(spark.createDataFrame([("", None)], "genre string, genre_index int"))
    flags = "|".join("1" if i in (0, 5, width - 1) else "0" for i in range(width))
    movies = spark.createDataFrame([(1, " A ", flags), (1, " A ", flags), (2, "B", "0|1"), (3, "C", "0"), (4, "D", "")], "movie_id long, title string, genre_flags string")
    rows = {r.movie_id: (r.title, r.genres) for r in catalog.decoded_catalog(movies, codes).collect()}
    assert rows == {1: (" A ", [f"g{width - 1}", f"g{width - 6}", "g0"]), 2: ("B", [f"g{width - 2}"]), 3: ("C", []), 4: ("D", [])}
    vectors = catalog.movie_genre_vectors(movies, codes).select("movie_id", F.size("features"), F.aggregate("features", F.lit(0.0), lambda a, x: a + x))
    assert sorted(map(tuple, vectors.collect())) == [(1, width, 3.0), (2, width, 1.0), (3, width, 0.0), (4, width, 0.0)]


def test_set_flag_without_a_name_fails(spark):
    codes = spark.createDataFrame([("x", 0)], "genre string, genre_index int")
    movies = spark.createDataFrame([(1, "A", "0|1")], "movie_id long, title string, genre_flags string")
    with pytest.raises(Exception, match="genre flag position 1 has no dictionary entry"):
        catalog.decoded_catalog(movies, codes).collect()
    assert catalog.dictionary_width(codes.limit(0)) == 0
