import datetime as dt

import pytest
from vellum.plans import recommendation

USERS, NEWCOMERS, MOVIES = 30, 5, 12


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Ratings made up for the test: every user rates 8 of 12 movies, the last users after the others."""
    folder = str(tmp_path_factory.mktemp("tables"))
    rated = dt.datetime(2026, 1, 5)
    rows = [
        (u, m, float(1 + (u * m) % 5), rated, rated + dt.timedelta(days=150 if u > USERS - NEWCOMERS else 1))
        for u in range(1, USERS + 1) for m in range(1, MOVIES + 1) if (u + m) % 3
    ]
    movies = [(m, f"Film {m} (2000)", "", "", "", "1|0" if m % 2 else "0|1") for m in range(1, MOVIES + 1)]
    for name, data, schema in (
        ("user_ratings", rows, "user_id long, movie_id long, rating double, rated_at timestamp, loaded_at timestamp"),
        ("movie_catalog", movies, "movie_id long, title string, release_date string, video_release_date string, info_url string, genre_flags string"),
        ("genre_codes", [("calm", 0), ("loud", 1)], "genre string, genre_index int"),
    ):
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_few_users_are_looked_up_without_a_shuffle_of_all(spark, tables, capsys):
    recommendation.compare_rated_and_recommended(spark, tables).explain()
    plan = capsys.readouterr().out
    assert "LeftSemi" in plan and not [line for line in plan.splitlines() if "SortMergeJoin" in line and "LeftSemi" in line]
