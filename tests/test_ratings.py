import pytest

from compare import assert_same_rows
from vellum.plans import recommendation as R
from vellum.plans import recommendation_sql as S
from vellum.sources.ratings import store_by_user

UM = ["user_id", "movie_id"]


@pytest.mark.parametrize("which", ["sf0001", "odd"])
@pytest.mark.parametrize(
    "job, sql, key",
    [
        (R.clean_ratings, S.CLEAN_RATINGS_SQL, UM),
        (R.upsert_rating_batches, S.UPSERT_RATING_BATCHES_SQL, UM),
        (R.read_genre_codes, S.READ_GENRE_CODES_SQL, ["genre"]),
        (R.load_movie_catalog, S.LOAD_MOVIE_CATALOG_SQL, ["movie_id"]),
        (R.train_test_split, S.TRAIN_TEST_SPLIT_SQL, ["user_id"]),
        (R.ratings_of_users, S.RATINGS_OF_USERS_SQL, UM),
        (R.top_rated_titles, S.TOP_RATED_TITLES_SQL, ["user_id", "rank"]),
        (R.genre_taste_factors, S.GENRE_TASTE_FACTORS_SQL, ["kind", "id"]),
        (R.predict_ratings_given_factors, S.PREDICT_RATINGS_GIVEN_FACTORS_SQL, UM),
        (R.rating_errors_given_factors, S.RATING_ERRORS_GIVEN_FACTORS_SQL, ["n_pairs"]),
        (R.rating_errors_by_user, S.RATING_ERRORS_BY_USER_SQL, ["user_id"]),
        (R.recommend_top_k_given_factors, S.RECOMMEND_TOP_K_GIVEN_FACTORS_SQL, ["user_id", "rank"]),
        (R.average_precision_at_k, S.AVERAGE_PRECISION_AT_K_SQL, ["user_id"]),
        (R.recommendation_hits, S.RECOMMENDATION_HITS_SQL, UM),
        (R.cosine_to_probe, S.COSINE_TO_PROBE_SQL, ["movie_id"]),
        (R.similar_movies, S.SIMILAR_MOVIES_SQL, ["probe_id", "rank"]),
    ],
)
def test_matches_check_sql(spark, request, which, job, sql, key):
    source = request.getfixturevalue(which)
    assert_same_rows(job(spark, source), source, sql, key)


def test_approx_distinct_raters_within_bounds(spark, odd):
    from pyspark.sql import functions as F

    from vellum.sources.ratings import valid_events

    est = R.approx_distinct_raters(spark, odd)
    exact = valid_events(R.events(spark, odd)).groupBy("movie_id").agg(F.countDistinct("user_id").alias("exact"))
    rows = est.join(exact, "movie_id", "full").collect()
    assert all(r["raters"] is not None and r["exact"] is not None for r in rows)
    errs = [abs(r["raters"] - r["exact"]) / r["exact"] for r in rows]
    assert max(errs) <= 0.25
    assert sum(e <= 0.10 for e in errs) >= 0.95 * len(errs)


def test_catalog_unknown_genre_position_fails(spark):
    from vellum.sources.catalog import decoded_catalog

    # A made-up catalog line with a flag set beyond the dictionary.
    cat = spark.createDataFrame([(1, "A (1990)", "0|0|1")], "movie_id bigint, title string, genre_flags string")
    genres = spark.createDataFrame([("x", 0), ("y", 1)], "genre string, genre_index int")
    with pytest.raises(Exception):
        decoded_catalog(cat, genres).collect()


def test_catalog_short_and_empty_flags(spark):
    from vellum.sources.catalog import decoded_catalog

    cat = spark.createDataFrame(
        [(1, " T ", "1|0"), (2, "U", "0|0|0"), (1, " T ", "1|0")], "movie_id bigint, title string, genre_flags string"
    )
    genres = spark.createDataFrame([("x", 0), ("y", 1), ("z", 2), ("", None)], "genre string, genre_index int")
    rows = {r["movie_id"]: (r["title"], r["genres"]) for r in decoded_catalog(cat, genres).collect()}
    assert rows == {1: (" T ", ["x"]), 2: ("U", [])}


def test_approx_similar_movies_quality(spark, odd):
    import numpy as np

    vecs = {r["id"]: np.array(r["features"]) for r in R.genre_vectors(spark, odd).collect()}
    ids = sorted(i for i, v in vecs.items() if np.linalg.norm(v) > 0)
    unit = {i: vecs[i] / np.linalg.norm(vecs[i]) for i in ids}
    got = {}
    for r in R.approx_similar_movies(spark, odd).collect():
        got.setdefault(r["movie_id"], []).append(r)
    assert set(got) == set(ids)
    good = 0
    for i in ids:
        rows = sorted(got[i], key=lambda r: r["rank"])
        for r in rows:
            assert r["neighbor_id"] != i
            assert abs(r["cosine"] - float(unit[i] @ unit[r["neighbor_id"]])) <= 1e-9
        exact = sorted((float(unit[i] @ unit[j]) for j in ids if j != i), reverse=True)[:10]
        if len(rows) == min(10, len(ids) - 1) and np.mean([r["cosine"] for r in rows]) >= np.mean(exact) - 0.05:
            good += 1
    assert good >= 0.95 * len(ids)


def test_ratings_stored_by_user_stay_in_place(spark, tmp_path):
    rows = spark.range(4000).selectExpr("id % 200 AS user_id", "id AS movie_id", "3.0D AS rating")
    stored = store_by_user(rows, str(tmp_path / "ratings"), 16)
    one = stored.where("user_id = 7")
    assert len(one.collect()) == 20
    # The scan has read the bucket of this user and no other.
    scan = one._jdf.queryExecution().executedPlan().collectLeaves().head()
    bucket = rows.where("pmod(hash(user_id), 16) = pmod(hash(7L), 16)").count()
    assert scan.metrics().apply("numOutputRows").value() == bucket < 1000

    users = spark.range(200).selectExpr("id AS user_id", "id * 2 AS taste")
    by_user = stored.join(users.hint("shuffle_merge"), "user_id").groupBy("user_id").agg({"taste": "sum"})
    plan = by_user._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Exchange" not in plan[plan.index("FileScan") - 200 : plan.index("FileScan")]
    assert {r[0]: r[1] for r in by_user.collect()} == {u: 40 * u for u in range(200)}
