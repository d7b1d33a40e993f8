import os
import tempfile

import pytest
from pyspark.sql import functions as F

from vellum.session import read_table
from vellum.sources.ratings import clean_ratings
from vellum.streaming import ratings as st

COLS = ["user_id", "movie_id", "rating", "rated_at"]


@pytest.fixture(scope="module")
def events(spark, odd):
    return read_table(spark, odd, "user_ratings")


def _landing_parts(spark, events, parts):
    loads = sorted(r["loaded_at"] for r in events.select("loaded_at").distinct().collect())
    step = len(loads) // parts + 1
    return [loads[i * step : (i + 1) * step] for i in range(parts)]


def _write_part(events, landing, loads, name):
    part = events.where(F.col("loaded_at").isin(loads))
    part.coalesce(1).write.parquet(f"{landing}/{name}")


def test_latest_ratings_stream_survives_restarts(spark, events):
    base = tempfile.mkdtemp(prefix="vellum-stream-")
    landing, ckpt, out = f"{base}/landing", f"{base}/ckpt", f"{base}/out"
    parts = _landing_parts(spark, events, 3)
    for i, loads in enumerate(parts):
        _write_part(events, landing, loads, f"part={i}")
        # Every round starts a new query from the same checkpoint, as after a stop.
        st.run_to_end(st.start_latest_ratings(st.event_stream(spark, landing), ckpt, out))
    got = st.latest_ratings_table(spark, out)
    expect = clean_ratings(events).select(*COLS)
    assert got.count() == expect.count()
    assert got.select(*COLS).exceptAll(expect).count() == 0


def test_movie_stats_stream_survives_restarts(spark, events):
    base = tempfile.mkdtemp(prefix="vellum-stream-")
    landing, ckpt, out = f"{base}/landing", f"{base}/ckpt", f"{base}/out"
    for i, loads in enumerate(_landing_parts(spark, events, 2)):
        _write_part(events, landing, loads, f"part={i}")
        st.run_to_end(st.start_latest_ratings(st.event_stream(spark, landing), ckpt, out))
    # An attempt at the first batch that was cut off after a few rows changes nothing.
    first = spark.read.parquet(f"{out}/changes/batch_id=0").drop("attempt")
    first.limit(3).write.parquet(f"{out}/changes/batch_id=0/attempt=0")
    got = {r["movie_id"]: (r["n_ratings"], r["mean_rating"]) for r in st.movie_rating_stats_table(spark, out).collect()}
    expect = clean_ratings(events).groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("m"))
    exp = {r["movie_id"]: (r["n"], r["m"]) for r in expect.collect()}
    assert set(got) == set(exp)
    for k, (n, m) in exp.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(m, rel=1e-12)


def test_merge_batches_resumes_without_duplicates(spark, events):
    base = tempfile.mkdtemp(prefix="vellum-merge-")
    once = st.merge_rating_batches(events, f"{base}/once").collect()
    table = f"{base}/steps"
    st.merge_rating_batches(events, table, batches_per_commit=40, max_commits=2)
    # An interrupted commit: a table version written without its manifest entry.
    events.limit(3).select("user_id", "movie_id", "rating", "rated_at", F.col("loaded_at").alias("last_loaded_at")).write.parquet(
        f"{table}/versions/v=3/attempt=interrupted"
    )
    # A manifest that was cut off before it held anything.
    os.makedirs(f"{table}/manifest/version=3/attempt=interrupted/_temporary")
    st.merge_rating_batches(events, table, batches_per_commit=40, max_commits=3)
    final = st.merge_rating_batches(events, table, batches_per_commit=500)
    rows = final.collect()
    assert len(rows) == len({(r["user_id"], r["movie_id"]) for r in rows})
    assert sorted(rows) == sorted(once)
    again = st.merge_rating_batches(events, table).collect()
    assert sorted(again) == sorted(once)


def test_merge_keeps_earliest_load_of_equal_rows(spark):
    # Made-up events: the same rating delivered in two load batches, then an older late row.
    rows = [
        (1, 5, 4.0, "2024-01-02 10:00:00", "2024-01-03 02:00:00"),
        (1, 5, 4.0, "2024-01-02 10:00:00", "2024-01-04 02:00:00"),
        (1, 5, 2.0, "2024-01-01 10:00:00", "2024-01-05 02:00:00"),
        (1, 6, 9.0, "2024-01-01 10:00:00", "2024-01-05 02:00:00"),
    ]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, rated_at string, loaded_at string").select(
        "user_id", "movie_id", "rating", F.to_timestamp("rated_at").alias("rated_at"), F.to_timestamp("loaded_at").alias("loaded_at")
    )
    out = st.merge_rating_batches(df, tempfile.mkdtemp(prefix="vellum-merge-") + "/t", batches_per_commit=1).collect()
    assert len(out) == 1
    assert out[0]["rating"] == 4.0 and str(out[0]["last_loaded_at"]) == "2024-01-03 02:00:00"
