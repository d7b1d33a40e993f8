"""Jobs over tiny made-up inputs: one record, one class, few movies, one image."""

import datetime as dt
import struct
import tempfile
import zlib

import numpy as np
import pytest

from vellum.plans import classification as C
from vellum.plans import faces as FA
from vellum.plans import recommendation as R


def _png(px):
    h, w, c = px.shape
    raw = b"".join(b"\x00" + px[y].tobytes() for y in range(h))

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    header = struct.pack(">IIBBBBB", w, h, 8, {1: 0, 3: 2}[c], 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")


@pytest.fixture(scope="module")
def tiny(spark):
    folder = tempfile.mkdtemp(prefix="vellum-tiny-")
    # Made-up rows for this test only.
    header = "\t".join(f'"{n}"' for n in ["url", "urlid", "boilerplate", "alchemy_category"] + [f"f{i}" for i in range(22)] + ["label"])
    record = "\t".join(f'"{v}"' for v in ["http://a.example", "1", "{}", "news"] + ["0.5"] * 22 + ["1"])
    spark.createDataFrame([("a.tsv", 1, header), ("a.tsv", 2, record)], "source_file string, line_no bigint, line string").write.parquet(
        f"{folder}/page_lines.parquet"
    )
    t = dt.datetime(2024, 5, 1, 12, 0, 0)
    ratings = [
        (1, 10, 4.0, t, t), (1, 11, 2.0, t, t), (2, 10, 5.0, t, t), (2, 12, None, t, t), (3, None, 3.0, t, t),
        (3, 11, 9.0, t, t), (4, 99, 3.0, t, t),
    ]
    spark.createDataFrame(
        ratings, "user_id bigint, movie_id bigint, rating double, rated_at timestamp, loaded_at timestamp"
    ).write.parquet(f"{folder}/user_ratings.parquet")
    catalog = [(10, "A (1990)", "", "", "", "1|0|0"), (11, "B (1991)", "", "", "", "0|1"), (12, "C (1992)", "", "", "", "0|0|0")]
    spark.createDataFrame(
        catalog, "movie_id bigint, title string, release_date string, video_release_date string, info_url string, genre_flags string"
    ).write.parquet(f"{folder}/movie_catalog.parquet")
    spark.createDataFrame([("x", 0), ("y", 1), ("z", 2), ("", None)], "genre string, genre_index int").write.parquet(
        f"{folder}/genre_codes.parquet"
    )
    px = np.arange(12 * 10 * 3, dtype=np.uint8).reshape(12, 10, 3)
    spark.createDataFrame(
        [("faces/b/P/P_0001.png", t, 1, _png(px)), ("faces/b/P/notes.txt", t, 5, b"hello")],
        "file_path string, modified_at timestamp, size_bytes bigint, content binary",
    ).write.parquet(f"{folder}/face_files.parquet")
    return folder


@pytest.mark.parametrize(
    "job",
    [
        C.parse_page_records, C.standardize_features, C.column_summary, C.logistic_sgd, C.naive_bayes_fit,
        C.class_auc_metrics, C.approx_score_auc, C.sweep_step_size, C.compare_classifiers, C.tree_depth_sweep,
    ],
)
def test_classification_on_one_record(spark, tiny, job):
    rows = job(spark, tiny).collect()
    assert rows


@pytest.mark.parametrize(
    "job",
    [
        R.clean_ratings, R.load_movie_catalog, R.genre_taste_factors, R.recommend_top_k_given_factors,
        R.average_precision_at_k, R.similar_movies, R.approx_similar_movies, R.top_rated_titles,
        R.upsert_rating_batches,
    ],
)
def test_rating_jobs_on_few_rows(spark, tiny, job):
    job(spark, tiny).collect()


def test_clean_ratings_on_few_rows(spark, tiny):
    rows = {(r["user_id"], r["movie_id"]): r["rating"] for r in R.clean_ratings(spark, tiny).collect()}
    assert rows == {(1, 10): 4.0, (1, 11): 2.0, (2, 10): 5.0, (4, 99): 3.0}


def test_faces_on_one_image(spark, tiny):
    row = FA.reduce_face_images(spark, tiny).first()
    assert (row["n_files"], row["n_images"], row["n_rejected"], row["n_components"]) == (2, 1, 1, 0)
