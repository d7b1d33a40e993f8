import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from test_linear import numpy_descent
from vellum.plans import classification as C
from vellum.plans import faces as FA
from vellum.plans import recommendation as R
from vellum.session import latest_run


def test_explicit_factors_invariants(spark, sf0001):
    table = R.als_explicit_factors(spark, sf0001)
    clean = R.clean(spark, sf0001)
    rows = table.collect()
    keys = [(r["kind"], r["id"]) for r in rows]
    assert len(keys) == len(set(keys))
    assert {k for k in keys if k[0] == "user"} == {("user", r["user_id"]) for r in clean.select("user_id").distinct().collect()}
    assert {k for k in keys if k[0] == "movie"} == {("movie", r["movie_id"]) for r in clean.select("movie_id").distinct().collect()}
    assert all(len(r["features"]) == 50 and not any(math.isnan(x) for x in r["features"]) for r in rows)
    err = R.als_training_error(spark, sf0001).first()
    var = clean.agg(F.var_pop("rating")).first()[0]
    assert err["n_pairs"] == clean.count() and err["mse"] < var


def test_implicit_factors_rank_rated_movies_higher(spark, sf0001):
    table = R.als_implicit_factors(spark, sf0001)
    users = {r["id"]: np.array(r["features"]) for r in table.where("kind = 'user'").collect()}
    movies = {r["id"]: np.array(r["features"]) for r in table.where("kind = 'movie'").collect()}
    ids = sorted(movies)
    mat = np.array([movies[i] for i in ids])
    rated = {}
    for r in R.clean(spark, sf0001).select("user_id", "movie_id").collect():
        rated.setdefault(r["user_id"], []).append(ids.index(r["movie_id"]))
    eligible = [u for u, ms in rated.items() if len(ms) >= 5]
    better = sum(1 for u in eligible if (mat[rated[u]] @ users[u]).mean() > (mat @ users[u]).mean())
    assert eligible and better >= 0.7 * len(eligible)


def test_recommend_for_user_checks(spark, sf0001):
    recs = R.recommend_for_user(spark, sf0001).collect()
    n_catalog = R.titles(spark, sf0001).count()
    by_user = {}
    for r in recs:
        by_user.setdefault(r["user_id"], []).append(r)
    for rows in by_user.values():
        rows.sort(key=lambda r: r["rank"])
        assert len(rows) == min(10, n_catalog)
        assert len({r["movie_id"] for r in rows}) == len(rows)
        assert all(a["score"] >= b["score"] - 1e-9 for a, b in zip(rows, rows[1:]))


def test_tree_fit_checks(spark, sf0001):
    preds = C.decision_tree_fit(spark, sf0001)
    rows = preds.collect()
    acc = sum(r["prediction"] == r["label"] for r in rows) / len(rows)
    majority = max(sum(r["label"] == 1.0 for r in rows), sum(r["label"] == 0.0 for r in rows)) / len(rows)
    assert acc >= majority
    recs = C.records(spark, sf0001).join(preds.select("source_file", "line_no", "prediction"), ["source_file", "line_no"])
    per_vector = recs.groupBy("features").agg(F.countDistinct("prediction").alias("k"))
    assert per_vector.where("k > 1").count() == 0


def test_tree_sweep_checks(spark, sf0001):
    rows = C.tree_depth_sweep(spark, sf0001).collect()
    assert len(rows) == 14
    for r in rows:
        assert all(0.0 <= r[c] <= 1.0 for c in ("accuracy", "area_under_pr", "area_under_roc"))
    for imp in ("entropy", "gini"):
        accs = [r["accuracy"] for r in sorted((r for r in rows if r["impurity"] == imp), key=lambda r: r["depth"])]
        assert all(b >= a - 1e-12 for a, b in zip(accs, accs[1:]))


def test_compare_classifiers_agrees_with_single_jobs(spark, sf0001):
    cmp = {r["model"]: r for r in C.compare_classifiers(spark, sf0001).collect()}
    acc = {r["model"]: r["accuracy"] for r in C.classifier_accuracy(spark, sf0001).collect()}
    lr = C.class_auc_metrics(spark, sf0001).first()
    assert set(cmp) == {"lr", "svm", "nb", "dt"}
    for m in ("lr", "svm", "nb"):
        assert cmp[m]["accuracy"] == pytest.approx(acc[m], rel=1e-12)
    assert cmp["lr"]["area_under_roc"] == pytest.approx(lr["area_under_roc"], rel=1e-12)


def test_metric_report_format(spark, sf0001):
    rows = {r["param"]: r["line"] for r in C.metric_report(spark, sf0001).collect()}
    assert set(rows) == {"0.001", "0.01", "0.1", "1.0", "10.0"}
    for p, line in rows.items():
        assert re.fullmatch(re.escape(p) + r",pr=\d+\.\d\d%,auc=\d+\.\d\d%", line)


def _near(x, centers):
    return ((np.stack(x)[:, None] - np.array(centers)) ** 2).sum(axis=2)


def test_reduce_face_images_shapes(spark, sf0001):
    row = FA.reduce_face_images(spark, sf0001).first()
    decoded = FA.decode_face_images(spark, sf0001).count()
    assert row["n_images"] == decoded and row["n_files"] == row["n_images"] + row["n_rejected"]
    assert row["n_cols"] == 2500 and row["projection_rows"] == row["u_rows"] == decoded
    assert 1 <= row["n_components"] <= 10


def test_holdout_average_precision_excludes_training_movies(spark, sf0001):
    from vellum.session import latest_run

    result = R.holdout_average_precision(spark, sf0001).collect()
    assert result and all(0.0 <= r["ap"] <= 1.0 and r["n_heldout"] >= 1 for r in result)
    out = latest_run(spark, "holdout_average_precision", sf0001)
    split = spark.read.parquet(f"{out}/split")
    recs = spark.read.parquet(f"{out}/recommendations")
    train = split.where("split = 'train'").select("user_id", "movie_id")
    assert recs.join(train, ["user_id", "movie_id"]).count() == 0
    assert recs.groupBy("user_id").count().where("count > 10").count() == 0


def test_score_curve_areas_beside_class_areas(spark, sf0001):
    rows = {(r["model"], r["features"]): r for r in C.score_curve_areas(spark, sf0001).collect()}
    assert set(rows) == {("lr", "raw"), ("lr", "standardized"), ("svm", "raw"), ("svm", "standardized"), ("dt", "raw")}
    tree, lr = rows["dt", "raw"], rows["lr", "raw"]
    assert tree["score_area_under_roc"] >= tree["area_under_roc"]
    single = C.class_auc_metrics(spark, sf0001).first()
    assert lr["area_under_pr"] == pytest.approx(single["area_under_pr"], rel=1e-12)
    approx = C.approx_score_auc(spark, sf0001).first()["area_under_roc"]
    assert rows["lr", "standardized"]["score_area_under_roc"] == pytest.approx(approx, abs=0.005)


def test_unlabeled_pages_are_scored_like_labeled_ones(spark, tmp_path):
    def line(url_id, category, x, label):
        # Made-up page records.
        return "\t".join(f'"{v}"' for v in ["http://a", url_id, "{}", category, x, *["?"] * 20, 1, label])

    labeled = [(i, "ab"[i % 2], (i % 5) - 1.5, int(i % 5 > 2)) for i in range(40)]
    unlabeled = [(100, "a", 9.0, "?"), (100, "a", 9.0, "?"), (101, "new", -9.0, "?")]
    lines = [("f", i, line(*r)) for i, r in enumerate(labeled + unlabeled)] + [("f", 99, line(7, "a", "x", "?"))]
    spark.createDataFrame(lines, "source_file string, line_no bigint, line string").write.parquet(f"{tmp_path}/page_lines.parquet")
    got = {r["line_no"]: r for r in C.classify_unlabeled_pages(spark, str(tmp_path)).collect()}

    x = np.zeros((43, 24))
    for i, (_, category, value, _) in enumerate(labeled + unlabeled):
        x[i, 0], x[i, 21] = value, 1.0
        if category in "ab":
            x[i, 22 + "ab".index(category)] = 1.0
    y = np.array([r[3] for r in labeled], dtype=float)
    std = x[:40].std(axis=0, ddof=1)
    z = (x - x[:40].mean(axis=0)) * np.divide(1.0, std, out=np.zeros_like(std), where=std > 0)
    w = numpy_descent(z[:40], y, C.LOGISTIC)
    assert set(got) == {40, 41, 42}
    for i in got:
        assert got[i]["score"] == pytest.approx(1 / (1 + math.exp(-z[i] @ w)), rel=1e-9)
        assert got[i]["prediction"] == float(z[i] @ w > 0)
    assert [got[i]["url_id"] for i in (40, 41, 42)] == [100, 100, 101]


def test_tuned_rating_model(spark, sf0001):
    from vellum.session import latest_run

    rows = R.tune_rating_model(spark, sf0001).collect()
    assert {(r["rank"], r["reg_param"]) for r in rows} == {(k, g) for k in (10, 50) for g in (0.01, 0.1, 1.0)}
    (best,) = [r for r in rows if r["best"]]
    assert best["mse"] == min(r["mse"] for r in rows)
    split = R.split_pairs(R.clean(spark, sf0001)).toPandas()
    train, test = split[split["split"] == "train"], split[split["split"] == "test"]
    scored = test[test["user_id"].isin(train["user_id"]) & test["movie_id"].isin(train["movie_id"])]
    plain = ((scored["rating"] - train["rating"].mean()) ** 2).mean()
    for r in rows:
        assert (r["n_train"], r["n_scored"]) == (len(train), len(scored))
        assert r["mean_mse"] == pytest.approx(plain, rel=1e-9)
    users = spark.read.parquet(f"{latest_run(spark, 'tune_rating_model', sf0001)}/user_factors")
    assert users.count() == split["user_id"].nunique() and len(users.first()["features"]) == best["rank"]


def test_face_matches_are_the_nearest_other_pictures(spark, sf0001):
    got = {r["file_path"]: r for r in FA.match_faces(spark, sf0001).collect()}
    at = {r["file_path"]: np.array(r["projection"]) for r in FA.face_projection(spark, sf0001).collect()}
    files = {r["file_path"]: r for r in spark.read.parquet(f"{sf0001}/face_files.parquet").collect()}
    person = {r["file_path"]: r["person"] for r in FA.scan_face_files(spark, sf0001).collect()}
    assert set(got) == set(at)
    for path, r in got.items():
        others = [p for p in at if files[p]["content"] != files[path]["content"]]
        assert r["match_path"] in others
        assert r["distance"] == pytest.approx(np.linalg.norm(at[path] - at[r["match_path"]]), rel=1e-6, abs=1e-6)
        assert r["distance"] <= min(np.linalg.norm(at[path] - at[p]) for p in others) * (1 + 1e-6) + 1e-6
        assert (r["person"], r["match_person"]) == (person[path], person[r["match_path"]])
        assert r["same_person"] == (r["person"] == r["match_person"])
