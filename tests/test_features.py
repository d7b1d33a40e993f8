import math

from pyspark.sql import functions as F

from vellum.operators import features as feat


def _vectors(spark, rows):
    return spark.createDataFrame([(i, [float(v) for v in r]) for i, r in enumerate(rows)], "id int, features array<double>")


def test_clamp_negative(spark):
    df = _vectors(spark, [[0.5, 0.0, -2.0]])
    assert df.select(feat.clamp_negative(F.col("features"))).first()[0] == [0.5, 0.0, 0.0]


def test_standardize_known_case(spark):
    out = feat.standardize(_vectors(spark, [[1, 5], [2, 5], [3, 5]])).orderBy("id").collect()
    assert [r["features"] for r in out] == [[-1.0, 0.0], [0.0, 0.0], [1.0, 0.0]]


def test_standardize_single_row_gives_zeros(spark):
    out = feat.standardize(_vectors(spark, [[4.0, -1.0]])).first()
    assert out["features"] == [0.0, 0.0]


def test_center_sums_to_zero(spark):
    out = feat.center(_vectors(spark, [[1, 2], [3, 8], [5, 5]])).collect()
    for j in range(2):
        assert abs(sum(r["features"][j] for r in out)) < 1e-12


def test_column_summary_known_case(spark):
    row = feat.column_summary(_vectors(spark, [[0.0], [4.0], [-1.0]])).first()
    assert row["n"] == 3 and row["mean"] == 1.0 and abs(row["variance"] - 7.0) < 1e-12
    assert row["l1"] == 5.0 and abs(row["l2"] - math.sqrt(17)) < 1e-12 and row["nonzeros"] == 2
    assert row["min"] == -1.0 and row["max"] == 4.0


def test_column_summary_single_row_variance_is_null(spark):
    assert feat.column_summary(_vectors(spark, [[2.0]])).first()["variance"] is None


def test_one_hot_full_block_and_unseen_category(spark):
    known = feat.category_numbering(spark.createDataFrame([("a",), ("b",), ("c",)], "category string"))
    df = spark.createDataFrame([([0.5], "b"), ([1.0], "zzz")], "features array<double>, category string")
    hot = feat.one_hot_append(F.col("features"), F.col("category_index"), 3)
    out = {r["category"]: r["f"] for r in feat.index_categories(df, known).withColumn("f", hot).collect()}
    assert out == {"b": [0.5, 0.0, 1.0, 0.0], "zzz": [1.0, 0.0, 0.0, 0.0]}


def test_category_numbering_orders_by_bytes(spark):
    df = spark.createDataFrame([("b",), ("B",), ("?",), ("b",), ("é",)], "category string")
    rows = {r["category"]: (r["category_index"], r["n_records"]) for r in feat.category_numbering(df).collect()}
    assert rows == {"?": (0, 1), "B": (1, 1), "b": (2, 2), "é": (3, 1)}


def test_many_categories_are_numbered_in_order(spark):
    df = spark.range(200_000).selectExpr("concat('c', id) AS category").union(spark.range(3).selectExpr("'c7'"))
    numbered = feat.category_numbering(df).collect()
    names = [r.category for r in sorted(numbered, key=lambda r: r.category_index)]
    assert names == sorted(f"c{i}" for i in range(200_000))
    assert [r.category_index for r in numbered if r.n_records == 4] == [names.index("c7")]
