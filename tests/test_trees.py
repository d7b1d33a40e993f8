import numpy as np
import pytest
from pyspark.sql import functions as F

from vellum.operators.trees import classes_by_depth, fit_tree, predict_tree, store_nodes


@pytest.mark.parametrize("impurity", ["entropy", "gini"])
def test_a_deep_tree_holds_the_shallower_ones(spark, tmp_path, impurity):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(600, 4)).round(1)
    y = ((x[:, 0] * x[:, 1] > 0) ^ (rng.random(600) < 0.1)).astype(float)
    df = spark.createDataFrame([(i, v.tolist(), float(t)) for i, (v, t) in enumerate(zip(x, y))], "id int, features array<double>, label double")
    depths = [1, 3, 6, 12]
    nodes = store_nodes(fit_tree(df, impurity, 12), f"{tmp_path}/model", spark)
    got = {r.id: r.c for r in df.select("id", classes_by_depth(F.col("features"), nodes, depths, spark).alias("c")).collect()}
    for i, depth in enumerate(depths):
        alone = {r.id: r.prediction for r in predict_tree(fit_tree(df, impurity, depth), df).collect()}
        assert alone == {key: c[i] for key, c in got.items()}, depth
