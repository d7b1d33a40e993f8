"""Classification trees on continuous features (Spark's distributed tree learner).

Split candidates come from at most ``max_bins`` quantile bins per feature; each tree level
is one pass that aggregates label statistics per (node, feature, bin).
"""

from __future__ import annotations

import sys
from dataclasses import astuple, dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Executors need no installed copy of this package to run its functions.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

IMPURITIES = ("entropy", "gini")


def as_ml_input(df: DataFrame, features: str = "features", label: str = "label") -> DataFrame:
    """Add the vector column Spark's learners read (``_vec``) next to the array features."""
    return df.withColumn("_vec", array_to_vector(F.col(features))).withColumn("_label", F.col(label).cast("double"))


def tree_learner(impurity: str = "entropy", max_depth: int = 5, max_bins: int = 32, seed: int = 42):
    if impurity not in IMPURITIES:
        raise ValueError(f"impurity must be one of {IMPURITIES}")
    return DecisionTreeClassifier(
        featuresCol="_vec",
        labelCol="_label",
        predictionCol="prediction",
        rawPredictionCol="_raw",
        probabilityCol="_prob",
        impurity=impurity,
        maxDepth=max_depth,
        maxBins=max_bins,
        seed=seed,
        cacheNodeIds=max_depth > 10,
        checkpointInterval=10,
    )


def fit_tree(df: DataFrame, impurity: str = "entropy", max_depth: int = 5, max_bins: int = 32, seed: int = 42,
             features: str = "features", label: str = "label") -> DecisionTreeClassificationModel:
    return tree_learner(impurity, max_depth, max_bins, seed).fit(as_ml_input(df, features, label))


@dataclass(frozen=True)
class TreeNodes:
    """The nodes of a tree by number; the root is 0, and leaves have the child -1."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    prediction: np.ndarray

    def predict_depths(self, x: np.ndarray, depths: list[int]) -> np.ndarray:
        """The class of every row of ``x`` in the trees cut at each depth."""
        at, out = np.zeros(len(x), dtype=np.int64), np.empty((len(x), len(depths)))
        for depth in range(max(depths) + 1):
            for i, wanted in enumerate(depths):
                if wanted == depth:
                    out[:, i] = self.prediction[at]
            goes_left = x[np.arange(len(x)), np.maximum(self.feature[at], 0)] <= self.threshold[at]
            at = np.where(self.left[at] < 0, at, np.where(goes_left, self.left[at], self.right[at]))
        return out


def store_nodes(model: DecisionTreeClassificationModel, folder: str, spark: SparkSession) -> TreeNodes:
    """Write the model to a new folder and read its nodes."""
    model.write().save(folder)
    threshold = F.coalesce(F.get("split.leftCategoriesOrThreshold", 0), F.lit(0.0))
    rows = spark.read.parquet(f"{folder}/data").select("id", "split.featureIndex", threshold, "leftChild", "rightChild", "prediction").toArrow()
    columns = [c.to_numpy() for c in rows.columns]
    order = np.argsort(columns[0])
    return TreeNodes(*(c[order] for c in columns[1:]))


def classes_by_depth(features: Column, nodes: TreeNodes, depths: list[int], spark: SparkSession) -> Column:
    """Array of the classes that trees of the given depths would predict.

    A tree grows from the root down, and a node's split does not depend on the depth allowed
    below it.  So the nodes of one deep tree hold every shallower tree.
    """
    shared = spark.sparkContext.broadcast(astuple(nodes))

    @F.pandas_udf("array<double>")
    def classes(batch: pd.Series) -> pd.Series:
        return pd.Series(list(TreeNodes(*shared.value).predict_depths(np.stack(batch.to_numpy()), depths)) if len(batch) else [], dtype=object)

    return classes(features)


def predict_tree(model: DecisionTreeClassificationModel, df: DataFrame, features: str = "features",
                 label: str = "label", share: str | None = None) -> DataFrame:
    """``df`` plus a 0/1 ``prediction`` column.

    ``share`` names a further column for the fraction of label 1 among the training records
    in the leaf of the row.
    """
    out = model.transform(as_ml_input(df, features, label))
    if share:
        # A tree trained on label 0 alone knows no second class.
        out = out.withColumn(share, F.coalesce(F.get(vector_to_array("_prob"), 1), F.lit(0.0)))
    return out.drop("_vec", "_label", "_raw", "_prob")
