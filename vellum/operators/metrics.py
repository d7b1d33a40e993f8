"""Evaluation of binary classifiers.

Class-based metrics need only four confusion counts per model, which one aggregation
computes for any number of models at once.  Areas under the curves of 0/1 predictions
follow from them in closed form (a single-threshold ROC and PR curve):

* ``area_under_roc = (TPR + TNR) / 2``
* ``area_under_pr = r p + (1 - r)(p + pi) / 2`` with recall ``r``, precision ``p`` of the
  predicted positives (``p = pi`` when nothing is predicted positive) and positive rate ``pi``.

When every label is 1 both areas are 1.0; when every label is 0 both are 0.0.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.session import checkpoint


def _counts(pred: Column, label: Column) -> list[Column]:
    return [
        F.count(F.when((pred == 1.0) & (label == 1.0), 1)),
        F.count(F.when((pred == 1.0) & (label != 1.0), 1)),
        F.count(F.when((pred != 1.0) & (label == 1.0), 1)),
        F.count(F.when((pred != 1.0) & (label != 1.0), 1)),
    ]


def metrics_from_counts(counts: DataFrame) -> DataFrame:
    """Add accuracy and both areas to a table with ``tp, fp, fn, tn`` columns."""
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    pos, neg = tp + fn, fp + tn
    tpr = F.try_divide(tp, pos)
    tnr = F.try_divide(tn, neg)
    pi = F.try_divide(pos, n)
    precision = F.when(tp + fp > 0, tp / (tp + fp)).otherwise(pi)
    roc = F.when(neg == 0, F.lit(1.0)).when(pos == 0, F.lit(0.0)).otherwise((tpr + tnr) / 2.0)
    pr = (
        F.when(neg == 0, F.lit(1.0))
        .when(pos == 0, F.lit(0.0))
        .otherwise(tpr * precision + (F.lit(1.0) - tpr) * (precision + pi) / 2.0)
    )
    return counts.select(
        "*",
        F.try_divide(tp + tn, n).alias("accuracy"),
        F.when(n > 0, pr).alias("area_under_pr"),
        F.when(n > 0, roc).alias("area_under_roc"),
    )


def class_metrics(scored: DataFrame, models: dict[str, Column], label: str = "label") -> DataFrame:
    """Metrics of several 0/1 prediction columns over one table, in a single pass.

    ``models`` maps a model name to its prediction expression over ``scored``.  Returns
    one row per model: ``model, tp, fp, fn, tn, accuracy, area_under_pr, area_under_roc``.
    """
    y = F.col(label)
    aggs = []
    for k, pred in enumerate(models.values()):
        aggs.extend(c.alias(f"m{k}_{name}") for c, name in zip(_counts(pred, y), ("tp", "fp", "fn", "tn")))
    wide = scored.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("model"),
                *[F.col(f"m{k}_{c}").alias(c) for c in ("tp", "fp", "fn", "tn")],
            )
            for k, name in enumerate(models)
        ]
    )
    return metrics_from_counts(wide.select(F.inline(rows)))


def approx_auc(scored: DataFrame, score: str = "score", label: str = "label", bins: int = 2000) -> DataFrame:
    """Area under the ROC curve of continuous scores, approximated through score quantiles.

    Scores are cut at approximate quantiles (one sketch pass), positives and negatives are
    counted per bin (one aggregation with map-side combine), and the bins are combined as
    in the Mann-Whitney statistic, with pairs inside one bin counting half.  Equal scores
    always share a bin, so ties are exact; the error is bounded by the pair mass that
    lands in a shared bin, about ``1 / bins``.  Returns ``n_records, area_under_roc``.
    """
    probs = [i / bins for i in range(1, bins)]
    edges = scored.approxQuantile(score, probs, 1.0 / (4 * bins)) if probs else []
    splits = sorted(set(float(e) for e in edges if e == e))
    splits = [float("-inf")] + splits + [float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol=score, outputCol="bin", handleInvalid="keep").transform(
        scored.select(F.col(score).cast("double").alias(score), F.col(label).cast("double").alias("y"))
    )
    per_bin = bucketed.groupBy("bin").agg(
        F.count(F.when(F.col("y") == 1.0, 1)).alias("p"), F.count(F.when(F.col("y") != 1.0, 1)).alias("q")
    )
    # Negatives strictly below each bin: a running sum over at most `bins + 1` rows.
    w = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_bin.withColumn("below", F.coalesce(F.sum("q").over(w), F.lit(0)))
    return ranked.agg(
        (F.sum("p") + F.sum("q")).alias("n_records"),
        F.try_divide(
            F.sum(F.col("p") * (F.col("below") + F.col("q") / 2.0)), F.sum("p").cast("double") * F.sum("q")
        ).alias("area_under_roc"),
    )


def score_curves(scored: DataFrame, models: dict[str, Column], label: str = "label") -> DataFrame:
    """Exact areas under the curves of continuous scores: ``model, score_area_under_pr, score_area_under_roc``.

    The ROC area is the chance that a random positive outscores a random negative, ties
    counting half.  The PR area lies under straight lines between the points of predicting 1
    from each distinct score upwards, starting at recall 0 with the precision of the first.
    With label 1 alone both are 1.0, with label 0 alone both are 0.0.

    Labels are counted for each distinct score, and the counts are summed from the highest
    score down: ranges of scores are summed in parallel, each from the total of those above.
    """
    rows = F.array(*[F.struct(F.lit(m).alias("model"), s.cast("double").alias("score")) for m, s in models.items()])
    per_score = (
        scored.select(F.inline(rows), F.col(label).alias("y"))
        .groupBy("model", "score")
        .agg(F.count(F.when(F.col("y") == 1.0, 1)).alias("p"), F.count(F.when(F.col("y") != 1.0, 1)).alias("q"))
    )
    # The range of a row must not change when a task runs again, hence the checkpoint.
    ranged = checkpoint(per_score.repartitionByRange("model", F.desc("score")).withColumn("part", F.spark_partition_id()))
    # One row for each model and range of scores.
    above = Window.partitionBy("model").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("model")
    totals = ranged.groupBy("model", "part").agg(F.sum("p").alias("sp"), F.sum("q").alias("sq")).select(
        "model", "part",
        *[F.coalesce(F.sum(c).over(above), F.lit(0)).alias(f"{c}_above") for c in ("sp", "sq")],
        F.sum("sp").over(whole).alias("pos"), F.sum("sq").over(whole).alias("neg"),
    )
    before = Window.partitionBy("model", "part").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    tp, fp = (F.col(f"s{c}_above") + F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("p", "q"))
    steps = ranged.join(F.broadcast(totals), ["model", "part"]).withColumns({"tp": tp, "fp": fp})
    precision = (F.col("tp") + F.col("p")) / (F.col("tp") + F.col("p") + F.col("fp") + F.col("q"))
    last = F.coalesce(F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")), precision)
    areas = steps.groupBy("model").agg(
        F.first("pos").alias("pos"), F.first("neg").alias("neg"),
        F.sum(F.col("p") * (precision + last) / 2.0).alias("pr"),
        F.sum(F.col("q") * (F.col("tp") + F.col("p") / 2.0)).alias("roc"),
    )

    def area(value: Column) -> Column:
        return F.when(F.col("neg") == 0, F.lit(1.0)).when(F.col("pos") == 0, F.lit(0.0)).otherwise(value)

    return areas.select(
        "model",
        area(F.try_divide(F.col("pr"), F.col("pos"))).alias("score_area_under_pr"),
        area(F.try_divide(F.col("roc"), F.col("pos").cast("double") * F.col("neg"))).alias("score_area_under_roc"),
    )
