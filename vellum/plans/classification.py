"""Classification jobs over crawled page records (``page_lines``).

Every job takes ``(spark, source)`` where ``source`` is the folder holding the input
tables, and returns a DataFrame.  Jobs whose purpose is to store something (records and
their quarantine, a tree model, report lines) write under :func:`vellum.session.job_dir`.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.operators import features as feat
from vellum.operators.bayes import fit_naive_bayes
from vellum.operators.linear import (
    LinearSpec, margin, mean_objective, predict_class, score, train_converged, train_linear, train_with_category, weights_table,
)
from vellum.operators.metrics import approx_auc, class_metrics, score_curves
from vellum.operators.split import hash_split
from vellum.operators.trees import classes_by_depth, fit_tree, predict_tree, store_nodes
from vellum.operators.words import train_words
from vellum.session import job_dir, read_table, write_table
from vellum.sources import pages

STEP_SIZES = [0.001, 0.01, 0.1, 1.0, 10.0]
REG_PARAMS = [0.001, 0.01, 0.1, 1.0, 10.0]
ITERATION_COUNTS = [1, 5, 10, 50]
TREE_DEPTHS = [1, 2, 3, 4, 5, 10, 20]

LOGISTIC = LinearSpec("logistic", step=1.0, iterations=10)
# The SVM trainer's customary defaults: step 1.0 with an L2 penalty of 0.01.
SVM = LinearSpec("hinge", step=1.0, iterations=10, penalty="l2", reg=0.01)


# ---------------------------------------------------------------- inputs


def _lines(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "page_lines")


def records(spark: SparkSession, source: str) -> DataFrame:
    """Typed records of every valid line (not persisted)."""
    return pages.parse_records(_lines(spark, source))


def _cached(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def stored_records(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Typed records parsed once, written to ``<out>/records`` and read back.

    Jobs that pass over the records many times (gradient steps, several models) read
    these typed columns instead of re-parsing the raw text lines on every pass.
    """
    classified = _cached(pages.classify_lines(_lines(spark, source)))
    try:
        return write_table(pages.records_from(classified), f"{out}/records")
    finally:
        classified.unpersist()


def _standardized(recs: DataFrame) -> DataFrame:
    return feat.standardize(recs)


# ---------------------------------------------------------------- readers


def split_page_fields(spark: SparkSession, source: str) -> DataFrame:
    """Generic delimited reader: trimmed, tab-split lines with quotes kept."""
    return pages.split_lines(_lines(spark, source)).select("source_file", "line_no", "fields", "n_fields")


def strip_field_quotes(spark: SparkSession, source: str) -> DataFrame:
    """Split lines with every double quote deleted from every field."""
    return pages.unquote(pages.split_lines(_lines(spark, source))).select("source_file", "line_no", "fields")


def parse_page_records(spark: SparkSession, source: str) -> DataFrame:
    """Validate every line, write typed records and a quarantine of bad lines; return the records.

    Tables: ``<job>/records`` and ``<job>/quarantine`` (``source_file, line_no, line,
    reason``).  Every run has a new folder, with the same tables for the same files.
    """
    out = job_dir(spark, "parse_page_records", source)
    classified = _cached(pages.classify_lines(_lines(spark, source)))
    try:
        write_table(pages.rejects_from(classified), f"{out}/quarantine")
        return write_table(pages.records_from(classified), f"{out}/records")
    finally:
        classified.unpersist()


# ---------------------------------------------------------------- feature preparation


def clamp_negative_features(spark: SparkSession, source: str) -> DataFrame:
    recs = records(spark, source)
    return recs.select("source_file", "line_no", "label", feat.clamp_negative(F.col("features")).alias("features"))


def category_index(spark: SparkSession, source: str) -> DataFrame:
    return feat.category_numbering(records(spark, source))


def one_hot_features(spark: SparkSession, source: str) -> DataFrame:
    recs = stored_records(spark, source, job_dir(spark, "one_hot_features", source))
    numbering = feat.category_numbering(recs)
    hot = feat.one_hot_append(F.col("features"), F.col("category_index"), numbering.count())
    return feat.index_categories(recs, numbering).select("source_file", "line_no", "label", hot.alias("features"))


def standardize_features(spark: SparkSession, source: str) -> DataFrame:
    recs = stored_records(spark, source, job_dir(spark, "standardize_features", source))
    return _standardized(recs).select("source_file", "line_no", "label", "features")


def column_summary(spark: SparkSession, source: str) -> DataFrame:
    return feat.column_summary(records(spark, source))


# ---------------------------------------------------------------- linear models


def logistic_sgd(spark: SparkSession, source: str) -> DataFrame:
    """Weights of logistic regression after ten full-batch gradient steps on raw features."""
    (w,) = train_linear(stored_records(spark, source, job_dir(spark, "logistic_sgd", source)), [LOGISTIC])
    return weights_table(spark, w)


def linear_svm_sgd(spark: SparkSession, source: str) -> DataFrame:
    """Weights of a hinge-loss SVM after ten gradient steps with an L2 penalty of 0.01."""
    (w,) = train_linear(stored_records(spark, source, job_dir(spark, "linear_svm_sgd", source)), [SVM])
    return weights_table(spark, w)


def naive_bayes_fit(spark: SparkSession, source: str) -> DataFrame:
    recs = stored_records(spark, source, job_dir(spark, "naive_bayes_fit", source))
    recs = recs.withColumn("features", feat.clamp_negative(F.col("features")))
    return fit_naive_bayes(recs).table(spark)


def regularized_logistic(spark: SparkSession, source: str) -> DataFrame:
    """Weights of L2 and L1 penalised logistic regression on standardized records, per strength."""
    recs = _standardized(stored_records(spark, source, job_dir(spark, "regularized_logistic", source)))
    specs = [LinearSpec("logistic", 1.0, 10, pen, lam) for pen in ("l2", "l1") for lam in REG_PARAMS]
    weights = train_linear(recs, specs)
    rows = [(s.penalty, float(s.reg), j, float(v)) for s, w in zip(specs, weights) for j, v in enumerate(w)]
    return spark.createDataFrame(rows, "penalty string, reg_param double, dim int, weight double")


def predict_labels(spark: SparkSession, source: str) -> DataFrame:
    recs = stored_records(spark, source, job_dir(spark, "predict_labels", source))
    (w,) = train_linear(recs, [LOGISTIC])
    m = margin(F.col("features"), w)
    return recs.select(
        "source_file",
        "line_no",
        "label",
        m.alias("margin"),
        F.when(m > 0, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
    )


def _evaluate(recs: DataFrame, models: dict) -> DataFrame:
    return class_metrics(recs, models)


def classifier_accuracy(spark: SparkSession, source: str) -> DataFrame:
    recs = stored_records(spark, source, job_dir(spark, "classifier_accuracy", source))
    w_lr, w_svm = train_linear(recs, [LOGISTIC, SVM])
    clamped = feat.clamp_negative(F.col("features"))
    nb = fit_naive_bayes(recs.withColumn("features", clamped))
    models = {
        "lr": predict_class(F.col("features"), w_lr),
        "svm": predict_class(F.col("features"), w_svm),
        "nb": nb.predict(F.col("clamped")),
    }
    return _evaluate(recs.withColumn("clamped", clamped), models).select("model", "accuracy")


def class_auc_metrics(spark: SparkSession, source: str) -> DataFrame:
    recs = stored_records(spark, source, job_dir(spark, "class_auc_metrics", source))
    (w,) = train_linear(recs, [LOGISTIC])
    return _evaluate(recs, {"lr": predict_class(F.col("features"), w)}).select(
        "model", "accuracy", "area_under_pr", "area_under_roc"
    )


def approx_score_auc(spark: SparkSession, source: str) -> DataFrame:
    """ROC area of continuous logistic scores on standardized records, from a quantile sketch."""
    recs = _standardized(stored_records(spark, source, job_dir(spark, "approx_score_auc", source)))
    (w,) = train_linear(recs, [LOGISTIC])
    scored = recs.select(score(F.col("features"), w).alias("score"), "label")
    return approx_auc(scored)


def _curves(recs: DataFrame, named_weights: list[tuple[object, list[float]]]) -> DataFrame:
    models = {str(k): predict_class(F.col("features"), w) for k, (_, w) in enumerate(named_weights)}
    return _evaluate(recs, models)


def _keyed_curves(spark, recs, key_name, key_type, keys, weights) -> DataFrame:
    curves = _curves(recs, list(zip(keys, weights))).select("model", "area_under_pr", "area_under_roc")
    lookup = spark.createDataFrame([(str(i), k) for i, k in enumerate(keys)], f"model string, {key_name} {key_type}")
    return curves.join(F.broadcast(lookup), "model").select(key_name, "area_under_pr", "area_under_roc")


def scaling_effect(spark: SparkSession, source: str) -> DataFrame:
    """Logistic regression on raw against standardized features, each scored on its own input."""
    raw = stored_records(spark, source, job_dir(spark, "scaling_effect", source))
    std = _standardized(raw)
    (w_raw,) = train_linear(raw, [LOGISTIC])
    (w_std,) = train_linear(std, [LOGISTIC])
    a = _evaluate(raw, {"raw": predict_class(F.col("features"), w_raw)})
    b = _evaluate(std, {"standardized": predict_class(F.col("features"), w_std)})
    return a.unionByName(b).select(F.col("model").alias("name"), "area_under_pr", "area_under_roc")


def category_feature_effect(spark: SparkSession, source: str) -> DataFrame:
    """What the standardized one-hot category block adds to logistic regression on standardized features."""
    raw = stored_records(spark, source, job_dir(spark, "category_feature_effect", source))
    std = _standardized(raw)
    numbering = feat.category_numbering(raw)
    indexed = feat.index_categories(raw, numbering)
    (w_std,) = train_linear(std, [LOGISTIC])
    with_category = train_with_category(indexed, LOGISTIC, numbering.count())
    a = _evaluate(std, {"standardized": predict_class(F.col("features"), w_std)})
    b = _evaluate(with_category.with_margin(indexed), {"with_category": (F.col("margin") > 0).cast("double")})
    return a.unionByName(b).select(F.col("model").alias("name"), "area_under_pr", "area_under_roc")


def sweep_iterations(spark: SparkSession, source: str) -> DataFrame:
    recs = _standardized(stored_records(spark, source, job_dir(spark, "sweep_iterations", source)))
    specs = [LinearSpec("logistic", 1.0, it) for it in ITERATION_COUNTS]
    weights = train_linear(recs, specs)
    return _keyed_curves(spark, recs, "iterations", "int", ITERATION_COUNTS, weights)


def sweep_step_size(spark: SparkSession, source: str) -> DataFrame:
    recs = _standardized(stored_records(spark, source, job_dir(spark, "sweep_step_size", source)))
    specs = [LinearSpec("logistic", step, 10) for step in STEP_SIZES]
    weights = train_linear(recs, specs)
    return _keyed_curves(spark, recs, "step_size", "double", STEP_SIZES, weights)


def _sweep_penalty(spark: SparkSession, source: str, penalty: str) -> DataFrame:
    recs = _standardized(stored_records(spark, source, job_dir(spark, f"sweep_{penalty}", source)))
    specs = [LinearSpec("logistic", 1.0, 10, penalty, lam) for lam in REG_PARAMS]
    weights = train_linear(recs, specs)
    return _keyed_curves(spark, recs, "reg_param", "double", REG_PARAMS, weights)


def sweep_l2(spark: SparkSession, source: str) -> DataFrame:
    return _sweep_penalty(spark, source, "l2")


def sweep_l1(spark: SparkSession, source: str) -> DataFrame:
    return _sweep_penalty(spark, source, "l1")


def report_line(param, pr, roc):
    """``<param>,pr=<pr%>,auc=<roc%>`` with percentages to two decimals, half away from zero."""
    def pct(c):
        return F.format_string("%.2f", F.round(c * 100.0, 2))

    return F.concat(param, F.lit(",pr="), pct(pr), F.lit("%,auc="), pct(roc), F.lit("%"))


def metric_report(spark: SparkSession, source: str) -> DataFrame:
    """One formatted line per step size of the step-size sweep."""
    sweep = sweep_step_size(spark, source)
    labels = spark.createDataFrame([(float(s), repr(float(s))) for s in STEP_SIZES], "step_size double, param string")
    joined = sweep.join(F.broadcast(labels), "step_size")
    return joined.select("param", report_line(F.col("param"), F.col("area_under_pr"), F.col("area_under_roc")).alias("line"))


# ---------------------------------------------------------------- trees and comparisons


def decision_tree_fit(spark: SparkSession, source: str) -> DataFrame:
    """Entropy tree of depth 5 on raw features; writes the model and returns per-record predictions."""
    out = job_dir(spark, "decision_tree_fit", source)
    recs = stored_records(spark, source, out)
    model = fit_tree(recs, "entropy", 5)
    model.write().save(f"{out}/model")
    return predict_tree(model, recs).select("source_file", "line_no", "label", "prediction")


def tree_depth_sweep(spark: SparkSession, source: str) -> DataFrame:
    """Fourteen trees (entropy and Gini, depths 1 to 20) scored on their training records.

    One tree of the largest depth is grown for each impurity and read off at every depth.
    Also writes one report line per tree to ``<job>/report``.
    """
    out = job_dir(spark, "tree_depth_sweep", source)
    recs = stored_records(spark, source, out)
    grid = [(imp, depth) for imp in ("entropy", "gini") for depth in TREE_DEPTHS]
    scored = recs
    for imp in ("entropy", "gini"):
        nodes = store_nodes(fit_tree(recs, imp, max(TREE_DEPTHS)), f"{out}/{imp}", spark)
        scored = scored.withColumn(imp, classes_by_depth(F.col("features"), nodes, TREE_DEPTHS, spark))
    metrics = _evaluate(scored, {str(k): F.col(imp)[TREE_DEPTHS.index(depth)] for k, (imp, depth) in enumerate(grid)})
    lookup = spark.createDataFrame([(str(k), imp, depth) for k, (imp, depth) in enumerate(grid)],
                                   "model string, impurity string, depth int")
    result = metrics.join(F.broadcast(lookup), "model").select(
        "impurity", "depth", "accuracy", "area_under_pr", "area_under_roc"
    )
    stored = write_table(result, f"{out}/metrics")
    param = F.concat(F.col("impurity"), F.lit(", depth "), F.col("depth").cast("string"))
    write_table(
        stored.select("impurity", "depth", report_line(param, F.col("area_under_pr"), F.col("area_under_roc")).alias("line")),
        f"{out}/report",
    )
    return stored


def compare_classifiers(spark: SparkSession, source: str) -> DataFrame:
    """Logistic regression, linear SVM, naive Bayes and a depth-5 entropy tree, compared on their training data."""
    recs = stored_records(spark, source, job_dir(spark, "compare_classifiers", source))
    clamped = feat.clamp_negative(F.col("features"))
    w_lr, w_svm = train_linear(recs, [LOGISTIC, SVM])
    nb = fit_naive_bayes(recs.withColumn("features", clamped))
    tree = fit_tree(recs, "entropy", 5)
    scored = predict_tree(tree, recs.withColumn("clamped", clamped))
    models = {
        "lr": predict_class(F.col("features"), w_lr),
        "svm": predict_class(F.col("features"), w_svm),
        "nb": nb.predict(F.col("clamped")),
        "dt": F.col("prediction"),
    }
    return _evaluate(scored, models).select("model", "accuracy", "area_under_pr", "area_under_roc")


def score_curve_areas(spark: SparkSession, source: str) -> DataFrame:
    """How well the models rank the records they were trained on.

    Logistic regression and SVM on raw and on standardized features, and a depth-5 entropy
    tree: curve areas of the continuous scores (``w . x``, or the share of label 1 in the
    leaf) beside those of the 0/1 classes.
    """
    raw = stored_records(spark, source, job_dir(spark, "score_curve_areas", source))
    recs = feat.standardize(raw.withColumn("scaled", F.col("features")), "scaled")
    scored = predict_tree(fit_tree(raw, "entropy", 5), recs, share="share")
    scores, classes = {"dt raw": F.col("share")}, {"dt raw": F.col("prediction")}
    for kind, col in (("raw", "features"), ("standardized", "scaled")):
        for name, w in zip(("lr", "svm"), train_linear(recs, [LOGISTIC, SVM], features=col)):
            scores[f"{name} {kind}"] = margin(F.col(col), w)
            classes[f"{name} {kind}"] = predict_class(F.col(col), w)
    parts = F.split("model", " ")
    return _evaluate(scored, classes).join(F.broadcast(score_curves(scored, scores)), "model", "left").select(
        parts[0].alias("model"), parts[1].alias("features"),
        "score_area_under_pr", "score_area_under_roc", "area_under_pr", "area_under_roc",
    )


def classify_unlabeled_pages(spark: SparkSession, source: str) -> DataFrame:
    """Train on the labeled records and predict the class of every page whose label is unknown.

    The model is logistic regression on the features and the category block, standardized.
    Categories, means and deviations come from the labeled records alone, so unlabeled lines
    do not influence each other.  Returns ``source_file, line_no, url_id, score, prediction``.
    """
    out = job_dir(spark, "classify_unlabeled_pages", source)
    labeled = stored_records(spark, source, out)
    numbering = feat.category_numbering(labeled)
    model = train_with_category(feat.index_categories(labeled, numbering), LOGISTIC, numbering.count())
    unlabeled = feat.index_categories(pages.parse_unlabeled(_lines(spark, source)), numbering)
    result = model.with_margin(unlabeled).select(
        "source_file", "line_no", "url_id",
        (1.0 / (1.0 + F.exp(-F.col("margin")))).alias("score"), (F.col("margin") > 0).cast("double").alias("prediction"),
    )
    return write_table(result, f"{out}/predictions")


# ---------------------------------------------------------------- held-out evaluation


def classifier_holdout_metrics(spark: SparkSession, source: str) -> DataFrame:
    """The four models trained on 60 % of the records and scored on the other 40 %.

    Records are split by a hash of ``123:<url_id>``, so every crawl of one page lands on
    the same side and no page is both trained on and scored.  Returns ``model, n_test,
    accuracy, area_under_pr, area_under_roc`` over the held-out records.
    """
    recs = stored_records(spark, source, job_dir(spark, "classifier_holdout_metrics", source))
    split = hash_split(recs, "url_id", seed=123, train_fraction=0.6)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    clamped = feat.clamp_negative(F.col("features"))
    w_lr, w_svm = train_linear(train, [LOGISTIC, SVM])
    nb = fit_naive_bayes(train.withColumn("features", clamped))
    tree = fit_tree(train, "entropy", 5)
    scored = predict_tree(tree, test.withColumn("clamped", clamped))
    models = {
        "lr": predict_class(F.col("features"), w_lr),
        "svm": predict_class(F.col("features"), w_svm),
        "nb": nb.predict(F.col("clamped")),
        "dt": F.col("prediction"),
    }
    metrics = _evaluate(scored, models)
    n_test = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    return metrics.select("model", n_test.alias("n_test"), "accuracy", "area_under_pr", "area_under_roc")


def converged_linear_models(spark: SparkSession, source: str) -> DataFrame:
    """What ten gradient steps miss: three linear models after ten steps and fully trained.

    Models are trained on the standardized training side of the url-id split and judged on
    the other side; both sides are scaled by the training records alone.  Writes the weights.
    Returns ``model, training, objective, accuracy, area_under_pr, area_under_roc``, the
    objective over the training records.
    """
    out = job_dir(spark, "converged_linear_models", source)
    split = hash_split(stored_records(spark, source, out), "url_id", seed=123, train_fraction=0.6)
    train, test = split.where("split = 'train'"), split.where("split = 'test'")
    scaler = feat.fit_scaler(train)
    if scaler.mean:
        train, test = (df.withColumn("features", scaler.transform(F.col("features"))) for df in (train, test))
    train = write_table(train, f"{out}/train")
    specs = {"l2": LinearSpec("logistic", 1.0, 10, "l2", 0.01), "l1": LinearSpec("logistic", 1.0, 10, "l1", 0.01), "svm": SVM}
    weights = {(name, "ten_steps"): w for name, w in zip(specs, train_linear(train, list(specs.values())))}
    weights |= {(name, "converged"): train_converged(train, spec) for name, spec in specs.items()}
    rows = [(*key, i, float(x)) for key, w in weights.items() for i, x in enumerate(w)]
    write_table(spark.createDataFrame(rows, "model string, training string, dim int, weight double"), f"{out}/weights")

    label = F.col("label").cast("double")
    objectives = train.agg(*(mean_objective(margin("features", w), label, specs[name], w) for (name, _), w in weights.items())).first()
    found = spark.createDataFrame([(" ".join(key), *key, x) for key, x in zip(weights, objectives)], "name string, model string, training string, objective double")
    metrics = _evaluate(test, {" ".join(key): predict_class(F.col("features"), w) for key, w in weights.items()})
    return found.join(F.broadcast(metrics.withColumnRenamed("model", "name")), "name", "left").select(
        "model", "training", "objective", "accuracy", "area_under_pr", "area_under_roc"
    )


def classify_pages_by_text(spark: SparkSession, source: str) -> DataFrame:
    """Learn from the words of labeled pages and classify held-out pages by their words.

    Every crawl of a page lies on the same side of the url-id split.  Writes the word table
    with both shares and the held-out accuracy.  Returns ``source_file, line_no, label,
    score, prediction`` of the held-out records.
    """
    out = job_dir(spark, "classify_pages_by_text", source)
    texts = pages.records_from(pages.classify_lines(_lines(spark, source)), with_text=True).select("source_file", "line_no", "url_id", "label", "text")
    split = write_table(hash_split(texts, "url_id", seed=123, train_fraction=0.6), f"{out}/texts")
    model = train_words(split.where("split = 'train'"), lambda words: write_table(words, f"{out}/words"))
    scored = model.score(split.where("split = 'test'").drop("url_id"), ["source_file", "line_no"])
    prediction = F.when(F.col("score") > 0, 1.0).otherwise(0.0)
    result = write_table(scored.select("source_file", "line_no", "label", "score", prediction.alias("prediction")), f"{out}/predictions")
    write_table(result.agg(F.count("*").alias("n_test"), F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy")), f"{out}/accuracy")
    return result
