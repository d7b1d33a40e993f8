"""Page-record files: raw tab-separated lines to typed labeled records.

A record line carries 27 tab-separated, double-quoted fields: url, url id, boilerplate,
category, 22 numeric features (``?`` for unknown) and a 0/1 label.  Parsing follows the
classic recipe: trim control characters from both ends, split on tab, drop trailing empty
fields, then delete every double quote (so quoting is not interpreted, only removed).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.functions.text import DECIMAL_PATTERN, INTEGER_PATTERN, split_fields, strip_quotes, trim_control

N_FIELDS = 27
N_FEATURES = 22
FIRST_FEATURE = 4  # zero-based position of the first numeric feature
LABELS = ("0", "1")
UNKNOWN = "?"


def split_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Trim each line, skip lines left empty and split the rest on tab, quotes kept.

    Keeps every other column of ``lines`` and adds ``fields`` and ``n_fields``.
    """
    # The trimmed line comes out of a generator, so the filter and the split share one trim.
    trimmed = lines.withColumn("_trimmed", F.explode(F.array(trim_control(F.col(line_col)))))
    return (
        trimmed.where(F.length("_trimmed") > 0)
        .withColumn("fields", split_fields(F.col("_trimmed")))
        .withColumn("n_fields", F.size("fields"))
        .drop(line_col, "_trimmed")
    )


def unquote(split: DataFrame) -> DataFrame:
    """Delete every double quote from every field of split lines."""
    return split.withColumn("fields", strip_quotes(F.col("fields")))


def _feature_values(fields: Column) -> Column:
    raw = F.slice(fields, FIRST_FEATURE + 1, N_FEATURES)
    return F.transform(raw, lambda x: F.when(x == "?", F.lit(0.0)).otherwise(x.try_cast("double")))


def _reject_reason(fields: Column, labels: tuple[str, ...]) -> Column:
    """Why a split, unquoted line is not a valid record; null when it is valid."""
    features = F.slice(fields, FIRST_FEATURE + 1, N_FEATURES)
    finite = lambda x: x.rlike(DECIMAL_PATTERN) & F.coalesce(F.abs(x.try_cast("double")) < float("inf"), F.lit(False))
    bad_feature = F.exists(features, lambda x: ~((x == "?") | finite(x)))
    url_id = F.get(fields, 1)
    return (
        F.when(F.size(fields) != N_FIELDS, F.format_string("expected %d fields, found %d", F.lit(N_FIELDS), F.size(fields)))
        .when(~url_id.rlike(INTEGER_PATTERN) | url_id.try_cast("bigint").isNull(), F.lit("url id is not an integer"))
        .when(~F.get(fields, N_FIELDS - 1).isin(*labels), F.lit("label is not " + " or ".join(labels)))
        .when(bad_feature, F.lit("feature is neither ? nor a finite number"))
    )


def classify_lines(page_lines: DataFrame, labels: tuple[str, ...] = LABELS) -> DataFrame:
    """Split and unquote every non-empty line and tag it as header, record or reject.

    Output columns: ``source_file, line_no, line, fields, reason`` where ``reason`` is
    ``header`` for header lines, null for valid records and a message otherwise.
    """
    trimmed = trim_control(F.col("line"))
    fields = strip_quotes(split_fields(trimmed))
    # The split fields come out of a generator, so every later use (validation, filters,
    # typed columns) reads them instead of re-running the trim and split per use.
    return (
        page_lines.where(F.length(trimmed) > 0)
        .select("source_file", "line_no", "line", F.explode(F.array(fields)).alias("fields"))
        .withColumn("reason", F.when(F.get(F.col("fields"), 0) == "url", F.lit("header")).otherwise(_reject_reason(F.col("fields"), labels)))
    )


def records_from(classified: DataFrame, with_text: bool = False) -> DataFrame:
    """Typed labeled records from the valid lines of :func:`classify_lines`, with the page's ``text`` if asked for."""
    fields = F.col("fields")
    return classified.where(F.col("reason").isNull()).select(
        "source_file",
        "line_no",
        fields[1].cast("bigint").alias("url_id"),
        fields[3].alias("category"),
        _feature_values(fields).alias("features"),
        fields[N_FIELDS - 1].try_cast("double").alias("label"),
        *([fields[2].alias("text")] if with_text else []),
    )


def rejects_from(classified: DataFrame) -> DataFrame:
    """Quarantine rows: every non-empty, non-header line that is not a valid record."""
    return classified.where(F.col("reason").isNotNull() & (F.col("reason") != "header")).select(
        "source_file", "line_no", "line", "reason"
    )


def parse_records(page_lines: DataFrame) -> DataFrame:
    """Typed records of the valid lines only (no tables written)."""
    return records_from(classify_lines(page_lines))


def parse_unlabeled(page_lines: DataFrame) -> DataFrame:
    """Lines that are valid records but for an unknown label, typed alike; their ``label`` is null."""
    return records_from(classify_lines(page_lines, labels=(UNKNOWN,)))
