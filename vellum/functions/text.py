"""String column expressions for delimited text lines."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z, since $ also matches before a last line terminator.

# Characters U+0000 to U+0020: what a classic JVM String.trim removes from both ends.
_EDGE_CONTROL = r"\A[\x00-\x20]+|[\x00-\x20]+\z"

# A decimal number with optional sign, fraction and exponent (no NaN, no infinity, no hex).
DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# An integer with optional sign.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def trim_control(col: Column) -> Column:
    """Remove characters U+0000 to U+0020 (spaces, tabs, carriage returns, ...) from both ends."""
    return F.regexp_replace(col, _EDGE_CONTROL, "")


def split_fields(trimmed: Column, sep: str = "\t") -> Column:
    """Split a line on ``sep`` and drop trailing empty fields; inner empty fields stay."""
    esc = re.escape(sep)
    return F.split(F.regexp_replace(trimmed, f"({esc})+\\z", ""), esc, -1)


def strip_quotes(fields: Column) -> Column:
    """Delete every double quote in every field of an array, inner ones included."""
    return F.transform(fields, lambda f: F.replace(f, F.lit('"'), F.lit("")))
