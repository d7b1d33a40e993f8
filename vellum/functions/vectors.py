"""Dense-vector column expressions over ``array<double>`` columns.

Narrow vectors against constants are unrolled into plain arithmetic, which stays inside
whole-stage code generation.  Column-against-column products use higher-order array
functions; both evaluate on the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# Above this width a constant vector is passed as one array literal instead of unrolled terms.
UNROLL_LIMIT = 64


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dot_const(features, weights: Sequence[float]) -> Column:
    """``features . weights`` for a constant weight vector."""
    x = _col(features)
    if not weights:
        return F.lit(0.0)
    if len(weights) <= UNROLL_LIMIT:
        return reduce(add, [x[i] * F.lit(float(w)) for i, w in enumerate(weights)])
    lit = F.array(*[F.lit(float(w)) for w in weights])
    return dot(x, lit)


def dot(a, b) -> Column:
    """Dot product of two array columns of equal length (null when either is null)."""
    a, b = _col(a), _col(b)
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def sq_norm(a) -> Column:
    a = _col(a)
    return F.aggregate(a, F.lit(0.0), lambda acc, v: acc + v * v)


def norm(a) -> Column:
    return F.sqrt(sq_norm(a))


def cosine(a, b) -> Column:
    """a.b / (|a| |b|); null when either vector is all zeros (instead of 0/0)."""
    denom = norm(a) * norm(b)
    return F.when(denom > 0, dot(a, b) / denom)


def sq_distance(a, b) -> Column:
    """Squared Euclidean distance between two array columns."""
    a, b = _col(a), _col(b)
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v)


def sq_distance_const(features, center: Sequence[float]) -> Column:
    """Squared Euclidean distance to a constant vector, unrolled for narrow vectors."""
    x = _col(features)
    if len(center) <= UNROLL_LIMIT:
        return reduce(add, [(x[i] - F.lit(float(c))) * (x[i] - F.lit(float(c))) for i, c in enumerate(center)], F.lit(0.0))
    return sq_distance(x, F.array(*[F.lit(float(c)) for c in center]))


def to_double(a) -> Column:
    """Widen any numeric array to ``array<double>``."""
    return _col(a).cast("array<double>")


def scale(a, s) -> Column:
    return F.transform(_col(a), lambda v: v * s)
