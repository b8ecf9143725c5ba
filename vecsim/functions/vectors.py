"""Column expressions over dense vectors held as ``array<double>``.

Everything here is a built-in Spark expression, so it runs in the JVM next to
the data.  The distance definitions are the ground truth that the vectorised
kernels in :mod:`vecsim.operators.kernels` are tested against.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vecsim import DIMS

# A number token: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.  Surrounding white space is trimmed first.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Centroid probing tolerance: a cluster is probed when its centroid lies within
# the query radius plus this slack.
PROBE_SLACK = 1e-6


def feature_columns(dims: int = DIMS) -> list[str]:
    """``feature_1`` … ``feature_<dims>`` in numeric order."""
    return [f"feature_{i}" for i in range(1, dims + 1)]


def features_array(dims: int = DIMS) -> Column:
    """Pack the feature columns, bound by name, into one array in numeric order."""
    return F.array(*[F.col(c).cast("double") for c in feature_columns(dims)])


def all_finite_present(vec: Column | str) -> Column:
    """True when no element is null or NaN (a usable vector)."""
    v = F.col(vec) if isinstance(vec, str) else vec
    return F.coalesce(F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x)), F.lit(False))


def count_nulls(vec: Column) -> Column:
    return F.size(F.filter(vec, lambda x: x.isNull())).cast("int")


def count_nans(vec: Column) -> Column:
    return F.size(F.filter(vec, lambda x: x.isNotNull() & F.isnan(x))).cast("int")


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0).cast("double"), lambda s, t: s + t)


def weighted_sq_distance(x: Column, a: Column, w: Column) -> Column:
    """``Σ w_i · (x_i − a_i)²``, summed left to right."""
    sq = F.zip_with(x, a, lambda u, v: (u - v) * (u - v))
    return _sum(F.zip_with(sq, w, lambda d, k: k * d))


def weighted_distance(x: Column, a: Column, w: Column) -> Column:
    """``sqrt(Σ w_i · (x_i − a_i)²)``; weights are neither squared nor normalised."""
    return F.sqrt(weighted_sq_distance(x, a, w))


def euclidean_distance(x: Column, a: Column) -> Column:
    """Plain L2 distance ``sqrt(Σ (x_i − a_i)²)``."""
    return F.sqrt(_sum(F.zip_with(x, a, lambda u, v: (u - v) * (u - v))))


def scale_by_weights(x: Column, w: Column) -> Column:
    """``x_i · sqrt(w_i)``: after this, the weighted distance is Euclidean."""
    return F.zip_with(x, w, lambda u, k: u * F.sqrt(k))


def box_lower_bound(lo: Column, hi: Column, a: Column, w: Column) -> Column:
    """Smallest weighted distance from ``a`` to any point of the box [lo, hi].

    ``sqrt(Σ w_i · max(lo_i − a_i, a_i − hi_i, 0)²)``; never exceeds the
    distance to a member when every weight is non-negative.
    """
    gap = F.zip_with(
        F.zip_with(lo, hi, lambda l, h: F.struct(l.alias("l"), h.alias("h"))),
        a,
        lambda b, c: F.greatest(b["l"] - c, c - b["h"], F.lit(0.0)),
    )
    return F.sqrt(_sum(F.zip_with(gap, w, lambda g, k: k * (g * g))))


def box_gap(lo: Column, hi: Column, other_lo: Column, other_hi: Column) -> Column:
    """Smallest distance between any two points of two boxes; 0 where they overlap."""
    after = F.zip_with(other_lo, hi, lambda l, h: l - h)
    before = F.zip_with(lo, other_hi, lambda l, h: l - h)
    return F.sqrt(_sum(F.transform(F.zip_with(after, before, lambda a, b: F.greatest(a, b, F.lit(0.0))), lambda g: g * g)))


def split_tokens(text: Column) -> Column:
    """Split on ``;`` keeping empty tokens, each trimmed of white space."""
    return F.transform(F.split(text, ";", -1), lambda t: F.regexp_replace(t, r"^\s+|\s+$", ""))


def has_bad_token(tokens: Column) -> Column:
    return F.exists(tokens, lambda t: ~t.rlike(NUMBER_PATTERN))


def tokens_to_doubles(tokens: Column) -> Column:
    """Cast checked tokens; ``try_cast`` keeps the result independent of ANSI mode."""
    return F.transform(tokens, lambda t: t.try_cast("double"))
