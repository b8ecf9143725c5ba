"""Column expressions: vector distances, box bounds and query token checks."""

from vecsim.functions.vectors import (
    NUMBER_PATTERN,
    PROBE_SLACK,
    all_finite_present,
    box_lower_bound,
    count_nans,
    count_nulls,
    euclidean_distance,
    feature_columns,
    features_array,
    has_bad_token,
    scale_by_weights,
    split_tokens,
    tokens_to_doubles,
    weighted_distance,
    weighted_sq_distance,
)

__all__ = [
    "NUMBER_PATTERN",
    "PROBE_SLACK",
    "all_finite_present",
    "box_lower_bound",
    "count_nans",
    "count_nulls",
    "euclidean_distance",
    "feature_columns",
    "features_array",
    "has_bad_token",
    "split_tokens",
    "tokens_to_doubles",
    "weighted_distance",
    "weighted_sq_distance",
]
