"""Structured Streaming versions of validation, search, counting, upsert and labelling."""

from vecsim.streaming.streams import (
    assign_profiles,
    compact,
    count_matches,
    current_table,
    read_batches,
    read_stream,
    search_queries,
    upsert_profiles,
    validate_queries,
)

__all__ = [
    "assign_profiles",
    "compact",
    "count_matches",
    "current_table",
    "read_batches",
    "read_stream",
    "search_queries",
    "upsert_profiles",
    "validate_queries",
]
