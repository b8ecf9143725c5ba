"""Sources and sinks: node and query tables, version merge, parsing, writing."""

from vecsim.sources.profiles import (
    assemble_features,
    current_profiles,
    distinct_nodes,
    usable_distinct_nodes,
    usable_profiles,
)
from vecsim.sources.queries import (
    REASONS,
    centre_only_queries,
    index_queries,
    invalid_queries,
    parse_queries,
    valid_queries,
    with_validation,
)
from vecsim.sources.sinks import read_back, write_table
from vecsim.sources.tables import (
    PROFILES,
    QUERIES,
    SMALL_PROFILES,
    read_nodes,
    read_queries,
    read_table,
    select_nodes,
    select_raw_queries,
    table_path,
)

__all__ = [
    "PROFILES",
    "QUERIES",
    "REASONS",
    "SMALL_PROFILES",
    "assemble_features",
    "centre_only_queries",
    "current_profiles",
    "distinct_nodes",
    "index_queries",
    "invalid_queries",
    "parse_queries",
    "read_back",
    "read_nodes",
    "read_queries",
    "read_table",
    "select_nodes",
    "select_raw_queries",
    "table_path",
    "usable_distinct_nodes",
    "usable_profiles",
    "valid_queries",
    "with_validation",
    "write_table",
]
