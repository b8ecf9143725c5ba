"""Streams over tables that are stored as folders of several files."""

import datetime as dt
import tempfile

import pytest

from vecsim.functions.vectors import feature_columns
from vecsim.plans import stream_queries

#: Rows that each stream returns: three queries, one of them invalid, and two profiles, one of them delivered twice.
ROWS = {
    "streaming_match_counts": {(1, 1), (2, 2), (3, 0)},
    "streaming_profile_alerts": {(1, "a"), (2, "a"), (2, "b")},
    "streaming_profile_upsert": {("a",), ("b",)},
    "streaming_profile_assignment": {("a",), ("b",)},
    "streaming_query_search": {(1, "a"), (2, "a"), (2, "b")},
    "streaming_query_validation": {(1, True), (2, True), (3, False)},
}


@pytest.fixture(scope="module")
def tables(spark):
    folder, day = tempfile.mkdtemp(prefix="vecsim-folders-"), dt.datetime(2026, 1, 1)
    profiles = [(name, day, day, *[value] * 50) for name, value in (("a", 0.0), ("b", 1.0), ("b", 1.0))]
    schema = "node_id string, updated_at timestamp, loaded_at timestamp, " + ", ".join(f"{c} double" for c in feature_columns(50))
    spark.createDataFrame(profiles, schema).repartition(2).write.parquet(f"{folder}/ad_profiles.parquet")
    zeros, ones = ";".join(["0"] * 50), ";".join(["1"] * 50)
    queries = [(1, "near", zeros, ones, 1.0, day), (2, "far", zeros, ones, 10.0, day), (3, "short", "0;0", ones, 10.0, day)]
    spark.createDataFrame(queries, "query_id long, point_A string, A_vector string, Y_vector string, D double, submitted_at timestamp").repartition(
        2).write.parquet(f"{folder}/profile_queries.parquet")
    return folder


@pytest.mark.parametrize("name", ROWS)
def test_stream_reads_every_file_of_a_table(spark, tables, name):
    got = getattr(stream_queries, name)(spark, tables)
    width = len(next(iter(ROWS[name])))
    rows = [tuple(row)[:width] for row in got.collect()]
    assert len(rows) == len(ROWS[name]) and set(rows) == ROWS[name]
