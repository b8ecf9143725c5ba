"""CSV files as spreadsheet tools and pandas write them: doubled quotes, commas and line breaks inside fields."""

import pandas as pd
import pytest

from vecsim.sources import read_nodes, read_queries, write_table

#: Labels made up for the test.
LABELS = ['say "hi", x', "two\nlines", "a\\", '"', " padded ", "plain", None, 'ends with "quotes"']


@pytest.fixture
def queries():
    return pd.DataFrame({"point_A": LABELS, "A_vector": ["1;2"] * len(LABELS), "Y_vector": "1;1", "D": 0.5})


def test_labels_survive_a_file_written_by_pandas(spark, tmp_path, queries):
    queries.to_csv(tmp_path / "queries.csv", index=False)
    rows = read_queries(spark, str(tmp_path / "queries.csv"), fmt="csv").orderBy("query_id").collect()
    assert [(r.query_id, r.point_A, r.A_vector, r.D) for r in rows] == [(i, label, "1;2", 0.5) for i, label in enumerate(LABELS)]


def test_labels_survive_the_library_s_own_files(spark, tmp_path, queries):
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(queries.itertuples(index=False, name=None))],
                                  "query_id long, point_A string, A_vector string, Y_vector string, D double")
    rows = read_queries(spark, write_table(table, str(tmp_path), "queries", fmt="csv"), fmt="csv").orderBy("query_id").collect()
    assert [r.point_A for r in rows] == LABELS


def test_node_ids_with_quotes(spark, tmp_path):
    nodes = pd.DataFrame({"feature_2": [2.0, 4.0], "node_id": ['a"b', "c,\nd"], "feature_1": [1.0, 3.0]})
    nodes.to_csv(tmp_path / "nodes.csv", index=False)
    rows = read_nodes(spark, str(tmp_path / "nodes.csv"), fmt="csv", dims=2).collect()
    assert {tuple(r) for r in rows} == {('a"b', 1.0, 2.0), ("c,\nd", 3.0, 4.0)}
