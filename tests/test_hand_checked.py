"""A hand-checked example in two dimensions, padded with zeros to 50.

Six nodes and five queries whose answers are worked out by hand:

* query 0 pins the inclusive bound (n2 lies exactly at distance 5 = D) and,
  with the given clusters, that centroid pruning loses n2;
* query 1 pins that weights are used as given, neither squared nor normalised;
* query 2 has a zero weight and a zero radius: every node at zero weighted
  distance matches, and no centroid is probed;
* query 3 matches nothing and still keeps its row in counts and lists;
* query 4 repeats a label and needs the 1e-6 probing slack (its centroid
  lies at 5 from the centre, D = 4.9999995).

The rows are made up for the test; the edge cases at the end (NaN radius,
negative weight, short vector, bad token) are deliberately broken queries.
"""

import pytest

from vecsim.operators import cluster, results, search
from vecsim.sources import invalid_queries, valid_queries

DIMS = 50
NODES = [("n1", 0, 0), ("n2", 3, 4), ("n3", 1, 0), ("n4", 0, 2), ("n5", 9, 12), ("n6", 0, 0)]
QUERIES = [
    (0, "qa", "0;0", "1;1", 5.0),
    (1, "qb", "0;0", "4;0.25", 1.0),
    (2, "qc", "0;0", "1;0", 0.0),
    (3, "qd", "100;100", "1;1", 1.0),
    (4, "qa", "9;12", "1;1", 4.9999995),
]
CLUSTER_OF = {"n1": 0, "n2": 1, "n3": 0, "n4": 0, "n5": 1, "n6": 0}
CENTROIDS = [(0, 0.25, 0.5), (1, 6.0, 8.0)]


def _pad(values, n=DIMS):
    return [float(v) for v in values] + [0.0] * (n - len(values))


def _vec_text(text, n=DIMS):
    return ";".join(text.split(";") + ["0"] * (n - len(text.split(";"))))


@pytest.fixture(scope="module")
def profiles(spark):
    return spark.createDataFrame([(i, _pad([x, y])) for i, x, y in NODES], "node_id string, features array<double>")


def _raw(spark, rows):
    return spark.createDataFrame(rows, "query_id bigint, point_A string, A_vector string, Y_vector string, D double")


@pytest.fixture(scope="module")
def raw(spark):
    return _raw(spark, [(i, p, _vec_text(a), _vec_text(y), d) for i, p, a, y, d in QUERIES])


def _pairs(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["query_id"], {})[r["node_id"]] = r["distance"]
    return out


def test_exact_search(profiles, raw):
    got = _pairs(search.exact_matches(profiles, raw))
    assert got == {
        0: {"n1": 0.0, "n2": 5.0, "n3": 1.0, "n4": 2.0, "n6": 0.0},
        1: {"n1": 0.0, "n4": 1.0, "n6": 0.0},
        2: {"n1": 0.0, "n4": 0.0, "n6": 0.0},
        4: {"n5": 0.0},
    }


def test_exact_search_strategies_agree(profiles, raw):
    want = _pairs(search.exact_matches(profiles, raw))
    for strategy in ("sql", "broadcast", "tiled"):
        assert _pairs(search.exact_matches(profiles, raw, strategy=strategy, node_tiles=3, query_tile_rows=2)) == want


def test_counts_and_lists_keep_empty_queries(spark, profiles, raw):
    m = search.exact_matches(profiles, raw)
    counts = {r["query_idx"]: r["n_found"] for r in results.match_counts(raw, m).collect()}
    assert counts == {0: 5, 1: 3, 2: 3, 3: 0, 4: 1}
    lists = {r["query_id"]: [x["node_id"] for x in r["found_nodes"]] for r in results.collect_results(raw, m).collect()}
    assert lists[3] == [] and lists[0] == ["n1", "n2", "n3", "n4", "n6"]


def test_cluster_pruning(spark, profiles, raw):
    centroids = spark.createDataFrame([(c, _pad([x, y])) for c, x, y in CENTROIDS], cluster.CENTROID_SCHEMA)
    labels = spark.createDataFrame(list(CLUSTER_OF.items()), "node_id string, cluster_id int")
    q = valid_queries(raw)
    probes = {(r["query_id"], r["cluster_id"]) for r in cluster.probe_clusters(q, centroids).collect()}
    assert probes == {(0, 0), (1, 0), (4, 1)}
    got = _pairs(cluster.clustered_search(profiles, labels, q, centroids))
    assert {k: set(v) for k, v in got.items()} == {
        0: {"n1", "n3", "n4", "n6"}, 1: {"n1", "n4", "n6"}, 4: {"n5"}}


def test_assignment_ties_go_to_lower_cluster(spark):
    prof = spark.createDataFrame([("a", _pad([1, 0]))], "node_id string, features array<double>")
    cents = spark.createDataFrame([(7, _pad([2, 0])), (3, _pad([0, 0]))], cluster.CENTROID_SCHEMA)
    r = cluster.assign_clusters(prof, cents).first()
    assert (r["cluster_id"], r["distance"]) == (3, 1.0)


def test_broken_queries_are_refused(spark, profiles):
    bad = _raw(spark, [
        (10, "nan radius", _vec_text("0;0"), _vec_text("1;1"), float("nan")),
        (11, "negative weight", _vec_text("0;0"), _vec_text("1;-1"), 5.0),
        (12, "short vector", "0;0", _vec_text("1;1"), 5.0),
        (13, "bad token", _vec_text("0;NA"), _vec_text("1;1"), 5.0),
        (14, "trailing separator", _vec_text("0;0") + ";", _vec_text("1;1"), 5.0),
        (15, "spaces and exponent", " 0.0e0 ; 0 ;" + ";".join(["0"] * 48), _vec_text("1;1"), 1.0),
        (16, "negative radius", _vec_text("0;0"), _vec_text("1;1"), -1.0),
        (17, "missing vector", None, _vec_text("1;1"), 1.0),
    ])
    reasons = {r["query_id"]: r["reason"] for r in invalid_queries(bad).collect()}
    assert reasons == {10: "bad_radius", 11: "negative_weight", 12: "wrong_length", 13: "bad_token",
                       14: "bad_token", 17: "null_vector"}
    got = _pairs(search.exact_matches(profiles, bad))
    assert set(got) == {15}
    assert set(got[15]) == {"n1", "n3", "n6"}


def test_report_lists_empty_queries_when_asked(profiles, raw):
    m = search.exact_matches(profiles, raw)
    plain = results.match_report(raw, m).collect()
    assert len(plain) == 12 and all(r["node_id"] is not None for r in plain)
    full = results.match_report(raw, m, include_empty=True).collect()
    empty = [r for r in full if r["node_id"] is None]
    assert [(r["query_id"], r["n_found"], r["distance_text"]) for r in empty] == [(3, 0, None)]
    assert {r["distance_text"] for r in full if r["query_id"] == 0} == {"0.0000", "5.0000", "1.0000", "2.0000"}
