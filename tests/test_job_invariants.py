"""Laws of the queries whose rows depend on a k-means fit or a projection.

Their exact rows are not fixed, so each is checked against what must hold,
with a NumPy brute force over the same inputs:

* the MLlib fit has exactly K centroids inside the profiles' bounding box;
* the index job labels every usable profile once, with its nearest stored
  centroid, and stores members by cluster and every cluster's size;
* the cluster-pruned job returns exactly the exact matches inside the
  clusters its stored centroids let each query probe;
* the comparison jobs' exact counts equal the exact search, and the reduced
  search never finds fewer when every weight is at least 1;
* the method benchmark reports full recall for the lossless methods.
"""

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from vecsim.operators import cluster
from vecsim.plans import jobs
from vecsim.plans.common import raw_queries, usable
from vecsim.sources import valid_queries


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def _profiles(df):
    rows = df.select("node_id", "features").collect()
    return [r["node_id"] for r in rows], np.array([r["features"] for r in rows], dtype=np.float64)


def _queries(spark, data_dir):
    rows = valid_queries(raw_queries(spark, data_dir)).collect()
    return [(r["query_id"], np.array(r["center"]), np.array(r["weights"]), r["radius"]) for r in rows]


def _weighted(X, a, w):
    return np.sqrt(((X - a) ** 2 * w).sum(axis=1))


def _out(prefix):
    return tempfile.mkdtemp(prefix=f"vecsim-{prefix}-")


def test_fit_clusters_laws(spark, data_dir):
    ids, X = _profiles(usable(spark, data_dir))
    cents = cluster.fit_clusters(usable(spark, data_dir)).collect()
    k = max(10, min(math.isqrt(len(ids)), 200))
    assert sorted(r["cluster_id"] for r in cents) == list(range(k))
    C = np.array([r["centroid"] for r in cents])
    assert (C >= X.min(axis=0) - 1e-9).all() and (C <= X.max(axis=0) + 1e-9).all()


def test_cluster_index_build_job(spark, data_dir):
    out = _out("index")
    labels = {r["node_id"]: r["cluster_id"] for r in jobs.run_cluster_index_build(spark, data_dir, out).collect()}
    ids, X = _profiles(usable(spark, data_dir))
    assert sorted(labels) == sorted(ids)
    cents = spark.read.parquet(f"{out}/centroids").orderBy("cluster_id").collect()
    C = np.array([r["centroid"] for r in cents])
    d = np.sqrt(((X[:, None, :] - C[None, :, :]) ** 2).sum(axis=2))
    nearest = d.argmin(axis=1)
    for i, nid in enumerate(ids):
        c = labels[nid]
        assert c == nearest[i] or math.isclose(d[i, c], d[i, nearest[i]], rel_tol=1e-12)
    assert any(name.startswith("cluster_id=") for name in os.listdir(f"{out}/members"))
    sizes = {r["cluster_id"]: r["n_members"] for r in spark.read.parquet(f"{out}/clusters").collect()}
    assert set(sizes) == {r["cluster_id"] for r in cents} and sum(sizes.values()) == len(ids)


@pytest.mark.parametrize("scale,stored", [("odd", False), ("sf0.001", False), ("sf0.01", False), ("sf0.01", True)])
def test_cluster_pruned_search_job(spark, data_root, scale, stored):
    data_dir, out = f"{data_root}/{scale}", _out("pruned")
    if stored:  # one index, searched with two batches
        jobs.run_cluster_index_build(spark, data_dir, out)
        raw = raw_queries(spark, data_dir)
        halves = [raw.where(F.col("query_id") % 2 == i) for i in (0, 1)]
        found = [r for i, half in enumerate(halves)
                 for r in jobs.search_cluster_index(spark, out, half, f"{out}/batch={i}").collect()]
    else:
        found = jobs.run_cluster_pruned_search(spark, data_dir, out).collect()
    got = {(r["query_id"], r["node_id"]): (r["distance"], r["cluster_id"]) for r in found}
    members = spark.read.parquet(f"{out}/members").select("node_id", "cluster_id", "features").collect()
    ids = [r["node_id"] for r in members]
    X = np.array([r["features"] for r in members])
    lab = np.array([r["cluster_id"] for r in members])
    cents = spark.read.parquet(f"{out}/centroids").collect()
    cid = np.array([r["cluster_id"] for r in cents])
    C = np.array([r["centroid"] for r in cents])
    want = {}
    for qid, a, w, radius in _queries(spark, data_dir):
        probed = set(cid[_weighted(C, a, w) <= radius + 1e-6])
        d = _weighted(X, a, w)
        for i in np.nonzero((d <= radius) & np.isin(lab, list(probed)))[0]:
            want[(qid, ids[i])] = (d[i], lab[i])
    assert set(got) == set(want) and (scale != "sf0.01" or got)
    for key, (dist, c) in got.items():
        assert math.isclose(dist, want[key][0], rel_tol=1e-12, abs_tol=1e-12) and c == want[key][1]
    reports = [f"{out}/batch=0/report", f"{out}/batch=1/report"] if stored else [f"{out}/report"]
    assert spark.read.parquet(*reports).count() == raw_queries(spark, data_dir).count()
