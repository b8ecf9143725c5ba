"""k-means cluster index and cluster-pruned radius search.

The index is a centroid table ``(cluster_id, centroid)`` plus a label per
profile.  A query *probes* the clusters whose centroid lies within its
weighted radius plus :data:`~vecsim.functions.vectors.PROBE_SLACK`, and only
members of probed clusters are scored.  Pruning by centroid alone is lossy: a
cluster whose centroid is outside the radius may still hold matches; the
result is a subset of the exact search with true distances.

Centroid tables are small (K rows, K at most 200 by default) and are shipped
to tasks with their closure; profiles never leave the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecsim import DIMS
from vecsim.functions.vectors import PROBE_SLACK
from vecsim.operators.blocked import blocked_search
from vecsim.operators.kernels import make_nearest_centroid_kernel
from vecsim.operators.search import radius_join

# Largest centroid table shipped with a task closure (rows).
MAX_CENTROIDS = 100_000

CENTROID_SCHEMA = "cluster_id int, centroid array<double>"


def cluster_count(n_profiles: int) -> int:
    """K = max(10, min(floor(sqrt(N)), 200))."""
    return max(10, min(int(math.isqrt(max(0, n_profiles))), 200))


def fit_clusters(profiles: DataFrame, k: int | None = None, seed: int = 42, max_iter: int = 20,
                 dims: int = DIMS) -> DataFrame:
    """Fit k-means (MLlib, k-means|| seeding) on raw, unweighted features.

    ``k`` defaults to :func:`cluster_count` of the usable profiles.  Returns the
    centroid table ``(cluster_id, centroid)`` of ``k`` rows.  Profiles with at most
    ``k`` distinct feature vectors get one cluster per vector instead.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    if k is None:
        k = cluster_count(profiles.count())
    vectors = profiles.select("features")
    if vectors.select(F.xxhash64("features")).distinct().limit(k + 1).count() <= k:
        rows = sorted(list(r.features) for r in vectors.distinct().collect())
        return profiles.sparkSession.createDataFrame(list(enumerate(rows)), CENTROID_SCHEMA)
    vec = profiles.select(array_to_vector("features").alias("v"))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="v", predictionCol="cluster_id").fit(vec)
    rows = [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]
    return profiles.sparkSession.createDataFrame(rows, CENTROID_SCHEMA)


def _centroid_arrays(centroids: DataFrame, dims: int):
    """The centroid table as driver-side arrays, collected once after a bounded take.

    Taking ``MAX_CENTROIDS + 1`` rows both proves the size bound and collects
    the table in one job, so a lazily computed centroid frame is evaluated once.
    """
    import numpy as np

    table = centroids.select("cluster_id", "centroid").limit(MAX_CENTROIDS + 1).toArrow()
    if table.num_rows > MAX_CENTROIDS:
        raise ValueError(f"more than {MAX_CENTROIDS} centroids exceed the shipped-table bound")
    ids = table.column("cluster_id").to_numpy(zero_copy_only=False).astype(np.int64)
    if table.num_rows == 0:
        return ids, np.empty((0, dims))
    vals = table.column("centroid").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    if vals.size != table.num_rows * dims:
        raise ValueError(f"centroids must have {dims} elements")
    return ids, vals.astype(np.float64).reshape(table.num_rows, dims)


def assign_clusters(profiles: DataFrame, centroids: DataFrame, dims: int = DIMS,
                    keep_features: bool = False) -> DataFrame:
    """Label each usable profile with its nearest centroid: node_id, cluster_id, distance.

    Unweighted Euclidean distance, ties to the smaller cluster_id; any stored
    label is ignored.  ``keep_features`` passes the features through, so
    per-cluster statistics need no join back to the profiles.
    """
    ids, C = _centroid_arrays(centroids, dims)
    node_type = profiles.schema["node_id"].dataType.simpleString()
    kernel = make_nearest_centroid_kernel(dims, ids, C, keep_features)
    schema = f"node_id {node_type}, cluster_id int, distance double"
    if keep_features:
        schema += ", features array<double>"
    return profiles.select("node_id", "features").mapInArrow(kernel, schema)


def cluster_members(centroids: DataFrame, labels: DataFrame) -> DataFrame:
    """Inverted index: cluster_id, n_members, members (sorted node ids).

    Every cluster in the centroid table has a row; empty ones get 0 and [].
    """
    groups = labels.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n_members"),
        F.array_sort(F.collect_list("node_id")).alias("members"))
    member_type = labels.schema["node_id"].dataType.simpleString()
    return centroids.select("cluster_id").join(groups, "cluster_id", "left").select(
        "cluster_id",
        F.coalesce("n_members", F.lit(0)).cast("bigint").alias("n_members"),
        F.coalesce("members", F.array().cast(f"array<{member_type}>")).alias("members"),
    )


def probe_clusters(queries: DataFrame, centroids: DataFrame, dims: int = DIMS,
                   slack: float = PROBE_SLACK) -> DataFrame:
    """Clusters whose centroid is within each valid query's radius + slack.

    ``queries`` are parsed valid queries.  Returns query_id, cluster_id,
    distance (weighted, to the centroid).  A radius of 0 still probes a
    centroid exactly at the centre.
    """
    nodes = centroids.select("cluster_id", F.col("centroid").alias("features"))
    q = queries.select("query_id", "center", "weights", (F.col("radius") + F.lit(slack)).alias("radius"))
    return radius_join(nodes, q, dims=dims, weighted=True, node_key="cluster_id")


def clustered_search(profiles: DataFrame, labels: DataFrame, queries: DataFrame, centroids: DataFrame,
                     dims: int = DIMS) -> DataFrame:
    """Cluster-pruned weighted radius search: query_id, node_id, distance, cluster_id.

    ``labels(node_id, cluster_id)`` is the index's assignment; ``queries`` are
    parsed valid queries.  Members of probed clusters are scored exactly.
    When the labels carry ``features`` (a stored member table) they are
    scanned directly and ``profiles`` is not read.
    """
    probes = probe_clusters(queries, centroids, dims).select("query_id", F.col("cluster_id").alias("block_id"))
    if "features" in labels.columns:
        tagged = labels.select("node_id", "features", F.col("cluster_id").alias("block_id"))
    else:
        tagged = profiles.select("node_id", "features").join(
            labels.select("node_id", F.col("cluster_id").alias("block_id")), "node_id")
    out = blocked_search(tagged, probes, queries, dims=dims)
    return out.withColumnRenamed("block_id", "cluster_id")


def cluster_sizes(labels: DataFrame) -> DataFrame:
    return labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n"))


def _update_centroids(base: DataFrame, ids, C, dims: int):
    """One k-means round: assign every profile, then move each non-empty cluster to its mean.

    Each task sums its members per cluster in the kernel, so the shuffle
    carries K rows per batch and only the K new centroids reach the driver.
    """
    import numpy as np

    kernel = make_nearest_centroid_kernel(dims, ids, C, emit="sums")
    # Dimension i of the member count is carried as an extra element, so one
    # (cluster_id, i) sum gives the counts and the coordinate sums together.
    parts = (base.select("node_id", "features")
             .mapInArrow(kernel, "cluster_id int, n bigint, sums array<double>")
             .select("cluster_id", F.posexplode(F.concat("sums", F.array(F.col("n").cast("double"))))))
    rows = parts.groupBy("cluster_id", "pos").agg(F.sum("col").alias("s")).collect()
    totals: dict[int, np.ndarray] = {}
    for r in rows:
        totals.setdefault(int(r["cluster_id"]), np.zeros(dims + 1))[int(r["pos"])] = float(r["s"])
    C = C.copy()
    pos = {int(c): i for i, c in enumerate(ids)}
    for cid, v in totals.items():
        if v[dims] > 0:
            C[pos[cid]] = v[:dims] / v[dims]
    return C


def repeatable_index(profiles: DataFrame, k: int | None = None, rounds: int = 3,
                     dims: int = DIMS) -> tuple[DataFrame, DataFrame]:
    """Deterministic k-means: returns ``(labels, centroids)``.

    Cluster ``c`` is seeded with the profile of rank ``c`` in ascending
    node_id order.  Each round assigns every profile to its nearest centroid
    (ties to the lower id) and moves each non-empty cluster to its members'
    mean; an empty cluster keeps its centroid.  After ``rounds`` rounds every
    profile is assigned once more.  Labels are ``(node_id, cluster_id,
    distance, features)``, lazy over ``profiles``; store them (as the plans
    do) when they feed several searches.  Each round is one distributed pass;
    only the K centroids return to the driver, as in any k-means.
    """
    import numpy as np

    spark = profiles.sparkSession
    base = profiles.select("node_id", "features")
    if k is None:
        k = cluster_count(base.count())
    if k > MAX_CENTROIDS:
        raise ValueError(f"{k} centroids exceed the shipped-table bound {MAX_CENTROIDS}")
    seeds = base.orderBy("node_id").limit(k).collect()
    ids = np.arange(len(seeds), dtype=np.int64)
    C = np.asarray([[float(x) for x in r["features"]] for r in seeds], dtype=np.float64).reshape(-1, dims)
    for _ in range(rounds):
        C = _update_centroids(base, ids, C, dims)
    centroids = spark.createDataFrame([(int(i), [float(x) for x in c]) for i, c in zip(ids, C)], CENTROID_SCHEMA)
    labels = assign_clusters(base, centroids, dims, keep_features=True)
    return labels, centroids
