"""Weighted similarity search over tables of feature vectors, on Spark.

Profiles are rows of a node table with ``feature_1`` … ``feature_50`` columns;
queries bring their own centre, per-dimension weights and radius.  The package
finds the profiles within each query's weighted radius (exactly, or pruned by
k-means clusters, bounding boxes or a PCA projection), builds k-nearest
neighbour graphs, and reports and compares the searches, all as DataFrame
operators that Spark plans, partitions and shuffles.

Layout:

* ``sources``   – reading profile and query tables, latest-version merge,
  query parsing and validation, table sinks.
* ``functions`` – column expressions (distances, box bounds, token checks).
* ``operators`` – searches, graph, clustering, PCA, result shaping and data
  quality operators, plus the vectorised Arrow kernels they use.
* ``plans``     – table-level queries ``(spark, data_dir) -> DataFrame`` and
  end-to-end jobs that write their outputs.
* ``streaming`` – Structured Streaming versions of validation, search,
  counting, profile upsert and cluster assignment.
"""

DIMS = 50

__all__ = ["DIMS"]
