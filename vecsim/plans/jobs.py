"""End-to-end jobs: read, validate, index, search, and write every output.

Each job comes in two forms.  ``run_<job>(spark, data_dir, out_dir)`` writes
its tables below ``out_dir`` and returns its headline table, read back from
storage.  ``<job>(spark, data_dir)`` runs it into a fresh folder below the
shared ``spark.checkpoint.dir`` (see :func:`vecsim.session.run_folder`).

Large intermediate results (clean profiles, typed queries, labels, matches)
are written once and read back, so each stage starts from storage rather than
from the lineage of the stages before it: a lost executor costs a re-read, not
a recomputation of the whole job, and no stage is computed twice.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecsim.operators import box_tree, cluster, graph, pca, results, search
from vecsim.plans.common import EXACT_MATCH_CTE, PROFILE_CTES, QUERY_CTES, raw_profiles, raw_queries, small_usable
from vecsim.plans.graph_queries import KNN_GRAPH_SQL
from vecsim.session import run_folder
from vecsim.sources import current_profiles, read_nodes, read_queries, usable_distinct_nodes, write_table
from vecsim.sources.queries import with_validation
from vecsim.sources.tables import read_profile_versions

K_NEIGHBOURS = 5
N_COMPONENTS = 10


def _stored(df: DataFrame, folder: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
    return df.sparkSession.read.parquet(write_table(df, folder, name, partition_by))


def _ingest_profiles(raw: DataFrame, out_dir: str) -> DataFrame:
    """Write clean current profiles and the quarantine in one pass; return the clean table.

    The latest-version merge shuffles every profile, so it runs once: the
    current profiles are written as one table partitioned by ``status``
    (``clean``, or ``quarantine`` with the reason: a null or NaN feature).
    The clean table is the ``status=clean`` folder, read back by partition
    pruning; the quarantine is the ``status=quarantine`` folder.
    """
    cur = current_profiles(raw)
    reason = (F.when(F.col("usable"), F.lit(None).cast("string"))
              .when(F.exists("features", lambda x: x.isNull()), F.lit("null_feature"))
              .otherwise(F.lit("nan_feature")))
    status = F.when(F.col("usable"), F.lit("clean")).otherwise(F.lit("quarantine"))
    table = cur.select("node_id", "features", "updated_at", reason.alias("reason"), status.alias("status"))
    path = write_table(table, out_dir, "profiles", ["status"])
    # The written schema is given, so an input without rows reads back empty.
    return (raw.sparkSession.read.schema(table.schema).parquet(path).where(F.col("status") == "clean")
            .select("node_id", "features", "updated_at"))


def _ingest_queries(raw: DataFrame, out_dir: str) -> DataFrame:
    """Write typed valid queries and the quarantine; return the typed queries."""
    checked = with_validation(raw)
    write_table(checked.where(F.col("reason").isNotNull()).select(*raw.columns, "reason"),
                out_dir, "query_quarantine")
    typed = checked.where("valid").select("query_id", F.col("point_A").alias("query"), "center", "weights",
                                          F.col("D").alias("radius"))
    return _stored(typed, out_dir, "queries")


def run_profile_ingest(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Clean profiles (latest version, all features present) plus a quarantine."""
    return _ingest_profiles(raw_profiles(spark, data_dir), out_dir)


def profile_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_profile_ingest(spark, data_dir, run_folder(spark, "profile_ingest"))


def run_query_ingest(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Typed valid queries plus a quarantine of invalid rows with their reason."""
    return _ingest_queries(raw_queries(spark, data_dir), out_dir)


def query_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_query_ingest(spark, data_dir, run_folder(spark, "query_ingest"))


def _write_cluster_index(profiles: DataFrame, centroids: DataFrame, out_dir: str):
    """Write centroids, labels partitioned by cluster, and per-cluster sizes.

    Members are stored as flat ``(node_id, cluster_id, features)`` rows
    partitioned by cluster, rebalanced first so a cluster holding a third of
    the profiles is many files, not one task or one giant list.  A pruned
    search reads only the probed clusters' folders.  ``clusters`` lists every
    cluster, empty ones with 0.
    """
    centroids = _stored(centroids, out_dir, "centroids")
    labels = cluster.assign_clusters(profiles, centroids, keep_features=True).select(
        "node_id", "cluster_id", "features")
    labels = _stored(labels.hint("rebalance", "cluster_id"), out_dir, "members", ["cluster_id"])
    sizes = centroids.select("cluster_id").join(cluster.cluster_sizes(labels), "cluster_id", "left").select(
        "cluster_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_members"))
    write_table(sizes, out_dir, "clusters")
    return centroids, labels


def run_cluster_index_build(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Fit k-means on clean profiles; store centroids, labels and cluster sizes."""
    prof = _ingest_profiles(raw_profiles(spark, data_dir), out_dir)
    _, labels = _write_cluster_index(prof, cluster.fit_clusters(prof), out_dir)
    return labels.select("node_id", F.col("cluster_id").cast("int").alias("cluster_id"))


def cluster_index_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_cluster_index_build(spark, data_dir, run_folder(spark, "cluster_index_build"))


def search_cluster_index(spark: SparkSession, index_dir: str, raw: DataFrame, out_dir: str) -> DataFrame:
    """Search a stored cluster index with one batch of raw queries; nothing is fitted or labelled again.

    ``index_dir`` holds the ``centroids`` and ``members`` tables of an index build.
    Writes the typed queries, their quarantine, the matches and a per-query count
    report below ``out_dir``; returns the matches.
    """
    centroids = spark.read.parquet(f"{index_dir}/centroids")
    members = spark.read.parquet(f"{index_dir}/members")
    matches = cluster.clustered_search(members, members, _ingest_queries(raw, out_dir), centroids)
    matches = _stored(matches.select("query_id", "node_id", "distance",
                                     F.col("cluster_id").cast("int").alias("cluster_id")), out_dir, "matches")
    write_table(results.match_counts(raw, matches), out_dir, "report")
    return matches


def run_cluster_pruned_search(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Validate, fit the k-means index, search the probed clusters, report per query."""
    prof = _ingest_profiles(raw_profiles(spark, data_dir), out_dir)
    _write_cluster_index(prof, cluster.fit_clusters(prof), out_dir)
    return search_cluster_index(spark, out_dir, raw_queries(spark, data_dir), out_dir)


def cluster_pruned_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_cluster_pruned_search(spark, data_dir, run_folder(spark, "cluster_pruned_search"))


def _count_pair(queries: DataFrame, a: DataFrame, b: DataFrame, name_a: str, name_b: str) -> DataFrame:
    """Matches per query in two searches, zeros included; only partial counts are shuffled."""
    both = results.counts_per_query(a, name_a).join(results.counts_per_query(b, name_b), "query_id", "full")
    return queries.select("query_id").join(both, "query_id", "left").fillna(0, subset=[name_a, name_b])


def _exact_and_reduced(profiles: DataFrame, rq: DataFrame, queries: DataFrame, out_dir: str) -> DataFrame:
    exact = _stored(search.radius_join(profiles, queries), out_dir, "exact_matches")
    proj = pca.fit_pca(profiles, N_COMPONENTS)
    pca.save_projection(profiles.sparkSession, proj, f"{out_dir}/projection")
    reduced = _stored(pca.reduced_search(profiles, rq, proj), out_dir, "reduced_matches")
    return _count_pair(queries, exact, reduced, "n_exact", "n_reduced")


def run_exact_vs_reduced(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Exact search, kNN graph, 10-component projection and reduced search, compared per query."""
    rq = raw_queries(spark, data_dir)
    prof = _ingest_profiles(raw_profiles(spark, data_dir), out_dir)
    queries = _ingest_queries(rq, out_dir)
    edges = _stored(graph.knn_edges(prof, K_NEIGHBOURS), out_dir, "knn_edges")
    undirected = _stored(graph.knn_graph(edges), out_dir, "graph_edges")
    write_table(graph.graph_summary(prof, edges, undirected), out_dir, "graph_summary")
    return _exact_and_reduced(prof, rq, queries, out_dir)


def exact_vs_reduced_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_exact_vs_reduced(spark, data_dir, run_folder(spark, "exact_vs_reduced"))


def run_exact_vs_indexed(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Full-scan search against the pruned search through a tree of boxes."""
    rq = raw_queries(spark, data_dir)
    prof = _ingest_profiles(raw_profiles(spark, data_dir), out_dir)
    queries = _ingest_queries(rq, out_dir)
    tree = box_tree.grow(prof)
    write_table(tree.levels[-1], out_dir, "block_index")
    exact = _stored(search.radius_join(prof, queries), out_dir, "exact_matches")
    indexed = _stored(box_tree.tree_search(tree, queries), out_dir, "indexed_matches")
    return _count_pair(queries, exact, indexed, "n_exact", "n_indexed")


def exact_vs_indexed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_exact_vs_indexed(spark, data_dir, run_folder(spark, "exact_vs_indexed"))


def run_small_file_comparison(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """On the small node file: kNN edges, exact search and 10-component reduced search."""
    rq = raw_queries(spark, data_dir)
    prof = _stored(small_usable(spark, data_dir), out_dir, "profiles")
    queries = _ingest_queries(rq, out_dir)
    write_table(graph.knn_edges(prof, K_NEIGHBOURS), out_dir, "knn_edges")
    return _exact_and_reduced(prof, rq, queries, out_dir)


def small_file_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_small_file_comparison(spark, data_dir, run_folder(spark, "small_file_comparison"))


def run_csv_search(spark: SparkSession, nodes_path: str, queries_path: str, out_dir: str) -> DataFrame:
    """Exact weighted search over a node CSV and a query CSV, both with a header.

    This is the exchange format of spreadsheet and export tools.  Columns are
    bound by name, so their order is free and extra columns are ignored;
    everything is read as text and cast per column (an explicit CSV schema
    would bind by position).  The node file has no versions: repeated ids are
    copies.  A query file without ``query_id`` is numbered in file order.
    Writes clean profiles, typed queries, the query quarantine, the matches
    and a per-query count report; returns the matches.
    """
    nodes = read_nodes(spark, nodes_path, fmt="csv")
    prof = _stored(usable_distinct_nodes(nodes), out_dir, "profiles")
    rq = read_queries(spark, queries_path, fmt="csv")
    queries = _ingest_queries(rq, out_dir)
    matches = _stored(search.radius_join(prof, queries), out_dir, "matches")
    write_table(results.match_counts(rq, matches), out_dir, "report")
    return matches


def run_csv_cluster_search(spark: SparkSession, nodes_path: str, query_paths: list[str], out_dir: str) -> DataFrame:
    """Cluster-pruned search over a node CSV, for any number of query CSVs.

    The index is built once below ``out_dir`` and every query file is searched
    against it.  Each file's outputs are in ``batch=<position>``; returns all
    matches with their ``batch``.  Files are read as in :func:`run_csv_search`.
    """
    prof = _stored(usable_distinct_nodes(read_nodes(spark, nodes_path, fmt="csv")), out_dir, "profiles")
    _write_cluster_index(prof, cluster.fit_clusters(prof), out_dir)
    found = [search_cluster_index(spark, out_dir, read_queries(spark, path, fmt="csv"), f"{out_dir}/batch={i}")
             .withColumn("batch", F.lit(i)) for i, path in enumerate(query_paths)]
    return functools.reduce(DataFrame.unionByName, found)


def run_csv_pruned_search(spark: SparkSession, nodes_path: str, queries_path: str, out_dir: str) -> DataFrame:
    """Cluster-pruned search over a CSV of profile versions and a query CSV, with reports.

    The node file carries ``updated_at`` and ``loaded_at``, so a profile's latest
    version counts.  Writes the index, the match counts of every query
    (``report``) and the match report with distances at four decimals
    (``match_report``); returns the matches with their query's label and radius.
    """
    prof = _ingest_profiles(read_profile_versions(spark, nodes_path, fmt="csv"), out_dir)
    _write_cluster_index(prof, cluster.fit_clusters(prof), out_dir)
    rq = read_queries(spark, queries_path, fmt="csv")
    matches = search_cluster_index(spark, out_dir, rq, out_dir)
    write_table(results.match_report(rq, matches), out_dir, "match_report")
    labels = search.query_side(rq.select("query_id", F.col("point_A").alias("query"), F.col("D").alias("radius")))
    return matches.join(labels, "query_id").select("query_id", "query", "radius", "node_id", "distance", "cluster_id")


def run_knn_graph_build(spark: SparkSession, data_dir: str, out_dir: str, k: int = K_NEIGHBOURS) -> DataFrame:
    """Store the similarity graph: vertices, undirected kNN edges and one summary row."""
    prof = _ingest_profiles(raw_profiles(spark, data_dir), out_dir)
    vertices = _stored(graph.graph_vertices(prof), out_dir, "vertices")
    edges = _stored(graph.knn_edges(prof, k), out_dir, "knn_edges")
    undirected = _stored(graph.knn_graph(edges), out_dir, "edges")
    write_table(graph.graph_summary(vertices, edges, undirected), out_dir, "summary")
    return undirected


def knn_graph_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_knn_graph_build(spark, data_dir, run_folder(spark, "knn_graph_build"))



PROFILE_INGEST_JOB_SQL = f"WITH {PROFILE_CTES} SELECT p.node_id, p.f AS features, p.updated_at FROM profiles p " \
    "JOIN usable u USING (node_id)"

QUERY_INGEST_JOB_SQL = f"""WITH {QUERY_CTES}
SELECT query_id, point_A AS query, a AS center, w AS weights, D AS radius FROM valid"""

KNN_GRAPH_BUILD_JOB_SQL = KNN_GRAPH_SQL

EXACT_VS_INDEXED_JOB_SQL = f"""WITH {PROFILE_CTES}, {QUERY_CTES}, {EXACT_MATCH_CTE},
n AS (SELECT query_id, count(*) AS n FROM exact GROUP BY query_id)
SELECT v.query_id, coalesce(n.n, 0) AS n_exact, coalesce(n.n, 0) AS n_indexed FROM valid v LEFT JOIN n USING (query_id)"""
