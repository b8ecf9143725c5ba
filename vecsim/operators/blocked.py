"""Exact scoring of (query, block) probes against the members of each block.

Used by cluster-pruned search (blocks are k-means clusters) and box-pruned
search (blocks with per-dimension bounds).  Given probes ``(query_id,
block_id)``, only members of probed blocks are scored, by the same exact kernel
as the full search.

Two physical strategies, chosen after counting the probes:

``broadcast``
    When the probing queries and the probes fit the broadcast bounds, they
    are shipped once to every executor and members are scanned where they
    lie: a filter on the probed block ids (a folder skip when members are
    stored partitioned by block) drops unprobed blocks, and each remaining
    member is scored only against the queries probing its block.  No profile
    is shuffled, and a block holding a third of all profiles is simply many
    scan tasks.
``tiled``
    For probe sets of any size.  One block may hold a third of all profiles,
    and one block may be probed by most queries.  Each block is therefore cut
    into ``ns`` member slices (``ceil(members / tile_rows)``, by id hash) and
    ``nq`` probe slices (``ceil(probes / query_tile_rows)``); members are
    replicated over probe slices and probes over member slices, and each
    (block, member slice, probe slice) is one cogroup group of bounded size.
    Blocks nobody probes drop out in the join with the slice plan, before
    any profile is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecsim import DIMS
from vecsim.operators.kernels import make_probed_block_kernel, make_radius_cogroup_kernel

# Profiles per member slice and probes per probe slice.
TILE_ROWS = 20_000
QUERY_TILE_ROWS = 5_000
# Broadcast bounds: probing queries (≈ 0.8 kB each) and (query, block) probes (≈ 12 B each).
BROADCAST_MAX_QUERIES = 20_000
BROADCAST_MAX_PROBES = 4_000_000
# Probed blocks that are listed in a filter on the member table.
FILTER_MAX_BLOCKS = 10_000


def _block_kernel(dims: int):
    inner = make_radius_cogroup_kernel(dims, True)

    def kernel(nodes, queries):
        import pyarrow as pa

        out = inner(nodes, queries)
        if nodes.num_rows == 0:
            block = pa.nulls(out.num_rows, pa.int32())
        else:
            first = nodes.column("block_id")[0].as_py()
            block = pa.array([first] * out.num_rows, pa.int32())
        return out.append_column("block_id", block)

    return kernel


def blocked_search(tagged: DataFrame, probes: DataFrame, queries: DataFrame, *, dims: int = DIMS,
                   strategy: str = "auto", tile_rows: int = TILE_ROWS,
                   query_tile_rows: int = QUERY_TILE_ROWS) -> DataFrame:
    """Score members of probed blocks: query_id, node_id, distance, block_id.

    ``tagged(node_id, features, block_id)`` are usable profiles with their
    block; ``probes(query_id, block_id)``; ``queries(query_id, center, weights,
    radius)`` parsed valid queries.
    """
    tagged = tagged.select("node_id", "features", F.col("block_id").cast("int").alias("block_id"))
    probes = probes.select("query_id", F.col("block_id").cast("int").alias("block_id"))
    if strategy not in ("auto", "broadcast", "tiled"):
        raise ValueError(f"unknown strategy {strategy!r}")
    if strategy != "tiled":
        probe_table = _collect_within_bounds(probes)
        if probe_table is not None:
            return _broadcast_blocked(tagged, probe_table, queries, dims)
        if strategy == "broadcast":
            raise ValueError("probes exceed the broadcast bounds")
    # Probes are computed once (their lineage may hold an aggregation over all
    # profiles) and stored in the checkpoint folder for the slice plan and the join.
    probes = probes.checkpoint()
    n_nodes = tagged.groupBy("block_id").agg(F.count(F.lit(1)).alias("n_nodes"))
    n_probes = probes.groupBy("block_id").agg(F.count(F.lit(1)).alias("n_probes"))
    plan = n_nodes.join(n_probes, "block_id").select(
        "block_id",
        F.ceil(F.col("n_nodes") / F.lit(tile_rows)).cast("int").alias("ns"),
        F.ceil(F.col("n_probes") / F.lit(query_tile_rows)).cast("int").alias("nq"),
    )
    nodes = (tagged.join(plan, "block_id")
             .withColumn("s", F.pmod(F.xxhash64("node_id"), F.col("ns")).cast("int"))
             .withColumn("t", F.explode(F.sequence(F.lit(0), F.col("nq") - 1)))
             .select("block_id", "s", "t", "node_id", "features"))
    pq = (probes.join(plan, "block_id")
          .withColumn("t", F.pmod(F.xxhash64("query_id"), F.col("nq")).cast("int"))
          .withColumn("s", F.explode(F.sequence(F.lit(0), F.col("ns") - 1)))
          .join(queries.select("query_id", "center", "weights", "radius"), "query_id")
          .select("block_id", "s", "t", "query_id", "center", "weights", "radius"))
    q_type = queries.schema["query_id"].dataType.simpleString()
    n_type = tagged.schema["node_id"].dataType.simpleString()
    schema = f"query_id {q_type}, node_id {n_type}, distance double, block_id int"
    return (nodes.groupBy("block_id", "s", "t")
            .cogroup(pq.groupBy("block_id", "s", "t"))
            .applyInArrow(_block_kernel(dims), schema))


def _collect_within_bounds(probes: DataFrame):
    """The probes as an Arrow table when they fit the broadcast bounds, else None.

    One job: taking ``BROADCAST_MAX_PROBES + 1`` rows both proves the size
    bound and collects the probes, which are small (query id, block id).
    """
    import pyarrow.compute as pc

    table = probes.limit(BROADCAST_MAX_PROBES + 1).toArrow()
    if table.num_rows > BROADCAST_MAX_PROBES:
        return None
    if table.num_rows and pc.count_distinct(table.column("query_id")).as_py() > BROADCAST_MAX_QUERIES:
        return None
    return table


def _broadcast_blocked(tagged: DataFrame, probe_table, queries: DataFrame, dims: int) -> DataFrame:
    import numpy as np
    import pyarrow.compute as pc

    spark = tagged.sparkSession
    q_type = queries.schema["query_id"].dataType.simpleString()
    n_type = tagged.schema["node_id"].dataType.simpleString()
    schema = f"query_id {q_type}, node_id {n_type}, distance double, block_id int"
    if probe_table.num_rows == 0:
        return spark.createDataFrame([], schema)
    # Only the queries that probe some block are shipped (at most BROADCAST_MAX_QUERIES ids).
    probing = pc.unique(probe_table.column("query_id").combine_chunks()).to_pylist()
    q = (queries.select("query_id", "center", "weights", "radius")
         .where(F.col("query_id").isin(probing))
         .toArrow())
    n = q.num_rows
    q_ids = q.column("query_id").combine_chunks()

    def matrix(name):
        if n == 0:
            return np.empty((0, dims))
        vals = q.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False)
        if vals.size != n * dims:
            raise ValueError(f"query vectors must have {dims} elements")
        return vals.astype(np.float64).reshape(n, dims)

    A, W = matrix("center"), matrix("weights")
    R = q.column("radius").to_numpy(zero_copy_only=False).astype(np.float64)
    # Row of each probe's query in A; probes of queries missing from ``queries`` are dropped.
    prow = pc.index_in(probe_table.column("query_id").combine_chunks(), value_set=q_ids).to_numpy(
        zero_copy_only=False)
    pb = probe_table.column("block_id").to_numpy(zero_copy_only=False)
    keep = ~np.isnan(prow.astype(np.float64))
    prow = prow[keep].astype(np.int64)
    pb = pb[keep].astype(np.int64)
    bc = spark.sparkContext.broadcast((q_ids.to_numpy(zero_copy_only=False), A, W, R, pb, prow))
    # The probed block ids (at most one per block) become a literal set: on a
    # member table partitioned by block it is a partition filter, so the scan
    # skips the folders of unprobed blocks.  A longer list would only slow planning.
    probed = np.unique(pb)
    members = tagged.where(F.col("block_id").isin(probed.tolist())) if len(probed) <= FILTER_MAX_BLOCKS else tagged
    return members.select("node_id", "features", "block_id").mapInArrow(
        make_probed_block_kernel(dims, bc), schema)
