"""Radius searches: every profile within each query's weighted radius.

The match condition is ``sqrt(Σ w_i·(x_i − a_i)²) <= D``, inclusive, compared
after the square root (a negative ``D`` matches nothing).  All searches return
the flat match layout ``(query_id, node_id, distance)`` so that counting,
reporting and comparison work with any of them.

Physical strategies for the query × profile theta join (:func:`radius_join`):

``broadcast``
    The query batch is counted; when it holds at most
    ``broadcast_max_queries`` queries it is shipped once to every executor as a
    broadcast variable and profiles are scored where they lie
    (``mapInArrow``): one scan, no shuffle of the large side.
``chunked``
    For batches up to ``MAX_QUERY_CHUNKS`` times the broadcast bound.  The
    batch is cut into chunks of equal size, each a broadcast
    within the bound, and one scan of the profiles scores every batch of rows
    against all chunks.  Profiles are read once and never shuffled.
``tree``
    For larger batches.  Profiles are put into a tree of boxes, and each leaf meets
    only the queries whose radius reaches it, in slices of bounded size.  A profile is
    copied once for each slice of its own leaf's queries, not for every query tile.
``tiled``
    The same without a tree.  Profiles are hashed into node tiles and
    queries into query tiles; each (node tile, query tile) pair is one cogroup
    group scored by the Arrow kernel.  Profiles are replicated once per query
    tile and queries once per node tile, so memory per task is bounded by the
    tile sizes, not by the inputs.
``sql``
    The join written with built-in expressions: a broadcast nested-loop join
    with the distance predicate.  Exact and simple, but it evaluates
    higher-order functions per pair; kept as the reference the kernels are
    checked against.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecsim import DIMS
from vecsim.functions.vectors import euclidean_distance, scale_by_weights, weighted_distance
from vecsim.operators import box_tree
from vecsim.operators.kernels import (
    make_nearest_map_kernel,
    make_radius_cogroup_kernel,
    make_radius_map_kernel,
)
from vecsim.session import default_parallelism
from vecsim.sources.queries import centre_only_queries, valid_queries
from vecsim.sources.sinks import stored

# Queries broadcast at most (about 0.8 kB each at 50 dimensions: ≈ 16 MB).
BROADCAST_MAX_QUERIES = 20_000
# Queries per query tile in the tiled strategy.
QUERY_TILE_ROWS = 20_000
# Query chunks that one scan of the profiles holds before the tiled strategy is used (≈ 256 MB a worker).
MAX_QUERY_CHUNKS = 16
# Profiles per node tile in the tiled strategy (≈ 8 MB of features at 50 dimensions).
NODE_TILE_ROWS = 20_000

MATCH_COLUMNS = ["query_id", "node_id", "distance"]


def _type_of(df: DataFrame, name: str) -> str:
    return df.schema[name].dataType.simpleString()


def radius_join(profiles: DataFrame, queries: DataFrame, *, dims: int = DIMS, weighted: bool = True,
                strategy: str = "auto", broadcast_max_queries: int = BROADCAST_MAX_QUERIES,
                node_tiles: int | None = None, query_tile_rows: int = QUERY_TILE_ROWS,
                node_key: str = "node_id", query_key: str = "query_id", nearest: int | None = None, pieces=None) -> DataFrame:
    """Theta join of ``profiles(node_key, features)`` and
    ``queries(query_key, center, weights, radius)`` on the radius predicate.

    Returns ``(query_key, node_key, distance)``.  ``weighted=False`` ignores
    weights (and needs no ``weights`` column).  Queries with a null radius
    match nothing.

    With ``nearest``, matches that cannot be among a query's ``nearest`` closest
    may be left out, so that no task returns or sorts more than it must.
    ``pieces`` is another way to find the pairs of a block, for the strategies
    that scan the profiles (see :func:`vecsim.operators.kernels.make_checked_pieces`).
    """
    spark = profiles.sparkSession
    qcols = [query_key, "center", "radius"] + (["weights"] if weighted else [])
    q = queries.select(*qcols).where(F.col("radius").isNotNull())
    p = profiles.select(node_key, "features")
    schema = (f"{query_key} {_type_of(q, query_key)}, {node_key} {_type_of(p, node_key)}, "
              "distance double")

    if strategy == "sql":
        w = F.col("q.weights") if weighted else None
        dist = (weighted_distance(F.col("p.features"), F.col("q.center"), w) if weighted
                else euclidean_distance(F.col("p.features"), F.col("q.center")))
        n_q = q.count()
        if n_q > broadcast_max_queries:
            raise ValueError(f"{n_q} queries exceed the broadcast bound {broadcast_max_queries}")
        joined = p.alias("p").join(F.broadcast(q.alias("q")), dist <= F.col("q.radius"))
        return joined.select(F.col(f"q.{query_key}").alias(query_key), F.col(f"p.{node_key}").alias(node_key),
                             dist.alias("distance"))

    if strategy not in ("auto", "broadcast", "chunked", "tree", "tiled"):
        raise ValueError(f"unknown strategy {strategy!r}")
    n_q = q.count()
    if strategy == "broadcast" or (strategy == "auto" and n_q <= broadcast_max_queries):
        if n_q > broadcast_max_queries:
            raise ValueError(f"{n_q} queries exceed the broadcast bound {broadcast_max_queries}")
        chunk = _broadcast_queries(q, dims, weighted, query_key)
        return _scanned(p, [chunk], dims, weighted, schema, node_key, query_key, nearest, pieces)
    n_chunks = max(1, math.ceil(n_q / max(1, broadcast_max_queries)))
    if strategy == "chunked" or (strategy == "auto" and n_chunks <= MAX_QUERY_CHUNKS):
        size = math.ceil(n_q / n_chunks)
        return _chunked_join(p, q, n_chunks, size, dims, weighted, schema, node_key, query_key, nearest, pieces)
    if strategy in ("auto", "tree"):
        return _tree_join(p, q, dims, weighted, node_key, query_key)
    # Node tiles are bounded by rows, so a group's profiles fit in task memory.
    t_n = node_tiles or max(default_parallelism(spark), math.ceil(p.count() / NODE_TILE_ROWS))
    t_q = max(1, math.ceil(n_q / max(1, query_tile_rows)))
    # Tile keys are ints on both sides so equal keys meet in one partition.
    nodes_t = (p.withColumn("ntile", F.pmod(F.xxhash64(node_key), F.lit(t_n)).cast("int"))
               .withColumn("qtile", F.explode(F.sequence(F.lit(0), F.lit(t_q - 1)))))
    queries_t = (q.withColumn("qtile", F.pmod(F.xxhash64(query_key), F.lit(t_q)).cast("int"))
                 .withColumn("ntile", F.explode(F.sequence(F.lit(0), F.lit(t_n - 1)))))
    kernel = make_radius_cogroup_kernel(dims, weighted, node_key, query_key)
    return (nodes_t.groupBy("ntile", "qtile")
            .cogroup(queries_t.groupBy("ntile", "qtile"))
            .applyInArrow(kernel, schema))


def _scanned(p, chunks, dims, weighted, schema, node_key, query_key, nearest, pieces):
    """One scan of the profiles against broadcast queries."""
    if nearest is None:
        kernel = make_radius_map_kernel(dims, weighted, chunks, node_key, query_key, pieces)
    else:
        kernel = make_nearest_map_kernel(dims, weighted, chunks, nearest, node_key, query_key)
    return p.mapInArrow(kernel, schema)


def _tree_join(p: DataFrame, q: DataFrame, dims: int, weighted: bool, node_key: str, query_key: str) -> DataFrame:
    weights = F.col("weights") if weighted else F.array_repeat(F.lit(1.0), dims)
    queries = stored(q.select(F.col(query_key).alias("query_id"), "center", weights.alias("weights"), "radius"), "tree_join", "queries")
    # Profiles are dealt out by row: very many may share what ``node_key`` holds.
    row = F.struct(F.monotonically_increasing_id().alias("row"), F.col(node_key).alias("key"))
    profiles = stored(p.select(row.alias("node_id"), "features"), "tree_join", "profiles")
    found = box_tree.tree_search(box_tree.grow(profiles, dims), queries, dims)
    return found.select(F.col("query_id").alias(query_key), F.col("node_id.key").alias(node_key), "distance")


def _chunked_join(p, q, n_chunks, size, dims, weighted, schema, node_key, query_key, nearest, pieces):
    """One scan of the profiles against ``n_chunks`` broadcasts of ``size`` queries each."""
    return _scanned(p, _numbered_chunks(q, n_chunks, size, dims, weighted, query_key), dims, weighted, schema, node_key, query_key, nearest, pieces)


def query_chunks(q: DataFrame, n_q: int, dims: int, weighted: bool, query_key: str = "query_id") -> list:
    """Broadcasts that together hold all ``n_q`` queries, each within the broadcast bound."""
    if n_q <= BROADCAST_MAX_QUERIES:
        return [_broadcast_queries(q, dims, weighted, query_key)]
    n_chunks = math.ceil(n_q / BROADCAST_MAX_QUERIES)
    return _numbered_chunks(q, n_chunks, math.ceil(n_q / n_chunks), dims, weighted, query_key)


def _numbered_chunks(q, n_chunks, size, dims, weighted, query_key):
    """``n_chunks`` broadcasts of ``size`` queries each.

    Chunks are exact ranges of a position that follows the hash of the key (numbered
    in parallel, for keys of any type), and each is collected and broadcast by itself,
    so the driver holds one at a time.
    """
    from vecsim.operators.ordered import dense_index

    # Numbered once and stored, so each chunk's collect reads the stored batch.
    numbered = dense_index(q.withColumn("_hash", F.xxhash64(query_key)), "_hash", "_pos").drop("_hash").checkpoint()
    return [_broadcast_queries(
        numbered.where((F.col("_pos") >= c * size) & (F.col("_pos") < (c + 1) * size)), dims, weighted, query_key)
        for c in range(n_chunks)]


def _broadcast_queries(q: DataFrame, dims: int, weighted: bool, query_key: str):
    """Ship one chunk of queries to every executor as ``(query_ids, centres, weights, radii)`` arrays."""
    import numpy as np

    table = q.toArrow()
    n = table.num_rows

    def matrix(name):
        if n == 0:
            return np.empty((0, dims))
        vals = table.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False)
        if vals.size != n * dims:
            raise ValueError(f"query vectors must have {dims} elements")
        return vals.astype(np.float64).reshape(n, dims)

    qids = table.column(query_key).to_numpy(zero_copy_only=False)
    radii = table.column("radius").to_numpy(zero_copy_only=False).astype(np.float64)
    return q.sparkSession.sparkContext.broadcast((qids, matrix("center"), matrix("weights") if weighted else None, radii))


def radius_search(profiles: DataFrame, raw_queries: DataFrame, *, dims: int = DIMS,
                  strategy: str = "auto", **kw) -> DataFrame:
    """Exact weighted radius search: the ground truth for every other search.

    ``profiles(node_id, features)`` must be usable (no null or NaN features);
    ``raw_queries`` is the raw batch, parsed and validated here.  Returns
    query_id, query (label), radius, node_id, distance.
    """
    q = valid_queries(raw_queries, dims)
    m = radius_join(profiles, q, dims=dims, weighted=True, strategy=strategy, **kw)
    labels = query_side(q.select("query_id", "query", "radius"))
    return m.join(labels, "query_id").select("query_id", "query", "radius", "node_id", "distance")


def query_side(df: DataFrame, bound: int = BROADCAST_MAX_QUERIES) -> DataFrame:
    """Mark a per-query table for broadcast when its counted size is within ``bound``.

    Joining matches with per-query labels or counts then needs no shuffle of
    the matches, which a query matching a third of all profiles would skew.
    Beyond the bound the join is left to Spark (with AQE skew splitting).
    """
    return F.broadcast(df) if df.count() <= bound else df


def exact_matches(profiles: DataFrame, raw_queries: DataFrame, *, dims: int = DIMS,
                  strategy: str = "auto", **kw) -> DataFrame:
    """Exact weighted matches in the flat layout (query_id, node_id, distance)."""
    q = valid_queries(raw_queries, dims)
    return radius_join(profiles, q, dims=dims, weighted=True, strategy=strategy, **kw)


def unweighted_radius_search(profiles: DataFrame, raw_queries: DataFrame, *, dims: int = DIMS,
                             strategy: str = "auto", **kw) -> DataFrame:
    """Radius join by plain Euclidean distance, weights ignored.

    Queries need only a centre of ``dims`` numbers and a radius that is not
    null or NaN.
    """
    q = centre_only_queries(raw_queries, dims)
    return radius_join(profiles, q, dims=dims, weighted=False, strategy=strategy, **kw)


# ---------------------------------------------------------------------------
# Single-query operators.  The query is a one-row frame; its fields enter the
# profile scan as scalar subqueries, evaluated once and projected as columns,
# so nothing is collected by user code and the profile side stays a plain
# projection with no join.


def _with_query(profiles: DataFrame, parsed_query: DataFrame, names: list[str]) -> DataFrame:
    """Attach one query's fields to every profile row as ``_q_<name>`` columns."""
    cols = [parsed_query.select(n).limit(1).scalar().alias(f"_q_{n}") for n in names]
    return profiles.select("*", *cols)


def _usable(col: str = "features") -> Column:
    return F.forall(col, lambda x: x.isNotNull() & ~F.isnan(x))


def weighted_distances(profiles: DataFrame, parsed_query: DataFrame) -> DataFrame:
    """Score every profile against one query: node_id, distance.

    ``profiles`` carries ``features`` and may hold unusable rows (their
    distance is null).  ``parsed_query`` is one parsed query row.
    """
    p = _with_query(profiles, parsed_query, ["center", "weights"])
    d = weighted_distance(F.col("features"), F.col("_q_center"), F.col("_q_weights"))
    return p.select("node_id", F.when(_usable(), d).alias("distance"))


def euclidean_distances(profiles: DataFrame, parsed_query: DataFrame) -> DataFrame:
    """Plain Euclidean distance of every profile to one query's centre."""
    p = _with_query(profiles, parsed_query, ["center"])
    d = euclidean_distance(F.col("features"), F.col("_q_center"))
    return p.select("node_id", F.when(_usable(), d).alias("distance"))


def radius_filter(profiles: DataFrame, parsed_query: DataFrame) -> DataFrame:
    """Profiles within one valid query's weighted radius: node_id, distance.

    An invalid query (null radius) or a negative radius gives no rows.
    """
    p = _with_query(profiles, parsed_query, ["center", "weights", "radius"])
    d = weighted_distance(F.col("features"), F.col("_q_center"), F.col("_q_weights"))
    return p.select("node_id", F.when(_usable(), d).alias("distance"), "_q_radius").where(
        F.col("distance") <= F.col("_q_radius")).drop("_q_radius")


def scale_profiles(profiles: DataFrame, parsed_query: DataFrame) -> DataFrame:
    """Rescale usable profiles by ``sqrt(w)`` of one query: node_id, scaled."""
    p = _with_query(profiles, parsed_query, ["weights"])
    return p.select("node_id", scale_by_weights(F.col("features"), F.col("_q_weights")).alias("scaled"))
