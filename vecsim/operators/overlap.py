"""How far two searches of the same profiles agree, counted where the profiles are scanned.

Both searches meet in one scan, so a task knows for each of its profiles which queries match
in either.  Only counts per query leave it.  Listing the matches and joining them would move
a number of rows that grows with profiles times queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecsim import DIMS
from vecsim.operators import pca, results
from vecsim.operators.kernels import make_overlap_map_kernel
from vecsim.operators.search import BROADCAST_MAX_QUERIES, MAX_QUERY_CHUNKS, query_chunks, radius_join


def overlap_counts(profiles: DataFrame, queries: DataFrame, other: DataFrame, projection: pca.Projection | None = None,
                   dims: int = DIMS, max_queries: int = BROADCAST_MAX_QUERIES * MAX_QUERY_CHUNKS) -> DataFrame:
    """Matches of an exact weighted search, of an unweighted one, and those they share: query_id, n_a, n_b, n_common.

    ``queries`` have query_id, center, weights and radius, ``other`` the same without weights.
    With a ``projection`` the unweighted search takes place in its space.  ``profiles`` must
    have unique ids.  Queries without any match may be missing.  Batches of more than
    ``max_queries`` are searched one after the other and their matches joined.
    """
    reduced = other if projection is None else pca.project(other.select("query_id", "radius", "center"), projection, "center").withColumnRenamed("reduced", "center")
    other_dims = dims if projection is None else projection.n_components
    queries, reduced = (q.where(F.col("radius").isNotNull()) for q in (queries, reduced))
    sizes = queries.count(), reduced.count()
    if max(sizes) > max_queries:
        placed = profiles if projection is None else pca.project(profiles.select("node_id", "features"), projection).withColumnRenamed("reduced", "features")
        return results.count_overlap(radius_join(profiles, queries, dims=dims), radius_join(placed, reduced, dims=other_dims, weighted=False), "n_a", "n_b")
    chunks = query_chunks(queries, sizes[0], dims, True), query_chunks(reduced, sizes[1], other_dims, False)
    space = None if projection is None else (projection.mean, projection.components)
    kind = queries.schema["query_id"].dataType.simpleString()
    parts = profiles.select("features").mapInArrow(make_overlap_map_kernel(dims, *chunks, space), f"query_id {kind}, n_a long, n_b long, n_common long")
    return parts.groupBy("query_id").agg(*(F.sum(name).alias(name) for name in ("n_a", "n_b", "n_common")))
