"""A tree of bounding boxes over profiles, for searches that skip what is out of reach.

A node with too many members is divided among seeds, members picked by hash: each member
joins its nearest seed.  Nearby profiles thus share a leaf, and leaves stay small however
many profiles there are and wherever they crowd.  All nodes of a level are divided in one
round, in slices of bounded size, and the number of rounds grows with the logarithm of the
table.  Every node keeps its box, the smallest and largest value of each feature.

Searches go down level by level.  Each level is a join of what is still in reach with the
children of the nodes it has reached, so neither the tree nor the queries need fit anywhere.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vecsim import DIMS
from vecsim.functions.vectors import box_lower_bound
from vecsim.operators.blocked import blocked_search
from vecsim.operators.kernels import make_nearest_seed_kernel
from vecsim.sources.sinks import stored

#: Members a leaf may have before it is divided.
LEAF_ROWS = 2_000
#: A node's number is its parent's times ``FANOUT`` plus its seed's, so four levels fit into an int.
FANOUT = 128
MAX_DEPTH = 4
#: Members of a node that one task assigns to seeds at a time.
SLICE_ROWS = 20_000
#: Members of one or a few leaves, which searches read at a time.
ROW_GROUP_BYTES = 500_000


class BoxTree(NamedTuple):
    """``members`` carry their leaf in ``node``; ``levels`` list the nodes from the top: node, parent, lo, hi, n_members."""

    members: DataFrame
    levels: list[DataFrame]


def _divide(members: DataFrame, large: DataFrame, leaf_rows: int, depth: int, dims: int) -> DataFrame:
    """Members of the ``large`` nodes with the number of their new node."""
    seeds_wanted = F.least(F.lit(FANOUT), F.ceil(4 * F.col("n") / leaf_rows))
    slices = F.ceil(F.col("n") / SLICE_ROWS)
    inside = members.join(large, "node")
    # The round's number changes the choice, should copies of one profile have taken all places before.
    chance = Window.partitionBy("node").orderBy(F.xxhash64("features", F.lit(depth)), "node_id")
    seeds = (inside.withColumn("seed", F.row_number().over(chance)).where(F.col("seed") <= FANOUT).where(F.col("seed") <= seeds_wanted)
             .select("node", F.explode(F.sequence(F.lit(0), slices.cast("int") - 1)).alias("slice"), "seed", "features"))
    # Both sides derive from one frame; fresh aliases keep their columns distinct.
    sliced = inside.select(*[F.col(name).alias(name) for name in members.columns], F.pmod(F.xxhash64("node_id"), slices).cast("int").alias("slice"))
    return sliced.groupBy("node", "slice").cogroup(seeds.groupBy("node", "slice")).applyInArrow(
        make_nearest_seed_kernel(dims, FANOUT, members.columns), members.schema)


def boxes(members: DataFrame, node: Column, dims: int = DIMS) -> DataFrame:
    f = F.col("features")
    return members.groupBy(node.alias("node")).agg(
        F.array(*[F.min(f[i]) for i in range(dims)]).alias("lo"), F.array(*[F.max(f[i]) for i in range(dims)]).alias("hi"),
        F.count(F.lit(1)).alias("n_members"))


def grow(profiles: DataFrame, dims: int = DIMS, leaf_rows: int = LEAF_ROWS) -> BoxTree:
    """Build the tree over ``profiles``: node_id, features and any other columns, which members keep.

    Leaves hold at most ``leaf_rows`` members, unless more share one vector or the
    fourth level is reached.
    """
    members, depth = stored(profiles.withColumn("node", F.lit(0)), "box_tree", "members_0"), 0
    while depth < MAX_DEPTH:
        sizes = members.groupBy("node").agg(F.count(F.lit(1)).alias("n"), (F.min("features") != F.max("features")).alias("differ"))
        large = stored(sizes.where((F.col("n") > leaf_rows) & F.col("differ")).select("node", "n"), "box_tree", "large")
        if large.isEmpty():
            break
        settled = members.join(large, "node", "left_anti").select(*members.columns).withColumn("node", F.col("node") * FANOUT)
        depth += 1
        members = stored(settled.unionByName(_divide(members, large, leaf_rows, depth, dims)), "box_tree", f"members_{depth}")
    if depth:
        # Neighbouring leaves share files, so that a search skips files, and parts of files, without a leaf in reach.
        members = stored(members.repartitionByRange("node").sortWithinPartitions("node"), "box_tree", "members", ROW_GROUP_BYTES)
    levels = [stored(boxes(members, F.col("node"), dims).withColumn("parent", F.floor(F.col("node") / FANOUT).cast("int")), "box_tree", "leaves")]
    for _ in range(depth - 1):
        lower = levels[0]
        upper = lower.groupBy(F.col("parent").alias("node")).agg(
            *[F.array(*[f(F.col(name)[i]) for i in range(dims)]).alias(name) for name, f in (("lo", F.min), ("hi", F.max))],
            F.sum("n_members").alias("n_members"))
        levels.insert(0, stored(upper.withColumn("parent", F.floor(F.col("node") / FANOUT).cast("int")), "box_tree", "nodes"))
    return BoxTree(members, levels)


def descend(searches: DataFrame, levels: list[DataFrame], in_reach: Column) -> DataFrame:
    """``searches`` with each leaf (``node, lo, hi``) that ``in_reach`` holds for, as for all nodes above it.

    ``in_reach`` compares columns of ``searches`` with a node's ``lo`` and ``hi``.
    """
    found = searches.withColumn("node", F.lit(0))
    for i, level in enumerate(levels):
        children = level.select("parent", F.col("node").alias("child"), "lo", "hi")
        # The first level has at most FANOUT nodes, which all searches meet.
        children = F.broadcast(children) if i == 0 else children
        found = found.drop("lo", "hi").join(children, F.col("node") == F.col("parent")).where(in_reach)
        found = found.select(*searches.columns, F.col("child").alias("node"), "lo", "hi")
    return found


def probe_tree(queries: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Pairs of queries and leaves whose box can hold a match: query_id, block_id."""
    bound = box_lower_bound(F.col("lo"), F.col("hi"), F.col("center"), F.col("weights"))
    reached = descend(queries.select("query_id", "center", "weights", "radius"), levels, bound <= F.col("radius"))
    return reached.select("query_id", F.col("node").alias("block_id"))


def tree_search(tree: BoxTree, queries: DataFrame, dims: int = DIMS, strategy: str = "auto") -> DataFrame:
    """Exact weighted radius search through the tree: query_id, node_id, distance.

    ``queries`` are parsed valid queries.  Equal to the full scan; a leaf is read
    only for queries whose radius reaches its box.
    """
    members = tree.members.select("node_id", "features", F.col("node").alias("block_id"))
    probes = stored(probe_tree(queries, tree.levels), "box_tree", "probes")
    return blocked_search(members, probes, queries, dims=dims, strategy=strategy).select("query_id", "node_id", "distance")
