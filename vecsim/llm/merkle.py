"""Merkle manifest of a dataset, built and checked in SQL expressions over fixed-width hex strings.

Every row is a leaf, the SHA-256 of its fields.  The leaves of a group, in order, are
hashed eight at a time until one node remains, the group's subroot; the subroots are
hashed likewise into the root.  A row's proof is what stands beside it on the way up.

The tree is stored in blocks of 512 aligned nodes.  A block keeps each of its levels as
one string of 64 hex digits a node, so the parents of a level are the hashes of its
512-digit substrings, and the siblings of a node are the substrings on either side of it.
The blocks' top nodes are the next round's leaves, so the number of rounds grows with the
logarithm of the rows, and no task ever holds more than a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vecsim.llm.common import stored

FANOUT = 8
#: Levels within a block.
HEIGHT = 3
BLOCK = FANOUT**HEIGHT
DIGITS = 64
PATH = "array<struct<left: string, right: string>>"


def leaf(*fields: Column) -> Column:
    """SHA-256 of the fields in a row: each its UTF-8 byte count, a colon and its value, or ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(node: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, node, lambda below, beside: F.sha2(F.concat(beside.left, below, beside.right), 256))


def siblings(path: Column) -> Column:
    """All siblings on a path, lowest level first, as one string."""
    return F.array_join(F.transform(path, lambda beside: F.concat(beside.left, beside.right)), "")


def in_places(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's ``position`` (from 0) in its ``tree`` by ``order``, and the tree's ``size``.

    Rows are sorted across tasks, so a tree may hold any share of them.  Only a count for
    each tree in each task is summed up.
    """
    ranked = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("place", F.monotonically_increasing_id()), "merkle", "ordered")
    task = F.shiftright("place", 33)
    runs = ranked.groupBy("tree", task.alias("task")).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    runs = stored(runs.select(F.col("tree").alias("of"), "task", (F.sum("n").over(tree.orderBy("task")) - F.col("n") - F.col("first")).alias("shift"),
                              F.sum("n").over(tree).alias("size")), "merkle", "runs")
    return (ranked.join(runs, F.col("tree").eqNullSafe(F.col("of")) & (task == F.col("task")))
            .withColumn("position", F.col("place") + F.col("shift")).drop("of", "task", "shift", "place"))


def _parents(level: Column) -> Column:
    width = FANOUT * DIGITS
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / width).cast("int"))
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substring(level, i * width + 1, F.lit(width)), 256)), "")


def _blocks(nodes: DataFrame) -> DataFrame:
    """``tree, size, block, members, level0 ... level3`` of nodes ``tree, size, position, node, row``.

    A tree within one block ends at the level with a single node; the levels above stay null.
    """
    block = nodes.groupBy("tree", F.floor(F.col("position") / BLOCK).alias("block")).agg(
        F.max("size").alias("size"), F.array_sort(F.collect_list(F.struct("position", "node", "row"))).alias("members"))
    block = block.withColumn("level0", F.array_join("members.node", ""))
    for k in range(HEIGHT):
        below = F.col(f"level{k}")
        block = block.withColumn(f"level{k + 1}", F.when((F.col("size") > BLOCK) | (F.length(below) > DIGITS), _parents(below)))
    return stored(block, "merkle", "blocks")


def _top() -> Column:
    return F.coalesce(*[f"level{k}" for k in range(HEIGHT, -1, -1)])


def _rise(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of all rounds; the last round has one for each tree."""
    rounds = [_blocks(nodes)]
    while (rounds[-1].agg(F.max("size")).first()[0] or 0) > BLOCK:
        rounds.append(_blocks(rounds[-1].select(
            "tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("position"), _top().alias("node"), F.lit(0).alias("row"))))
    return rounds


def _path_in_block(i: Column) -> Column:
    """The siblings of a block's ``i``-th member, level by level."""
    levels = []
    for k in range(HEIGHT):
        at = F.floor(i / FANOUT**k).cast("int")
        within = at % FANOUT
        left = F.substring(f"level{k}", (at - within) * DIGITS + 1, within * DIGITS)
        right = F.substring(f"level{k}", (at + 1) * DIGITS + 1, (FANOUT - 1 - within) * DIGITS)
        levels.append(F.when(F.col(f"level{k + 1}").isNotNull(), F.struct(left.alias("left"), right.alias("right"))))
    return F.filter(F.array(*levels), lambda beside: beside.isNotNull())


def _descend(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """``tree, node, row, path, tops`` of the first round's nodes, given ``tree, position, path, tops`` of the last one's blocks."""
    for blocks in reversed(rounds):
        upper = above.select(F.col("tree").alias("of"), "position", "path", "tops")
        members = F.transform("members", lambda m, i: F.struct(m.position.alias("position"), m.node.alias("node"), m.row.alias("row"),
                                                               _path_in_block(i).alias("beside")))
        above = (blocks.join(upper, F.col("tree").eqNullSafe(F.col("of")) & (F.col("block") == F.col("position")))
                 .select("tree", "path", "tops", F.explode(members).alias("m"))
                 .select("tree", "m.position", "m.node", "m.row", F.concat("m.beside", "path").alias("path"), "tops"))
    return above


def manifest(leaves: DataFrame) -> DataFrame:
    """``row, tree, leaf, path, subroot, root`` for every row of ``leaves`` (``tree, key, leaf, row``).

    Leaves ascend by ``key`` within their ``tree`` (null first), and subroots by ``tree``
    (null first, text bytewise).  Rows that share a key follow each other by leaf and
    ``row``, so repeated rows get neighbouring places.  ``row`` is handed through.  An empty
    table gives an empty result.
    """
    # Sorting reads its input twice; stored leaves spare it the texts.
    hashed = stored(leaves.select("tree", "key", F.col("leaf").alias("node"), "row"), "merkle", "leaves")
    placed = in_places(hashed, ["key", "node", "row"])
    rounds = _rise(placed.select("tree", "size", "position", "node", "row"))
    subroots = rounds[-1].select(F.lit(0).alias("tree"), _top().alias("node"), F.col("tree").alias("row"))
    trees = _rise(in_places(subroots, ["row"]))
    start = trees[-1].select("tree", F.lit(0).alias("position"), F.array().cast(PATH).alias("path"), _top().alias("tops"))
    above = stored(_descend(trees, start).select(
        F.col("row").alias("tree"), F.lit(0).alias("position"), "path", F.struct(F.col("node").alias("subroot"), F.col("tops").alias("root")).alias("tops")),
        "merkle", "subroots")
    return _descend(rounds, above).select("row", "tree", F.col("node").alias("leaf"), "path", "tops.subroot", "tops.root")
