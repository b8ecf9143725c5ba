"""Prefix trie of conversations, built as double arrays in shards and merged at the top.

Conversations are reduced to one digest a turn and sorted by them, so conversations with a
common start stand together.  The sorted table is cut into shards, whatever share of the
rows a single start holds.  A shard numbers its distinct turns densely and packs its trie
into two arrays: turn ``c`` leads from node ``s`` to node ``t = BASE[s] + c`` if
``CHECK[t] == s``.  All conversations walk it at once, which yields the nodes' figures.

Only nodes on a shard's first or last path can continue in its neighbours.  Each shard is
told the last path of the one before it, so that every node is counted as new in one shard
alone.  The figures of shared nodes are then plain sums over their shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vecsim.llm.common import stored

#: Turns in a shard, about.
SHARD_TURNS = 400_000
#: Free places that a group of siblings tries before it goes behind the last node.
TRIES = 64
FREE = -1
NODES = ("node string, parent string, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_words long, shard int, ends array<long>")


class DoubleArray:
    """A trie over dense symbols.  Node 0 is the root; ``step`` follows one symbol from many nodes at once."""

    def __init__(self, symbols: int):
        self.symbols = max(symbols, 1)
        self.base = np.zeros(1024, np.int64)
        self.check = np.full(1024, FREE, np.int64)
        self.check[0] = 0
        self._first_free, self._end = 1, 1

    def step(self, nodes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The children that ``symbols`` lead to; ``FREE`` where there is none."""
        to = self.base[nodes] + symbols
        inside = (to > 0) & (to < len(self.check))
        to = np.where(inside, to, 0)
        return np.where(inside & (self.check[to] == nodes), to, FREE)

    def _reserve(self, places: int) -> None:
        if places > len(self.check):
            more = max(places, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, FREE, np.int64)])

    def _free(self, count: int) -> np.ndarray:
        """The first ``count`` free places."""
        self._reserve(self._end + count)
        width = count
        while True:
            found = np.flatnonzero(self.check[self._first_free:self._first_free + width] == FREE)
            if len(found) >= count:
                return found[:count] + self._first_free
            width *= 2

    def add(self, nodes: np.ndarray, symbols: np.ndarray) -> None:
        """Give childless ``nodes`` their children, as distinct pairs sorted by node and symbol."""
        first = np.flatnonzero(np.diff(nodes, prepend=FREE))
        counts = np.diff(first, append=len(nodes))
        for at, count in zip(first[counts > 1], counts[counts > 1], strict=True):
            self._add_siblings(nodes[at], symbols[at:at + count])
        single = first[counts == 1]
        if len(single):
            places = self._free(len(single))
            self.base[nodes[single]] = places - symbols[single]
            self.check[places] = nodes[single]
            self._first_free, self._end = places[-1] + 1, max(self._end, places[-1] + 1)

    def _add_siblings(self, node: int, symbols: np.ndarray) -> None:
        offsets, place = symbols - symbols[0], self._end
        self._reserve(self._end + TRIES + offsets[-1] + 1)
        if len(symbols) <= TRIES:
            tried = self._free(TRIES)
            tried = tried[tried < self._end]
            self._reserve(self._end + offsets[-1] + 1)
            fits = (self.check[tried[:, None] + offsets] == FREE).all(axis=1)
            place = tried[fits.argmax()] if fits.any() else place
        self.base[node] = place - symbols[0]
        self.check[place + offsets] = node
        self._end = max(self._end, place + offsets[-1] + 1)


def dense_turns(turns: pa.Array, depth: np.ndarray) -> np.ndarray:
    """Numbers for equal turns, ascending by depth first, so that siblings mostly have neighbouring numbers."""
    order = np.argsort(depth, kind="stable")
    numbers = np.empty(len(order), np.int64)
    numbers[order] = turns.take(pa.array(order)).dictionary_encode().indices.to_numpy()
    return numbers


def shard_nodes(shard: int, conv_ids: np.ndarray, lengths: np.ndarray, turns: pa.Array, words: np.ndarray, borrowed: bool) -> pa.Table:
    """Nodes of conversations sorted by their turns, then id.  ``borrowed``: the first one is the last of the shard before.

    ``turns`` and ``words`` hold a digest and a word count for each turn of each conversation in a row.
    """
    starts = np.cumsum(lengths) - lengths
    depth = np.arange(len(turns)) - np.repeat(starts, lengths)
    symbols = dense_turns(turns, depth)
    trie = DoubleArray(int(symbols.max(initial=0)) + 1)
    real = np.ones(len(lengths), bool)
    real[:1] = not borrowed
    at, walking, levels = np.zeros(len(lengths), np.int64), np.arange(len(lengths)), []
    levels.append((np.zeros(1, np.int64), np.zeros(1, np.int64), np.zeros(1, np.int64), walking, at.copy()))
    for d in range(int(lengths.max(initial=0))):
        walking = walking[lengths[walking] > d]
        turn = starts[walking] + d
        pairs, sample = np.unique(at[walking] * trie.symbols + symbols[turn], return_index=True)
        parents, through = np.divmod(pairs, trie.symbols)
        trie.add(parents, through)
        at[walking] = trie.step(at[walking], symbols[turn])
        levels.append((trie.step(parents, through), parents, words[turn[sample]], walking, at[walking]))

    size = len(trie.check)
    n, least = np.zeros(size, np.int64), np.full(size, np.iinfo(np.int64).max)
    old, continued = np.zeros(size, bool), np.zeros(size, bool)
    for nodes, parents, _, rows, places in levels:
        n += np.bincount(places[real[rows]], minlength=size)
        np.minimum.at(least, places[real[rows]], conv_ids[rows[real[rows]]])
        if borrowed and rows[0] == 0:
            old[places[0]] = True
            if places[0]:
                continued[trie.check[places[0]]] = True
    children, leaves, saved = np.zeros(size, np.int64), np.zeros(size, np.int64), np.zeros(size, np.int64)
    for depth_, (nodes, parents, weight, _, _) in reversed(list(enumerate(levels))):
        new = ~old[nodes]
        has_first_child = (children[nodes] > 0) & ~(old[nodes] & continued[nodes])
        leaves[nodes] += new.astype(np.int64) - has_first_child
        saved[nodes] += (n[nodes] - new) * weight
        if depth_:
            np.add.at(children, parents, new)
            np.add.at(leaves, parents, leaves[nodes])
            np.add.at(saved, parents, saved[nodes])

    # Nodes on the borrowed path and on the last one may have parts in other shards; digests of their paths tell them apart.
    keys = {0: "root"}
    for row in {0, len(lengths) - 1}:
        key, place = hashlib.sha256(), np.zeros(1, np.int64)
        for turn in range(starts[row], starts[row] + lengths[row]):
            key.update(turns[turn].as_py())
            place = trie.step(place, symbols[turn:turn + 1])
            keys[int(place[0])] = key.hexdigest()
    nodes = np.concatenate([level[0] for level in levels])
    parents = np.concatenate([level[1] for level in levels])
    depths = np.repeat(np.arange(len(levels)), [len(level[0]) for level in levels])
    kept = n[nodes] > 0
    nodes, parents, depths = nodes[kept], parents[kept], depths[kept]
    ending = np.flatnonzero(real)
    ending = ending[np.argsort(at[ending], kind="stable")]
    low, high = np.searchsorted(at[ending], nodes), np.searchsorted(at[ending], nodes, side="right")
    offsets = np.concatenate([[0], np.cumsum(high - low)])
    members = conv_ids[ending[np.arange(offsets[-1]) + np.repeat(low - offsets[:-1], high - low)]]
    own, above = [keys.get(i) for i in nodes.tolist()], [keys.get(i) for i in parents.tolist()]
    above = [None if d == 0 else key for d, key in zip(depths.tolist(), above, strict=True)]
    return pa.table({
        "node": pa.array(own, pa.string()), "parent": pa.array(above, pa.string()), "depth": depths, "conv_id": least[nodes],
        "parent_conv_id": pa.array(least[parents], mask=np.array([key is not None for key in above], bool) | (depths == 0)),
        "n_convs": n[nodes], "n_children": children[nodes], "n_leaves": leaves[nodes], "saved_words": saved[nodes],
        "shard": np.full(len(nodes), shard, np.int32), "ends": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(members))})


def _shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held).combine_chunks()
    path, ids = table.column("path").combine_chunks(), table.column("conv_id").combine_chunks()
    borrowed = not ids[0].is_valid
    if borrowed and table.num_rows == 1:
        return
    lengths = path.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    turns = path.flatten()
    nodes = shard_nodes(table.column("shard")[0].as_py(), ids.fill_null(0).to_numpy(zero_copy_only=False), lengths,
                        turns.field("turn"), turns.field("words").to_numpy(zero_copy_only=False).astype(np.int64), borrowed)
    yield from nodes.to_batches(max_chunksize=20_000)


class PrefixTrie(NamedTuple):
    """``nodes`` of a trie, and the ``ends`` of those nodes that several shards share."""

    nodes: DataFrame
    ends: DataFrame


def _turn() -> Column:
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digest = F.unhex(F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32))
    return F.struct("turn", digest.alias("digest"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))


def prefix_trie(turns: DataFrame, conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> PrefixTrie:
    """Every distinct start of the conversations in ``turns`` (``conv_id, turn, role, text``) as a node.

    ``conversations`` lists the ``conv_id`` of conversations that may have no turn.  Turns ascend by
    number, null first; those that share one keep a fixed order.  Null roles and texts count as
    empty.  Rows without a ``conv_id`` belong to no conversation and are left out.  No
    conversations give no nodes.  One conversation's digests must fit into a task.

    ``nodes`` has ``conv_id`` (the smallest id of the node's conversations), ``depth, parent_conv_id,
    n_convs, n_children``, the childless nodes ``n_leaves`` of its subtree, ``saved_words`` (the
    words that conversations repeat within the subtree), and ``ends``, the ids of the
    conversations that end there.  ``ends`` is null for shared nodes, which have a ``node``
    name instead; their ids are in the table ``ends`` (``node, part, conv_ids``), in order of ``part``.
    """
    none = F.lit(None).cast("struct<turn: long, digest: binary, words: int>")
    rows = turns.select("conv_id", _turn().cast("struct<turn: long, digest: binary, words: int>").alias("t")).unionAll(
        conversations.select("conv_id", none)).where("conv_id is not null")
    path = F.transform(F.array_sort(F.collect_list("t")), lambda t: F.struct(t.digest.alias("turn"), t.words.alias("words")))
    paths = stored(rows.groupBy("conv_id").agg(path.alias("path")), "prefix_trie", "paths")
    total = paths.agg(F.sum(F.size("path") + 1)).first()[0] or 0
    shards = max(1, -(-total // shard_turns))
    ordered = stored(paths.repartitionByRange(shards, "path", "conv_id").withColumn("shard", F.spark_partition_id()), "prefix_trie", "shards")
    last = ordered.groupBy("shard").agg(F.max(F.struct("path", "conv_id")).alias("last"))
    # One row a shard, so a single task can look at all of them.
    following = F.lead("shard").over(Window.orderBy("shard"))
    lent = last.select(F.lit(None).cast("long").alias("conv_id"), "last.path", following.alias("shard")).where("shard is not null")
    width = ordered.agg(F.max("shard")).first()[0] or 0
    sharded = ordered.select("conv_id", "path", "shard").unionAll(lent).repartitionById(width + 1, F.col("shard")).sortWithinPartitions("path", "conv_id")
    parts = stored(sharded.mapInArrow(_shard, NODES), "prefix_trie", "parts")

    shared = parts.where("node is not null")
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_words")]
    merged = stored(shared.groupBy("node").agg(F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *sums),
                    "prefix_trie", "shared")
    figures = ["conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_words"]
    own = parts.where("node is null")
    below = own.where("parent is not null").select("node", "parent", "ends", *figures).unionByName(merged, allowMissingColumns=True)
    above = merged.select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    below = below.join(above, F.col("parent") == F.col("above"), "left").select("node", "parent_conv_id", "ends", *figures)
    nodes = own.where("parent is null").select("node", "parent_conv_id", "ends", *figures).unionByName(below)
    return PrefixTrie(nodes, shared.where(F.size("ends") > 0).select("node", F.col("shard").alias("part"), F.col("ends").alias("conv_ids")))
