"""The prefix trie against a plain dictionary of prefixes.  All turns are made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from vecsim.llm import prefix_trie
from vecsim.llm.queries import conversation_prefixes


@pytest.fixture(scope="module")
def turns():
    """Short conversations with common starts, a hot one, long copies, missing numbers, roles and texts, and a repeated row."""
    rng, rows = random.Random(2), []
    for conv in range(300):
        shared = 4 if conv % 3 == 0 else rng.randrange(3)
        texts = [f"hello  there {i}" for i in range(shared)] + [rng.choice(["yes", "no", "", "a b"]) for _ in range(rng.randrange(4) if conv % 3 else 0)]
        rows += [(conv, i or None, "user" if i % 2 else None, t or None) for i, t in enumerate(texts)]
    rows += [(conv, i, "user", f"step {i}") for conv in (500, 501) for i in range(60)]
    return [*rows, (600, 1, "user", "same"), (600, 1, "user", "same"), (None, 1, "user", "nobody")]


def plain_trie(rows, ids):
    own = {c: [] for c in ids}
    for conv, turn, role, text in rows:
        if conv is not None:
            own.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    for conv, found in own.items():
        path = [t[2:] for t in sorted(found)]
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append((conv, depth == len(path)))
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = sum(saved[c] for c in children[path]) + (len(members[path]) - 1) * words
    for path, found in members.items():
        ends = ",".join(str(c) for c, end in sorted(found) if end)
        yield (min(found)[0], len(path), min(members[path[:-1]])[0] if path else None, len(found), len(children[path]),
               leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest())


@pytest.mark.parametrize("shard_turns", [10_000, 100])
def test_nodes_equal_plain_version(spark, turns, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_trie.prefix_trie, "__defaults__", (shard_turns,))
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("node", F.lit(1))
    ids = [*range(300), 777]
    got = conversation_prefixes(table, spark.createDataFrame([(i,) for i in ids], "conv_id long")).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(plain_trie(turns, ids), key=repr)


def test_no_conversations(spark, turns):
    table = spark.createDataFrame(turns[:1], "conv_id long, turn long, role string, text string").limit(0)
    assert conversation_prefixes(table, table.select("conv_id")).count() == 0


def test_double_array_keeps_families_apart():
    rng = np.random.default_rng(4)
    trie, level, want = prefix_trie.DoubleArray(500), np.zeros(1, np.int64), {}
    for _ in range(5):
        pairs = [(int(n), int(s)) for n in level for s in np.unique(rng.integers(0, 500, rng.integers(1, 6)))]
        nodes, symbols = np.array(sorted(pairs)).T
        trie.add(nodes, symbols)
        level = trie.step(nodes, symbols)
        want |= dict(zip(zip(nodes.tolist(), symbols.tolist(), strict=True), level.tolist(), strict=True))
    assert len(set(want.values())) == len(want) and min(want.values()) > 0
    nodes, symbols = np.array(list(want)).T
    assert trie.step(nodes, symbols).tolist() == list(want.values())
    missing = np.array([(n, s) for n, _ in list(want)[:50] for s in range(500) if (n, s) not in want]).T
    assert set(trie.step(*missing).tolist()) == {prefix_trie.FREE}
