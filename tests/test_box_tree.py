"""The tree of boxes and the pruned neighbour join against comparing everything."""

import numpy as np
import pytest
from rowcompare import assert_same_rows, rows_of_spark

from vecsim.operators import box_tree, search
from vecsim.plans.common import raw_queries, usable
from vecsim.sources import valid_queries
from vecsim.sources.sinks import stored

SCHEMA = "node_id string, features array<double>"


@pytest.fixture(scope="module")
def crowds(spark):
    """Two crowds far apart, copies of single profiles, exact ties, and a profile on its own."""
    rng = np.random.default_rng(5)
    near = [rng.integers(0, 4, 3).astype(float) for _ in range(150)]
    far = [rng.normal(1_000, 1, 3) for _ in range(150)]
    rows = [(f"p{i:04}", v.tolist()) for i, v in enumerate([*near, *far, *[near[0]] * 40, np.array([-9e3, 0, 0])])]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


def brute_force(rows, k):
    found = []
    for src, a in rows:
        others = sorted((float(np.sqrt(sum((x - y) ** 2 for x, y in zip(a, b, strict=True)))), dst) for dst, b in rows if dst != src)
        found += [(src, rank, dst, d) for rank, (d, dst) in enumerate(others[:k], 1)]
    return found


def test_leaves_are_bounded_and_boxes_hold_their_members(crowds):
    tree = box_tree.grow(crowds, 3, leaf_rows=12)
    leaves = {r.node: r for r in tree.levels[-1].collect()}
    members = tree.members.collect()
    assert len(members) == crowds.count() and len(tree.levels) > 1
    for m in members:
        leaf = leaves[m.node]
        assert all(low <= x <= high for low, x, high in zip(leaf.lo, m.features, leaf.hi, strict=True))
    assert all(r.n_members <= 12 or r.lo == r.hi for r in leaves.values())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tree_search_equals_full_scan(spark, data_root, scale):
    profiles, queries = usable(spark, f"{data_root}/{scale}"), valid_queries(raw_queries(spark, f"{data_root}/{scale}"))
    want = rows_of_spark(search.radius_join(profiles, queries))
    tree = box_tree.grow(profiles, leaf_rows=60)
    for strategy in ("broadcast", "tiled"):
        assert_same_rows(rows_of_spark(box_tree.tree_search(tree, queries, strategy=strategy)), want, rel=0, abs_=0)
    plain = rows_of_spark(search.radius_join(profiles, queries, weighted=False))
    assert_same_rows(rows_of_spark(search.radius_join(profiles, queries, weighted=False, strategy="tree")), plain, rel=0, abs_=0)
