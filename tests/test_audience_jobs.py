"""Learned segment queries, sampled sizing, and dealing out profiles that share a key."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from rowcompare import assert_same_rows, rows_of_spark

from vecsim.operators import search, sizing
from vecsim.plans.common import raw_queries, usable
from vecsim.sources import valid_queries


def test_samples_do_not_change_the_radii(spark, sf001, monkeypatch):
    profiles, queries = usable(spark, sf001), valid_queries(raw_queries(spark, sf001))
    want = rows_of_spark(sizing.radii_for_sizes(profiles, queries, [1, 50, 5_000]))
    monkeypatch.setattr(sizing, "FIRST_ROWS", 20)
    assert_same_rows(rows_of_spark(sizing.radii_for_sizes(profiles, queries, [1, 50, 5_000])), want, rel=0, abs_=0)
    assert any(r[2] is None for r in want) and any(r[2] for r in want)


@pytest.mark.parametrize("strategy", ["tree", "broadcast"])
def test_profiles_that_share_a_key_match_one_by_one(spark, sf001, strategy):
    rows = usable(spark, sf001).select(F.lit("one").alias("segment"), "features")
    queries = valid_queries(raw_queries(spark, sf001))
    found = search.radius_join(rows, queries, node_key="segment", strategy=strategy)
    assert found.count() == search.radius_join(usable(spark, sf001), queries).count() > 0
    assert {r.segment for r in found.select("segment").distinct().collect()} == {"one"}
