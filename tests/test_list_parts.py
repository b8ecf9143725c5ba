"""Long lists cut into numbered parts of bounded size."""

from collections import defaultdict

import pytest

from vecsim.operators import results


def test_parts_hold_every_row_once(spark):
    """One group holds most rows; others fit exactly, are null, or repeat an entry more often than a part can hold."""
    groups = {"hot": list(range(2_000)), "full": list(range(50)), None: [1, None], "repeated": [7] * 120}
    rows = spark.createDataFrame([(g, i, "extra") for g, items in groups.items() for i in items], "name string, item long, key string")
    found, numbers = defaultdict(list), defaultdict(list)
    for r in results.list_parts(rows, "name", ["item"], max_rows=50).collect():
        entries = [e["item"] for e in r.entries]
        assert 0 < len(entries) <= 50
        assert entries == sorted(entries, key=lambda i: (i is not None, i))
        found[r.name] += entries
        numbers[r.name].append((r.part, r.n_parts))
    for name, items in groups.items():
        assert sorted(found[name], key=str) == sorted(items, key=str)
        assert sorted(numbers[name]) == [(i, len(numbers[name])) for i in range(len(numbers[name]))]
    assert len(numbers["full"]) == len(numbers[None]) == 1
    assert results.list_parts(rows.where("false"), "name", ["item"]).count() == 0
