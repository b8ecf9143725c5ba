"""The radius kernel finds exactly the pairs within reach, in little memory."""

import tracemalloc
from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from vecsim.operators import kernels
from vecsim.operators.kernels import make_radius_pieces


def _pairs(X, A, W, R, weighted):
    found = list(make_radius_pieces(X.shape[1], weighted)(X, A, W, R))
    return {(i, j): d for ii, jj, dd in found for i, j, d in zip(ii.tolist(), jj.tolist(), dd.tolist(), strict=True)}


def _plain(X, A, W, R, weighted):
    sums = np.zeros((len(X), len(A)))
    for k in range(X.shape[1]):
        t = X[:, k, None] - A[:, k]
        sums += t * t * (W[:, k] if weighted else 1.0)
    dist = np.sqrt(sums)
    return {(int(i), int(j)): dist[i, j] for i, j in np.argwhere(dist <= R)}


@pytest.mark.parametrize("weighted", [True, False])
def test_every_pair_within_reach_is_found_at_any_magnitude(weighted):
    rng = np.random.default_rng(4)
    for scale in (1e-30, 1e-6, 1.0, 1e4, 1e7, 1e12, 1e100):
        X = rng.normal(size=(3_000, 50)) * scale
        A = X[rng.integers(0, len(X), 60)] + rng.normal(size=(60, 50)) * scale * rng.choice([0, 1e-7, 0.1, 1], (60, 1))
        W = rng.random((60, 50)) * (rng.random((60, 50)) > 0.3)
        X[::7] *= rng.choice([1e-3, 1e3], (len(X[::7]), 1))
        # The radii equal distances of real pairs, so a rounding error at the edge would show.
        own = W if weighted else np.ones_like(W)
        R = np.array([np.sqrt(sum(own[j, k] * ((X[i, k] - A[j, k]) * (X[i, k] - A[j, k])) for k in range(50)))
                      for j, i in enumerate(rng.integers(0, len(X), 60))])
        R[0], R[1] = -1.0, 0.0
        got, want = _pairs(X, A, W, R, weighted), _plain(X, A, W, R, weighted)
        assert got == want and len(want) > 1_000


def test_memory_does_not_grow_with_the_pairs():
    rng = np.random.default_rng(5)
    X, A, W = rng.normal(size=(10_000, 50)), rng.normal(size=(2_000, 50)), rng.random((2_000, 50))
    pieces = make_radius_pieces(50, True)
    tracemalloc.start()
    assert sum(ii.size for ii, _, _ in pieces(X, A, W, np.full(2_000, 5.0))) > 0
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40e6


@pytest.mark.parametrize("weighted", [True, False])
def test_nearest_search_returns_no_more_than_each_querys_closest(weighted, monkeypatch):
    monkeypatch.setattr(kernels, "PIECE", 500)
    rng = np.random.default_rng(6)
    # Coarse coordinates, so that many distances are equal.
    X = rng.integers(0, 3, (4_000, 4)).astype(float)
    A, W, R = rng.integers(0, 3, (30, 4)).astype(float), rng.integers(0, 3, (30, 4)).astype(float), rng.choice([-1.0, 0.0, 1.0, 2.0], 30)
    names = [f"n{i}" for i in rng.permutation(len(X))]
    queries = [SimpleNamespace(value=(np.arange(a, b), A[a:b], W[a:b], R[a:b])) for a, b in ((0, 20), (20, 30))]
    batches = [pa.record_batch({"node_id": names[i:i + 700], "features": X[i:i + 700].tolist()}) for i in range(0, len(X), 700)]
    found = [r for b in kernels.make_nearest_map_kernel(4, weighted, queries, 5)(iter(batches)) for r in b.to_pylist()]
    want = defaultdict(list)
    for (i, j), distance in _plain(X, A, W, R, weighted).items():
        want[j].append((distance, names[i]))
    got = defaultdict(list)
    for row in found:
        got[row["query_id"]].append((row["distance"], row["node_id"]))
    assert {q: sorted(m) for q, m in got.items()} == {q: sorted(m)[:5] for q, m in want.items()}
    assert max(map(len, want.values())) > 100
