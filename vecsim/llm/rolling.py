"""Vectorised hashes of words, prefixes and character n-grams over a batch of texts."""

from __future__ import annotations

import functools

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Newlines between texts; no n-gram that starts in a text reaches the next one.
PAD = 8


@functools.lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class TextBatch:
    """Code points of several texts in one array, with each text's start and end."""

    def __init__(self, texts: list[str]):
        joined = ("\n" * PAD).join(texts) + "\n" * PAD
        self.codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.starts = np.cumsum(lengths + PAD) - lengths - PAD
        self.ends = self.starts + lengths

    def hashed(self, codes: np.ndarray | None = None) -> RollingHash:
        return RollingHash(self.codes if codes is None else codes)


class RollingHash:
    """Hash of any span of a code array in constant time, by prefix sums modulo 2^64."""

    def __init__(self, codes: np.ndarray):
        size = 1 << max(20, int(len(codes)).bit_length())
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * _powers(BASE, size)[: len(codes)], out=self.sums[1:])
        self.inverse = _powers(INVERSE, size)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def grams(self, n: int) -> np.ndarray:
        """Hashes of the n-grams starting at every position that has one."""
        size = len(self.sums) - n
        return mixed((self.sums[n:] - self.sums[:size]) * self.inverse[:size])


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], mask, [False]))))
    return edges[::2], edges[1::2]


def segment_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of ``values[start:end]`` for each segment; empty segments give 0."""
    if not len(values):
        return np.zeros(len(starts))
    cuts = np.minimum(np.stack([starts, ends], axis=1).ravel(), len(values))
    sums = np.add.reduceat(np.append(values, 0), cuts)[::2]
    return np.where(ends > starts, sums, 0)
