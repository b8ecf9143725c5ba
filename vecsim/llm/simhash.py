"""Near-duplicate groups by SimHash, with exact comparison of fingerprints in tiles.

A fingerprint holds, per bit, the majority over the hashes of all word shingles.
Two documents are linked when their fingerprints differ in few bits, and groups are
the connected documents.

Only distinct fingerprints are compared.  Fingerprints that differ in at most r bits
agree on at least one of r + 1 parts, so each is compared with those that share a part.
A part's fingerprints are cut into tiles in order of their population count (the number
of one bits).  Tile pairs whose counts differ by more than r are skipped, since such
fingerprints differ in more than r bits.  The rest are compared exactly with numpy's
exclusive-or and bit count.  A tile pair returns the links that connect its
fingerprints, not every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vecsim.llm.common import component_roots, stored

TILE_ROWS = 4_096
SEED = 42


def fingerprint(text: str, shingle_words: int) -> int:
    """64-bit SimHash of a text's word shingles, as an unsigned number; 0 without words.

    Words are runs of non-space bytes with A-Z in lower case.  A text of fewer
    words than a shingle has one shingle, all its words.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b - 1], SEED) for a, b in zip([0, *ends], ends[size - 1:], strict=False)),
                         np.uint64, len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 65_536):
        part = hashes[k:k + 65_536]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(text: str = "text", shingle_words: int = 4) -> Column:
    """SimHash of a text column as a signed 64-bit number; null counts as empty text."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        values = np.fromiter((fingerprint(t or "", shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return hashed(F.col(text))


def connecting_links(left: np.ndarray, right: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Pairs within ``radius`` bits that connect all of the two tiles' fingerprints that such pairs connect."""
    nodes = np.unique(np.concatenate([left, right]))
    group = np.arange(len(nodes))
    at_left, at_right = np.searchsorted(nodes, left), np.searchsorted(nodes, right)
    links = []
    for k in range(0, len(left), 256):
        differing = np.bitwise_count(left[k:k + 256, None] ^ right)
        near = (differing <= radius) & (differing > 0)
        for i in np.flatnonzero(near.any(axis=1)):
            columns, own = np.flatnonzero(near[i]), group[at_left[k + i]]
            groups, first = np.unique(group[at_right[columns]], return_index=True)
            new = groups != own
            if new.any():
                links += [(int(left[k + i]), int(right[j])) for j in columns[first[new]]]
                group[np.isin(group, groups[new])] = own
    return links


def _compare(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for left, right in zip(batch.column("left_tile"), batch.column("right_tile"), strict=True):
                tiles = [x.values.to_numpy(zero_copy_only=False).view(np.uint64) for x in (left, right)]
                links += connecting_links(*tiles, radius)
            pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
    return run


def fingerprint_links(distinct: DataFrame, radius: int, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect all values of ``distinct.fingerprint`` within ``radius`` bits of each other."""
    widths = [64 // (radius + 1) + (i < 64 % (radius + 1)) for i in range(radius + 1)]
    lows = [sum(widths[:i]) for i in range(len(widths))]
    bits = F.col("fingerprint")
    cells = F.array(*[F.struct(F.lit(i).alias("part"), F.shiftrightunsigned(bits, low).bitwiseAND((1 << width) - 1).alias("value"))
                      for i, (low, width) in enumerate(zip(lows, widths, strict=True))])
    parts = distinct.select("fingerprint", F.bit_count("fingerprint").alias("ones"), F.explode(cells).alias("cell"))
    # At most 65 population counts per cell, so the window below never grows with the data.
    sizes = parts.groupBy("cell", "ones").count()
    before = F.sum("count").over(Window.partitionBy("cell").orderBy("ones")) - F.col("count")
    sizes = sizes.select("cell", "ones", F.floor(before / tile_rows).alias("band"),
                         F.ceil(F.col("count") / tile_rows).alias("slices"))
    tiles = stored(
        parts.join(sizes, ["cell", "ones"])
        .withColumn("slice", F.pmod(F.xxhash64("fingerprint"), "slices"))
        .groupBy("cell", "band", "slice")
        .agg(F.collect_list("fingerprint").alias("tile"), F.min("ones").alias("low"), F.max("ones").alias("high")),
        "simhash", "tiles")
    left = tiles.select("cell", F.struct("band", "slice").alias("left"), F.col("tile").alias("left_tile"), F.col("high").alias("left_high"))
    right = tiles.select("cell", F.struct("band", "slice").alias("right"), F.col("tile").alias("right_tile"), F.col("low").alias("right_low"))
    pairs = left.join(right, "cell").where((F.col("left") <= F.col("right")) & (F.col("right_low") - F.col("left_high") <= radius))
    return pairs.select("left_tile", "right_tile").mapInArrow(_compare(radius), "a long, b long")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """``(doc_id, fingerprint long, component_id)`` per row of ``documents``.

    ``component_id`` is the smallest id of the row's group (null when no row of
    the group has an id).  Null and empty texts share fingerprint 0.  Repeated
    rows stay; an empty table gives an empty result.
    """
    hashed = stored(documents.select("doc_id", fingerprints("text", shingle_words).alias("fingerprint")), "simhash", "fingerprints")
    distinct = stored(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash", "distinct")
    roots = component_roots(documents.sparkSession, fingerprint_links(distinct, radius), "simhash")
    rooted = stored(distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")), "simhash", "rooted")
    # Stored, so that Spark can split the largest group when it is joined.
    smallest = stored(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "simhash", "smallest")
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return hashed.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
