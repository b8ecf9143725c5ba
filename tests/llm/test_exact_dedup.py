"""The index of equal texts against a plain grouping, and its buckets under collisions."""

import hashlib
import io
import random
import re
from collections import defaultdict

from vecsim.llm import exact_dedup
from vecsim.llm.exact_dedup import Entry, ExtendibleIndex, find


def test_groups_equal_plain_version(spark, odd_documents, odd_texts, no_documents, monkeypatch):
    texts = [*odd_texts, (40, " b\ta"), (41, "ba"), (42, "b a\n"), (43, "b a"), (43, "b a"), (44, "b a\n")]
    table = spark.createDataFrame([(i, t, 7) for i, t in texts], "doc_id long, text string, n_chars int")
    groups = defaultdict(list)
    for i, text in texts:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i is None, i or 0))
    want = []
    for body, members in groups.items():
        first, *others = sorted(members)
        for n, (_, missing, i) in enumerate([first, *others]):
            want.append((None if missing else i, None if first[1] else first[2], len(members), n == 0, hashlib.sha256(body.encode()).hexdigest()))
    for owner_bytes in (exact_dedup.OWNER_BYTES, 2_000):
        monkeypatch.setattr(exact_dedup, "OWNER_BYTES", owner_bytes)
        got = [tuple(r) for r in exact_dedup.exact_duplicates(table).collect()]
        assert sorted(got, key=repr) == sorted(want, key=repr)
    assert exact_dedup.exact_duplicates(no_documents).count() == 0


def test_buckets_split_and_chains_keep_collisions_apart():
    rng = random.Random(1)
    index, want = ExtendibleIndex(skipped=2, bucket_bytes=500), defaultdict(int)
    for i in range(3_000):
        key = (1 << 62) + rng.randrange(40) * (1 << 56)
        text = f"{rng.randrange(200)}".encode()
        index.add(key, Entry(text, len(text), i))
        want[key, text] += 1
    assert len(index.directory) == 1 << index.depth > 8
    got = {(key, e.text): e.copies for bucket in index.directory for key, chain in bucket.chains.items() for e in chain}
    assert got == want
    assert all(b.size <= 500 or len(b.chains) == 1 for b in index.directory)


def test_texts_are_found_in_the_stored_index():
    index = ExtendibleIndex(bucket_bytes=300)
    for i in range(500):
        text = exact_dedup.normalised(f"text {i % 250}")
        index.add(exact_dedup.xxhash.xxh3_64_intdigest(text), Entry(text, 9, i))
    out = io.BytesIO()
    assert index.write(out) == 250
    assert find(io.BytesIO(out.getvalue()), "te xt 17")["copies"] == 2
    assert find(io.BytesIO(out.getvalue()), "text 17")["keep_id"] == 17
    assert find(io.BytesIO(out.getvalue()), "text 250") is None
