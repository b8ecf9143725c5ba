"""Near-duplicate groups and phrase fingerprints against brute force."""

import re

import numpy as np
import xxhash

from vecsim.llm import lz_fingerprint, simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    size = min(4, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + size]).encode(), 42) for i in range(len(words) - size + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_brute_force(odd_documents, odd_texts):
    got = sorted((r.doc_id is None, r.doc_id or 0, r.fingerprint % 2**64, r.component_id)
                 for r in simhash.near_duplicate_groups(odd_documents).collect())
    values = [plain_fingerprint(t) for _, t in odd_texts]
    group = list(range(len(values)))
    for i, a in enumerate(values):
        for j, b in enumerate(values):
            if (a ^ b).bit_count() <= 4:
                group = [group[i] if g == group[j] else g for g in group]
    smallest = {g: min((i for (i, _), h in zip(odd_texts, group, strict=True) if h == g and i is not None), default=None) for g in group}
    want = sorted((i is None, i or 0, v, smallest[g]) for (i, _), v, g in zip(odd_texts, values, group, strict=True))
    assert got == want


def test_small_tiles_find_the_same_links(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 40, dtype=np.uint64)
    flips = (np.uint64(1) << rng.integers(0, 64, (400, 3)).astype(np.uint64))
    values = np.unique(np.bitwise_xor.reduce(flips, axis=1) ^ centres[rng.integers(0, 40, 400)])
    distinct = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")

    def groups(links):
        group = {int(v): int(v) for v in values}
        for a, b in links:
            old, new = group[a % 2**64], group[b % 2**64]
            group = {k: new if g == old else g for k, g in group.items()}
        return {frozenset(k for k, h in group.items() if h == g) for g in group.values()}

    near = np.bitwise_count(values[:, None] ^ values) <= 4
    want = groups([(int(values[i]), int(values[j])) for i, j in np.argwhere(near)])
    for tile_rows in (3, 4096):
        links = simhash.fingerprint_links(distinct, 4, tile_rows).collect()
        assert groups([(r.a, r.b) for r in links]) == want


def test_fingerprints_follow_id_order(odd_documents, odd_texts):
    rows = lz_fingerprint.fingerprint_documents(odd_documents).collect()
    assert len(rows) == len(odd_texts)
    by_id = {r.doc_id: r for r in rows}
    texts = {i: t or "" for i, t in odd_texts}
    assert by_id[13].fingerprint == by_id[14].fingerprint and by_id[13].near_next == 1.0
    assert by_id[10].near_edited == 1.0 and by_id[10].n_chars == 0 and by_id[10].fingerprint == ""
    for i in range(19, 30):
        half = len(texts[i]) // 2
        own = lz_fingerprint.Parsed(texts[i][:len(texts[i]) - half] + texts[i + 1][:half])
        assert by_id[i].edited_fingerprint == lz_fingerprint.as_text(own.signature)
        assert by_id[i].near_edited > by_id[i].near_next


def test_empty_tables(no_documents):
    assert simhash.near_duplicate_groups(no_documents).count() == 0
    assert lz_fingerprint.fingerprint_documents(no_documents).count() == 0
