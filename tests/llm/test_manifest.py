"""The Merkle manifest against a plain recursive version."""

import hashlib

import pytest
from pyspark.sql import functions as F

from vecsim.llm import merkle
from vecsim.llm.queries import checked_manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = (row.doc_id, row.source, row.lang, row.n_chars, text)
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climbed(nodes):
    """The top node, and for every node the siblings to its left and right, level by level."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, at in zip(paths, places, strict=True):
            first = at // 8 * 8
            path.append((nodes[first:at], nodes[at + 1:first + 8]))
        nodes = [digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
        places = [at // 8 for at in places]
    return nodes[0], paths


def plain_manifest(rows):
    groups = {}
    for r in rows:
        groups.setdefault(r.lang, []).append(r)
    names = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    for members in groups.values():
        members.sort(key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf(r, r.text)))
    subroots = {name: climbed([leaf(r, r.text) for r in groups[name]]) for name in names}
    root, above = climbed([subroots[name][0] for name in names])
    for name, top in zip(names, above, strict=True):
        for r, path in zip(groups[name], subroots[name][1], strict=True):
            node = leaf(r, r.received_text)
            for left, right in path + top:
                node = digest(*left, node, *right)
            proof = digest(*[s for left, right in path + top for s in left + right])
            yield r.doc_id, leaf(r, r.text), subroots[name][0], root, proof, node, node == root


def ordered(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[4]))


@pytest.mark.parametrize("block_levels", [1, 3])
def test_manifest_equals_plain_version(spark, odd_documents, monkeypatch, block_levels):
    """Blocks of 8 nodes need several rounds for the same rows as one block of 512."""
    monkeypatch.setattr(merkle, "HEIGHT", block_levels)
    monkeypatch.setattr(merkle, "BLOCK", 8**block_levels)
    lang = F.when(F.col("doc_id") % 5 == 0, None).when(F.col("doc_id") == 21, "é").when(F.col("doc_id") == 22, "z").otherwise("en")
    rows = odd_documents.withColumn("lang", lang).withColumn(
        "received_text", F.when(F.col("doc_id") % 3 == 0, F.upper("text")).otherwise(F.col("text")))
    rows = rows.unionAll(spark.range(100, 190).select(
        F.col("id"), F.col("id").cast("string"), F.lit("en"), F.lit("s"), F.lit(3), F.lit(0.5), F.lit(1), F.lit(1), F.lit(""), F.col("id").cast("string")))
    got = checked_manifest(rows).collect()
    assert ordered(got) == ordered(plain_manifest(rows.collect()))
    assert {r.verified for r in got} == {True, False}


def test_single_and_no_rows(odd_documents, no_documents):
    one = odd_documents.where("doc_id = 20").withColumn("received_text", F.col("text"))
    (row,) = checked_manifest(one).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified
    assert row.proof_sha256 == digest("")
    assert checked_manifest(no_documents.withColumn("received_text", F.col("text"))).count() == 0
