"""Encoders, packed files and archives: equality with the library and exact round trips."""

import hashlib
import io
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vecsim.llm import bpe, packed_tokens, warc
from vecsim.llm.common import in_id_order


@pytest.fixture(scope="module")
def pair():
    definition = bpe.read_definition()
    return bpe.BpeTransducer(definition), Tokenizer.from_str(definition)


@settings(max_examples=200, deadline=None)
@given(st.text(max_size=60))
def test_encoding_and_decoding_equal_the_library(pair, text):
    own, library = pair
    for case in (text, text + "<|endoftext|>" + text):
        want = library.encode(case, add_special_tokens=False).ids
        assert own.encode(case) == want
        assert own.decode(want) == library.decode(want, skip_special_tokens=False)


def test_long_words_stream_the_same_tokens(pair):
    own, library = pair
    rng = random.Random(1)
    parts = [t for t in library.get_vocab() if t.isascii() and t.isalpha()]
    for word in ("a" * 9_000, "ing" * 3_000, "".join(rng.choices(parts, k=3_000)).lower()):
        assert own.encode(word) == library.encode(word, add_special_tokens=False).ids


def test_decoding_waits_for_split_characters(pair):
    own, _ = pair
    ids = own.encode("漢字 😀 straße")
    assert "".join(own.decode_stream([[i] for i in ids], readable=True)).split() == ["漢字", "😀", "straße"]


@pytest.mark.parametrize("bits", [1, 5, 8, 16, 17, 31])
def test_packed_ids_round_trip_with_random_access(bits):
    rng = np.random.default_rng(bits)
    documents = [rng.integers(0, 1 << bits, n, dtype=np.uint32) for n in (0, 1, 9_000, 7, 4_096)]
    file = packed_tokens.PackedFile(io.BytesIO(packed_tokens.file_bytes([3, None, 5, 6, 7], documents, bits)))
    assert [file.document(i).tolist() for i in range(5)] == [d.tolist() for d in documents]
    assert file.ids(5_000, 5_010).tolist() == np.concatenate(documents)[5_000:5_010].tolist()


def test_packed_documents_equal_the_library(odd_documents, odd_texts, no_documents):
    definition = packed_tokens.read_definition()
    library = Tokenizer.from_str(definition)
    got = packed_tokens.read_summaries(packed_tokens.write_packed(odd_documents, definition, 2)).orderBy("start").collect()
    rows = sorted(odd_texts, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    start = 0
    for row, (doc_id, text) in zip(got, rows, strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert packed_tokens.read_summaries(packed_tokens.write_packed(no_documents, definition, 2)).count() == 0


def test_archives_round_trip(spark):
    pages = [(3, "http://a.example/ü?q=1\n2", "<p>é</p>", 1), (1, None, "<p>é</p>", 1), (2, "x", None, 1), (4, "x", "", 1), (4, "x", "", 1), (None, "x", "<b>", 1)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, refers_to int")
    got = {(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in warc.read_archives(warc.write_archives(table)).collect()}
    assert got == {(1, 9, "response", None), (3, 9, "revisit", 1), (2, 0, "response", None), (4, 0, "revisit", 2), (None, 3, "response", None)}
    assert warc.read_archives(warc.write_archives(table.limit(0))).count() == 0


def test_pages_that_repeat_an_id_keep_each_payload(spark):
    pages = [(1, "x", "<p>a</p>"), (2, "x", "<p>bb</p>"), (5, "x", "<p>a</p>"), (5, "x", "<p>bb</p>"), (5, "x", "<p>ccc</p>")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = sorted((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in warc.read_archives(warc.write_archives(table)).collect())
    assert got == [(1, 8, "response", None), (2, 9, "response", None), (5, 8, "revisit", 1), (5, 9, "revisit", 2), (5, 10, "response", None)]


def test_archive_keeps_whole_payloads():
    payloads = [hashlib.sha256(str(i).encode()).digest() * i + b"\r\n\r\n" for i in range(300)]
    records = [warc.record(i, "http://a.example", p, None, "2026-01-01T00:00:00Z") for i, p in enumerate(payloads)]
    assert [p for _, _, p in warc.read_archive(io.BytesIO(warc.archive_bytes(records)))] == payloads


def test_ranges_stay_even_with_clustered_and_far_ids(spark):
    ids = [None, *range(1000), *range(10**12, 10**12 + 1000), 4 * 10**18]
    rows = in_id_order(spark.createDataFrame([(i,) for i in ids], "id long"), "id", F.lit(1), target=100).collect()
    ranges = Counter(r.range for r in rows)
    assert len(rows) == len(ids) and max(ranges.values()) <= 200
    assert [r.id for r in sorted(rows, key=lambda r: (r.range, r.id is not None, r.id))] == ids


def test_definitions_come_from_the_tokenizer_folder():
    assert bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) == bpe.read_definition()


def test_ids_at_both_ends_of_the_range(spark):
    ids = [-(2**63), -5, 0, 7, 2**63 - 1]
    table = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string")
    rows = in_id_order(table, "doc_id", F.lit(1), target=1).withColumn("task", F.spark_partition_id()).collect()
    assert [r.doc_id for r in sorted(rows, key=lambda r: r.range)] == ids
    assert len({r.task for r in rows}) == len({r.range for r in rows}) == len(ids)
    packed = packed_tokens.read_summaries(packed_tokens.write_packed(table.where("doc_id > -9e18"), packed_tokens.read_definition(), 2))
    assert [r.doc_id for r in packed.orderBy("start").collect()] == ids[1:]
