"""Groups of equal texts from an extendible-hash index in shared files.

Texts are compared without white space.  Every task first merges the copies it reads, so a
text held by very many documents moves once for each task, not once for each document.
The range of hash values is then dealt out to owner tasks.  An owner puts its texts into
buckets; a directory leads from the first bits of a hash to its bucket, and an overfull
bucket is split by the next bit, which doubles the directory where needed.  Different
texts with the same hash form a chain and are told apart by their bytes.  An owner stores
its buckets as one file, in which a text is found by reading a single bucket.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecsim.llm.common import stored
from vecsim.session import run_folder

#: Text that one owner task holds, about.
OWNER_BYTES = 48_000_000
#: Text of a bucket beyond which it is split.
BUCKET_BYTES = 1_000_000
#: Text whose copies a task merges before it passes them on.
MERGED_BYTES = 24_000_000
#: Bits of a hash that may tell buckets apart, besides those of the owner.
MAX_DEPTH = 16
WHITE_SPACE = b" \t\n\v\f\r"
BUCKET = pa.schema([("key", pa.uint64()), ("digest", pa.string()), ("keep_id", pa.int64()), ("keep_chars", pa.int64()),
                    ("copies", pa.int64()), ("text", pa.binary())])


def normalised(text: str | None) -> bytes:
    """A text without white space, in UTF-8; null counts as empty."""
    return (text or "").encode().translate(None, WHITE_SPACE)


@dataclass
class Entry:
    """One distinct text, its number of copies, and the copy that stays: the longest, then that with the smallest id."""

    text: bytes
    n_chars: int
    doc_id: int | None
    copies: int = 1

    def merge(self, other: Entry) -> None:
        self.copies += other.copies
        if other.rank() < self.rank():
            self.n_chars, self.doc_id = other.n_chars, other.doc_id

    def rank(self) -> tuple:
        return -self.n_chars, self.doc_id is None, self.doc_id or 0


@dataclass
class Bucket:
    depth: int
    chains: dict[int, list[Entry]] = field(default_factory=dict)
    size: int = 0

    def add(self, key: int, entry: Entry) -> None:
        chain = self.chains.setdefault(key, [])
        for held in chain:
            if held.text == entry.text:
                held.merge(entry)
                return
        chain.append(entry)
        self.size += len(entry.text) + 64


class ExtendibleIndex:
    """Buckets behind a directory of the first ``depth`` bits that follow the owner's ``skipped`` bits of a 64-bit hash."""

    def __init__(self, skipped: int = 0, bucket_bytes: int = BUCKET_BYTES):
        self.skipped, self.bucket_bytes, self.depth = skipped, bucket_bytes, 0
        self.directory = [Bucket(0)]

    def add(self, key: int, entry: Entry) -> None:
        bucket = self.directory[slot(key, self.skipped, self.depth)]
        bucket.add(key, entry)
        if bucket.size > self.bucket_bytes:
            self._split(bucket)

    def _split(self, bucket: Bucket) -> None:
        if len(bucket.chains) < 2 or bucket.depth == MAX_DEPTH:
            return
        if bucket.depth == self.depth:
            self.directory = [b for b in self.directory for _ in range(2)]
            self.depth += 1
        halves = Bucket(bucket.depth + 1), Bucket(bucket.depth + 1)
        for key, chain in bucket.chains.items():
            half = halves[slot(key, self.skipped, bucket.depth + 1) & 1]
            half.chains[key] = chain
            half.size += sum(len(e.text) + 64 for e in chain)
        self.directory = [halves[i >> (self.depth - bucket.depth - 1) & 1] if b is bucket else b for i, b in enumerate(self.directory)]
        for half in halves:
            if half.size > self.bucket_bytes:
                self._split(half)

    def write(self, out) -> int:
        """Write the buckets and the directory to a binary file and return the number of texts."""
        buckets = list({id(b): b for b in self.directory}.values())
        numbers = {id(b): i for i, b in enumerate(buckets)}
        about = {"skipped": self.skipped, "depth": self.depth, "directory": [numbers[id(b)] for b in self.directory]}
        schema, total = BUCKET.with_metadata({"index": json.dumps(about)}), 0
        with pa.ipc.new_file(out, schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            for bucket in buckets:
                rows = [(key, hashlib.sha256(e.text).hexdigest(), e.doc_id, e.n_chars, e.copies, e.text) for key, chain in bucket.chains.items() for e in chain]
                columns = zip(*rows, strict=True) if rows else [()] * len(BUCKET)
                writer.write_batch(pa.record_batch([pa.array(c, t) for c, t in zip(columns, BUCKET.types, strict=True)], schema=schema))
                total += len(rows)
        return total


def slot(key: int, skipped: int, depth: int) -> int:
    """The directory's entry for a hash: the ``depth`` bits after the first ``skipped``."""
    return key >> (64 - skipped - depth) & ((1 << depth) - 1)


def find(file, text: str) -> dict | None:
    """A text's entry in an index file, read from its bucket alone; None if no equal text is there."""
    reader, body = pa.ipc.open_file(file), normalised(text)
    about, key = json.loads(reader.schema.metadata[b"index"]), xxhash.xxh3_64_intdigest(body)
    bucket = reader.get_batch(about["directory"][slot(key, about["skipped"], about["depth"])])
    return next((r for r in bucket.to_pylist() if r["key"] == key and r["text"] == body), None)


def _merged(owner_bits: int):
    """Distinct texts of a task with their copies merged, each with the number of its owner."""
    names = ["owner", "key", "text", "n_chars", "doc_id", "copies"]
    types = [pa.int32(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

    def emitted(held: dict[bytes, Entry]) -> pa.RecordBatch:
        keys = [xxhash.xxh3_64_intdigest(text) for text in held]
        columns = ([slot(k, 0, owner_bits) for k in keys], [k - (k >> 63 << 64) for k in keys], held, [e.n_chars for e in held.values()],
                   [e.doc_id for e in held.values()], [e.copies for e in held.values()])
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = {}, 0
        for batch in batches:
            for doc_id, value in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                text = value.as_py() or ""
                entry = Entry(normalised(text), len(text), doc_id)
                if entry.text in held:
                    held[entry.text].merge(entry)
                    continue
                held[entry.text] = entry
                size += len(entry.text) + 64
                if size > MERGED_BYTES:
                    yield emitted(held)
                    held, size = {}, 0
        if held:
            yield emitted(held)
    return run


def _owned(folder: str, owner_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, empty = ExtendibleIndex(owner_bits), True
        for batch in batches:
            for key, text, n_chars, doc_id, copies in zip(*(batch.column(i).to_pylist() for i in range(1, 6)), strict=True):
                index.add(key % 2**64, Entry(text, n_chars, doc_id, copies))
                empty = False
        if not empty:
            # Each attempt writes a file of its own; only those listed by the attempt that succeeds are read.
            system, inner = fs.FileSystem.from_uri(folder)
            system.create_dir(inner, recursive=True)
            name = f"{uuid.uuid4().hex}.arrow"
            with system.open_output_stream(f"{inner}/{name}", compression=None) as out:
                total = index.write(out)
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "n_texts": [total]})
    return run


def write_index(documents: DataFrame, text_bytes: int) -> DataFrame:
    """Index every text of ``documents`` (``doc_id, text``) in shared files and list them: ``path, n_texts``.

    ``text_bytes`` is the texts' size without white space; it sets the number of owners.
    """
    owner_bits = max(0, (text_bytes // OWNER_BYTES).bit_length())
    folder = run_folder(documents.sparkSession, "text_index")
    texts = documents.select("doc_id", "text").mapInArrow(
        _merged(owner_bits), "owner int, key long, text binary, n_chars long, doc_id long, copies long")
    return stored(texts.repartitionById(1 << owner_bits, F.col("owner")).mapInArrow(_owned(folder, owner_bits), "path string, n_texts long"),
                  "text_index", "files")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column("path").to_pylist():
            system, inner = fs.FileSystem.from_uri(path)
            with system.open_input_file(inner) as file:
                reader = pa.ipc.open_file(file, options=pa.ipc.IpcReadOptions(included_fields=[1, 2, 3, 4]))
                for i in range(reader.num_record_batches):
                    yield pa.RecordBatch.from_arrays(reader.get_batch(i).columns, ["text_sha256", "keep_id", "keep_chars", "group_size"])


def read_groups(index: DataFrame) -> DataFrame:
    """``text_sha256, keep_id, keep_chars, group_size`` for every distinct text in the listed files."""
    return index.repartition(min(max(index.count(), 1), 10_000), "path").mapInArrow(
        _groups, "text_sha256 string, keep_id long, keep_chars long, group_size long")


def _described(text: str) -> Column:
    """Digest and size of each text without white space, and its code points."""

    @F.pandas_udf("text_sha256 string, n_chars long, n_bytes long")
    def described(texts: pd.Series) -> pd.DataFrame:
        rows = [(hashlib.sha256(body := normalised(t)).hexdigest(), len(t or ""), len(body)) for t in texts]
        return pd.DataFrame(rows, columns=["text_sha256", "n_chars", "n_bytes"])

    return described(F.col(text))


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` per row of ``documents``.

    Texts are equal when they agree without white space; null counts as empty.  Of equal
    texts the longest stays, then that with the smallest id; a row without an id stays only
    if no equally long one has an id.  Of repeated rows one is kept.  An empty table gives an
    empty result.
    """
    rows = stored(documents.select("doc_id", _described("text").alias("d")).select("doc_id", "d.*"), "text_index", "rows")
    size = rows.agg(F.sum("n_bytes")).first()[0] or 0
    groups = stored(read_groups(write_index(documents, size)), "text_index", "groups")
    # Repeated rows travel as one, so that one of them can be kept.
    distinct = rows.groupBy("text_sha256", "doc_id", "n_chars").agg(F.count("*").alias("repeats"))
    stays = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("n_chars") == F.col("keep_chars"))
    return (distinct.join(groups, "text_sha256")
            .select("*", F.explode(F.sequence(F.lit(1), F.col("repeats"))).alias("copy"))
            .select("doc_id", "keep_id", "group_size", (stays & (F.col("copy") == 1)).alias("kept"), "text_sha256"))
