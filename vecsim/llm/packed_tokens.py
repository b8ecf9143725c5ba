"""Token ids in binary files with a fixed number of bits per id.

Every id takes the fewest bits that hold the largest id of the vocabulary.  Ids are packed
in blocks, and a table of block offsets lets a reader unpack any range of ids with numpy
without touching the rest.

File layout, all numbers little-endian:

* header: magic ``b"PACKIDS1"``, bits per id (u32), ids per block (u32), documents (u64), ids (u64)
* document ids (i64 each; the smallest i64 stands for a missing id)
* each document's first id position, then the total (u64 each)
* each block's byte offset in the packed data, then its length (u64 each)
* packed data: blocks of ids, lowest bit first; a block starts at a byte boundary
"""

from __future__ import annotations

import functools
import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vecsim.llm.common import in_id_order, stored
from vecsim.llm.latin import is_latin, latin_pattern
from vecsim.session import run_folder

MAGIC = b"PACKIDS1"
HEADER = struct.Struct("<8sIIQQ")
BLOCK_IDS = 4_096
#: A file is closed at the first document that brings it to this many ids.
FILE_IDS = 8_000_000
CACHE_WORDS = 1_000_000
MISSING_ID = -(1 << 63)
#: How byte-level vocabularies of this kind split text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids into ``bits`` bits each, lowest bit first; the last byte is filled up with zeros.

    Eight ids take exactly ``bits`` bytes, so each of the eight places is shifted
    into its bytes for all groups at once.
    """
    groups = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    groups.reshape(-1)[: len(ids)] = ids
    out = np.zeros((len(groups), bits + 1), np.uint8)
    for place in range(8):
        byte, shift = divmod(place * bits, 8)
        value = groups[:, place] << np.uint64(shift)
        for k in range(-(-(shift + bits) // 8)):
            out[:, byte + k] |= (value >> np.uint64(8 * k)).astype(np.uint8)
    return out[:, :bits].tobytes()[: -(-len(ids) * bits // 8)]


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of packed data, as unsigned 32-bit numbers."""
    groups = -(-count // 8)
    padded = np.zeros((groups, bits + 1), np.uint8)
    padded[:, :bits] = np.frombuffer(data.ljust(groups * bits, b"\0"), np.uint8, groups * bits).reshape(groups, bits)
    out = np.zeros((groups, 8), np.uint32)
    for place in range(8):
        byte, shift = divmod(place * bits, 8)
        value = np.zeros(groups, np.uint64)
        for k in range(-(-(shift + bits) // 8)):
            value |= padded[:, byte + k].astype(np.uint64) << np.uint64(8 * k)
        out[:, place] = (value >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return out.reshape(-1)[:count]


def file_bytes(doc_ids: list[int | None], documents: list[np.ndarray], bits: int) -> bytes:
    """A whole file for documents in the given order."""
    starts = np.concatenate([[0], np.cumsum([len(d) for d in documents])]).astype("<u8")
    ids = np.concatenate(documents) if documents else np.zeros(0, np.uint32)
    blocks = [pack(ids[k:k + BLOCK_IDS], bits) for k in range(0, len(ids), BLOCK_IDS)]
    offsets = np.concatenate([[0], np.cumsum([len(b) for b in blocks])]).astype("<u8")
    names = np.array([MISSING_ID if i is None else i for i in doc_ids], "<i8")
    header = HEADER.pack(MAGIC, bits, BLOCK_IDS, len(documents), len(ids))
    return b"".join([header, names.tobytes(), starts.tobytes(), offsets.tobytes(), *blocks])


class PackedFile:
    """Random access to the ids of one file, given as a seekable binary file object."""

    def __init__(self, file):
        self._file = file
        magic, self.bits, self.block_ids, documents, self.n_ids = HEADER.unpack(file.read(HEADER.size))
        if magic != MAGIC:
            raise ValueError("not a packed id file")
        self.doc_ids = np.frombuffer(file.read(8 * documents), "<i8")
        self.starts = np.frombuffer(file.read(8 * (documents + 1)), "<u8").astype(np.int64)
        self.offsets = np.frombuffer(file.read(8 * (-(-self.n_ids // self.block_ids) + 1)), "<u8").astype(np.int64)
        self._data = file.tell()

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` (exclusive), reading only the blocks that hold them."""
        if stop <= start:
            return np.zeros(0, np.uint32)
        first, last = start // self.block_ids, -(-stop // self.block_ids)
        self._file.seek(self._data + self.offsets[first])
        data = self._file.read(self.offsets[last] - self.offsets[first])
        # Only the file's last block can be short, so neighbouring blocks unpack as one run.
        found = unpack(data, self.bits, min(last * self.block_ids, self.n_ids) - first * self.block_ids)
        return found[start - first * self.block_ids:stop - first * self.block_ids]

    def document(self, index: int) -> np.ndarray:
        return self.ids(self.starts[index], self.starts[index + 1])


class WordEncoder:
    """The library's ids for whole texts, asking it once for each distinct word.

    Byte-level vocabularies encode every word on its own, so a text's ids are its
    words' ids in a row.  Texts beyond Latin-1 or with an added token's name go to
    the library as they are.
    """

    def __init__(self, definition: str):
        self._library = Tokenizer.from_str(definition)
        self.vocabulary_size = self._library.get_vocab_size()
        self._added = [t.content for t in self._library.get_added_tokens_decoder().values()]
        self._pattern = latin_pattern(WORDS)
        self._cache: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        encoding = self._library.encode(words, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(encoding.ids, "<u4")
        word = np.array(encoding.word_ids, np.int64)
        cuts = np.searchsorted(word, np.arange(len(words) + 1)) * 4
        data = ids.tobytes()
        self._cache.update({w: data[a:b] for w, a, b in zip(words, cuts[:-1], cuts[1:], strict=True)})

    def encode(self, text: str) -> np.ndarray:
        """Token ids of one text, without special tokens."""
        if not is_latin(text) or any(t in text for t in self._added):
            return np.array(self._library.encode(text, add_special_tokens=False).ids, "<u4")
        words = self._pattern.findall(text)
        new = set(words).difference(self._cache)
        if new:
            if len(self._cache) > CACHE_WORDS:
                self._cache.clear()
                new = set(words)
            self._learn(list(new))
        return np.frombuffer(b"".join(map(self._cache.__getitem__, words)), "<u4")


@functools.cache
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def open_shared(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and inner path of a shared folder's address, such as ``hdfs://...`` or ``file:///...``."""
    return fs.FileSystem.from_uri(path)


def _write(folder: str, shared, end_id: int, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        system, inner = open_shared(folder)
        system.create_dir(inner, recursive=True)
        end = np.array([end_id], np.uint32)
        part, number, doc_ids, documents, size = None, 0, [], [], 0

        def closed() -> pa.RecordBatch:
            # Each attempt writes files of its own; only those listed by the attempt that succeeds are read.
            name = f"{uuid.uuid4().hex}.ids"
            with system.open_output_stream(f"{inner}/{name}", compression=None) as out:
                out.write(file_bytes(doc_ids, documents, bits))
            return pa.RecordBatch.from_pydict(
                {"range": [part], "number": [number], "path": [f"{folder}/{name}"], "n_ids": [size]},
                pa.schema([("range", pa.int32()), ("number", pa.int32()), ("path", pa.string()), ("n_ids", pa.int64())]))

        for batch in batches:
            for row_part, doc_id, text in zip(batch.column("range"), batch.column("doc_id"), batch.column("text"), strict=True):
                if documents and (size >= FILE_IDS or row_part.as_py() != part):
                    yield closed()
                    number, doc_ids, documents, size = number + 1, [], [], 0
                part = row_part.as_py()
                ids = np.concatenate([encoder.encode(text.as_py()), end])
                doc_ids.append(doc_id.as_py())
                documents.append(ids)
                size += len(ids)
        if documents:
            yield closed()
    return run


def write_packed(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Encode every text, close it with ``end_id``, and write packed files in ascending id order.

    ``tokenizer`` is the text of a byte-level tokenizer file.  Returns the list of
    files, ``path, start, n_ids``, where ``start`` counts the ids in all files
    before.  Null texts count as empty.  Rows that repeat an id follow each other in
    text order, and rows without an id come first.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)
    largest = max(Tokenizer.from_str(tokenizer).get_vocab_size() - 1, end_id)
    folder = run_folder(spark, "packed_tokens")
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ordered = in_id_order(texts, "doc_id", F.octet_length("text") + 16)
    files = stored(ordered.mapInArrow(_write(folder, shared, end_id, max(1, largest.bit_length())),
                                      "range int, number int, path string, n_ids long"), "packed_tokens", "files")
    # One row per file of millions of ids, so a single task can number them.
    before = F.sum("n_ids").over(Window.orderBy("range", "number")) - F.col("n_ids")
    return files.select("path", before.alias("start"), "n_ids")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True):
            system, inner = open_shared(path)
            with system.open_input_file(inner) as file:
                packed = PackedFile(file)
                data = packed.ids(0, packed.n_ids).astype("<u4").tobytes()
                cuts = (4 * packed.starts).tolist()
                checks = [zlib.crc32(memoryview(data)[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            names = [None if i == MISSING_ID else i for i in packed.doc_ids.tolist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.int64()), pa.array(packed.starts[:-1] + start), pa.array(np.diff(packed.starts)), pa.array(checks, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_summaries(files: DataFrame) -> DataFrame:
    """Per document in the listed files: its first id's position, number of ids and their crc32."""
    spread = files.repartition(min(max(files.count(), 1), 10_000), "path")
    return spread.mapInArrow(_read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_definition(path: str | None = None) -> str:
    """Text of a tokenizer file; by default ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()
