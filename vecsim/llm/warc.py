"""Web archives (WARC) with a Zstandard dictionary per file.

An archive starts with a skippable frame that holds a dictionary built from the archive's
own records.  Each record follows as a frame of its own, compressed with that dictionary,
so any record can be read alone.  Pages whose payload an earlier page already has are
written as revisit records, without the payload.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecsim.llm.common import stored
from vecsim.session import run_folder

#: Frame type that readers of compressed archives look for at the start.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 * 1024
#: An archive is closed at the first record that brings it to this many bytes before compression.
ARCHIVE_BYTES = 16_000_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: the page as an HTTP response, or a revisit of the page ``refers_to`` without payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    block = head if refers_to is not None else head + payload
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> bytes:
    """A Zstandard dictionary from the records; from too few to train on, their last bytes serve as one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[-DICTIONARY_BYTES:]


def archive_bytes(records: list[bytes]) -> bytes:
    """A whole archive: the dictionary in a skippable frame, then one frame per record."""
    dictionary = build_dictionary(records)
    compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary), level=3)
    frames = [compressor.compress(r) for r in records]
    return b"".join([struct.pack("<II", DICTIONARY_FRAME, len(dictionary)), dictionary, *frames])


def read_archive(file) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC fields, HTTP fields and payload of each record of an open archive, one at a time."""
    kind, size = struct.unpack("<II", file.read(8))
    if kind != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary frame")
    dictionary = zstandard.ZstdCompressionDict(file.read(size))
    stream = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(file, read_across_frames=True), 1 << 20)
    while stream.readline():
        fields = _fields(stream)
        block = io.BytesIO(stream.read(int(fields["Content-Length"])))
        block.readline()
        yield fields, _fields(block), block.read()
        stream.read(4)


def _fields(stream) -> dict[str, str]:
    lines = iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
    return dict(line.decode().split(": ", 1) for line in lines)


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, inner = fs.FileSystem.from_uri(folder)
        system.create_dir(inner, recursive=True)
        records, size = [], 0

        def closed() -> pa.RecordBatch:
            # Each attempt writes files of its own; only those listed by the attempt that succeeds are read.
            name = f"{uuid.uuid4().hex}.warc.zst"
            with system.open_output_stream(f"{inner}/{name}", compression=None) as out:
                out.write(archive_bytes(records))
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "n_records": [len(records)]})

        for batch in batches:
            for page_id, url, html, refers_to in zip(*map(batch.column, ("page_id", "url", "html", "refers_to")), strict=True):
                records.append(record(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(), refers_to.as_py(), date))
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    yield closed()
                    records, size = [], 0
        if records:
            yield closed()
    return run


def _payload_key() -> list[Column]:
    payload = F.coalesce("html", F.lit("")).cast("binary")
    return [F.sha1(payload).alias("digest"), F.octet_length(payload).alias("bytes")]


def first_holders(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``(page_id, digest, bytes, refers_to)`` for pages whose payload, of at least ``least_bytes``, a smaller page id holds."""
    digests = pages.select("page_id", *_payload_key()).where(F.col("bytes") >= least_bytes)
    # Only payloads held more than once take part in the join.  They are stored, so that Spark can
    # split the pages that share one payload.
    first = stored(digests.groupBy("digest", "bytes").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1"),
                   "archives", "repeated")
    return digests.join(first, ["digest", "bytes"]).where("page_id > refers_to").select("page_id", "digest", "bytes", "refers_to").distinct()


def write_archives(pages: DataFrame, least_bytes: int = 0, date: str | None = None) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id, url, html``) and list the archives: ``path, n_records``.

    Of the pages with an equal payload the smallest id is the response and the
    others revisit it.  Null html counts as an empty payload.  Rows that repeat an
    id get a record each, judged by their own payload.  Pages without an id are responses.
    ``date`` is the archiving time, by default now.
    """
    date = date or datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select("page_id", "url", "html", *_payload_key()).join(first_holders(pages, least_bytes), ["page_id", "digest", "bytes"], "left")
    folder = run_folder(pages.sparkSession, "archives")
    return stored(rows.mapInArrow(_write(folder, date), "path string, n_records long"), "archives", "files")


def _page(address: str | None) -> int | None:
    number = (address or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64())])
    for batch in batches:
        for path in batch.column("path").to_pylist():
            system, inner = fs.FileSystem.from_uri(path)
            rows = []
            with system.open_input_file(inner) as file:
                for fields, http, payload in read_archive(file):
                    kept = fields["WARC-Type"] == "response"
                    digest = payload_digest(payload) if kept else fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    size = len(payload) if kept else int(http["Content-Length"])
                    rows.append((_page(fields["WARC-Record-ID"]), size, digest, fields["WARC-Type"], _page(fields.get("WARC-Refers-To"))))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema.names)


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record in the listed archives: its page, payload size and digest, type, and the page it revisits."""
    spread = archives.repartition(min(max(archives.count(), 1), 10_000), "path")
    return spread.mapInArrow(_read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
