"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed from left to right into dictionary phrases: each phrase is the
shortest piece that has not been a phrase yet.  Texts that compress well together share
many phrases.  The phrases are hashed, and the smallest distinct hashes form the
fingerprint, whose overlap estimates the Jaccard similarity of the phrase sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecsim.llm.common import in_id_order
from vecsim.llm.rolling import mixed

#: Hashes kept per fingerprint; texts of fewer phrases keep them all and compare exactly.
SIGNATURE_SIZE = 64


MULTIPLIER = 0x3C6EF35F
MASK = (1 << 60) - 1


def parse(codes: list[int], phrases: set[int], current: int = 0) -> int:
    """Add the phrases of ``codes`` to ``phrases`` and return the unfinished one, to go on from.

    A phrase stands as the running hash of its characters, so the longest known
    phrase grows by one look-up per character.
    """
    for code in codes:
        current = ((current + code + 1) * MULTIPLIER) & MASK
        if current not in phrases:
            phrases.add(current)
            current = 0
    return current


def code_points(text: str) -> list[int]:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).tolist()


def signature(phrases: set[int]) -> list[int]:
    """The smallest distinct 32-bit hashes of the phrases, in ascending order."""
    hashes = mixed(np.fromiter(phrases, np.uint64, len(phrases))) >> np.uint64(32)
    return np.unique(hashes)[:SIGNATURE_SIZE].tolist()


def as_text(values: list[int]) -> str:
    return "".join(f"{v:08x}" for v in values)


def similarity(left: list[int], right: list[int]) -> float:
    """Estimated Jaccard similarity of two phrase sets; two empty texts are alike."""
    if not left and not right:
        return 1.0
    a, b = set(left), set(right)
    joint = sorted(a | b)[:SIGNATURE_SIZE]
    return sum(v in a and v in b for v in joint) / len(joint)


class Parsed:
    """A text with its signature, and the state of its parse after the first half."""

    def __init__(self, text: str):
        self.text = text
        self.kept = len(text) - len(text) // 2
        codes, phrases = code_points(text), set()
        current = parse(codes[:self.kept], phrases)
        self._half = phrases.copy(), current
        parse(codes[self.kept:], phrases, current)
        self.signature = signature(phrases)

    def edited(self, following: str) -> tuple[str, list[int]]:
        """The text with its second half replaced by the beginning of ``following``, and that text's signature."""
        phrases, current = self._half
        phrases, added = phrases.copy(), following[:len(self.text) // 2]
        parse(code_points(added), phrases, current)
        return self.text[:self.kept] + added, signature(phrases)


RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with its edited text and with the row after it; borrowed rows only serve as followers."""
    names = [field.split()[0] for field in RESULT.split(", ")]
    held = None
    for batch in batches:
        rows = []
        columns = [batch.column(name) for name in ("range", "borrowed", "doc_id", "text")]
        for part, borrowed, doc_id, text in zip(*columns, strict=True):
            if borrowed.as_py() and (held is None or held[0] != part.as_py()):
                continue
            parsed = Parsed(text.as_py() or "")
            if held is not None:
                _, held_id, own = held
                edited, edited_signature = own.edited(parsed.text)
                rows.append((held_id, len(own.text), hashlib.sha256(edited.encode()).hexdigest(), as_text(own.signature),
                             as_text(edited_signature), similarity(own.signature, edited_signature),
                             similarity(own.signature, parsed.signature)))
            held = None if borrowed.as_py() else (part.as_py(), doc_id.as_py(), parsed)
        columns = list(zip(*rows, strict=True)) if rows else [[] for _ in names]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Fingerprint every text, compared with its edited text and with the next document's text.

    The edited text replaces the second half by the beginning of the next document
    in ascending id order; the first document follows the last.  Null texts count as
    empty.  Rows that repeat an id follow each other in text order, and rows without
    an id come first.  An empty table gives an empty result.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return in_id_order(texts, "doc_id", F.octet_length("text") + 16, borrow_next=True).mapInArrow(_compare, RESULT)
