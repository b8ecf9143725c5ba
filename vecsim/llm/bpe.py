"""Byte-pair encoding as a streaming transducer, and incremental decoding.

The encoder reads a word symbol by symbol and gives out a token as soon as nothing
that may follow can change it.  How far a token can depend on what follows is a
property of the merge list, computed once: a merge loses its right part only to an
earlier merge that takes the end of that part, which may in turn lose to a still
earlier one.  The longest such chain, in symbols, is the sufficient lookahead.  The
encoder never holds more than a fixed multiple of it, however long a word is.

Covers tokenizer files of the byte-level BPE kind with or without a word-end suffix.
"""

from __future__ import annotations

import codecs
import functools
import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vecsim.llm.latin import is_latin, latin_pattern

#: Distinct words whose tokens are remembered.
CACHE_WORDS = 400_000
#: Longer words are encoded as a stream and not remembered.
LONG_WORD = 100
#: Priority of a pair that no merge joins.
LAST = 1 << 40


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the code points from 256 on, in order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[str, str]], suffix: str = "") -> int:
    """Symbols after a token's end that can still change it, at most.

    Merges are taken in priority order.  ``reach[t]`` is how far beyond the end of
    ``t`` the merges seen so far with ``t`` on their left depend on the text.
    """
    parts = {a + b: b for a, b in reversed(merges)}
    reach: dict[str, int] = {}
    longest = 0
    for left, right in merges:
        end, beyond = right, 0
        while end:
            beyond = max(beyond, reach.get(end, 0))
            end = parts.get(end, "")
        span = len(right.removesuffix(suffix)) + beyond
        reach[left] = max(reach.get(left, 0), span)
        longest = max(longest, span)
    return longest


class BpeTransducer:
    """Encoder and decoder for one tokenizer file, given as its JSON text."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model = parsed["model"]
        if model["type"] != "BPE" or model.get("continuing_subword_prefix") or model.get("byte_fallback") or model.get("dropout"):
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        library = Tokenizer.from_str(definition)
        self._normalizer, self._splitter = library.normalizer, library.pre_tokenizer
        ids = dict(model["vocab"])
        suffix = model.get("end_of_word_suffix") or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.lookahead = sufficient_lookahead(merges, suffix)
        ranks = {(ids[a], ids[b]): rank for rank, (a, b) in reversed(list(enumerate(merges)))}
        self._priority = ranks.get
        self._merged = [ids[a + b] for a, b in merges]
        symbols = byte_symbols()
        self._inner = [ids[s] for s in symbols]
        self._last = [ids[s + suffix] for s in symbols]
        #: How many symbols each token covers.
        self._sizes = dict.fromkeys(chain(self._inner, self._last), 1)
        for (a, b), rank in sorted(ranks.items(), key=lambda r: r[1]):
            self._sizes[self._merged[rank]] = self._sizes[a] + self._sizes[b]
        self._byte_of = {s: b for b, s in enumerate(symbols)}
        self._added = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self._specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self._added, key=len, reverse=True))) + ")") if self._added else None
        self._pattern = self._word_pattern(parsed)
        self._cache: dict[str, tuple[int, ...]] = {}

        names = {i: t for t, i in (ids | self._added).items()}
        byte_level = (parsed.get("decoder") or {}).get("type") == "ByteLevel"
        added = set(self._added.values())
        raw = {i: t.encode() if i in added else bytes(self._byte_of[s] for s in t.removesuffix(suffix)) for i, t in names.items()}
        ended = {i for i, t in names.items() if suffix and t.endswith(suffix) and i not in added}
        #: What each token contributes to the library's decoded string, and to readable text.
        self._decoded = raw if byte_level else {i: b" " + t.encode() for i, t in names.items()}
        self._readable = {i: b + b" " if i in ended else b for i, b in raw.items()}
        self._skip = 0 if byte_level else 1

    @staticmethod
    def _word_pattern(parsed: dict) -> re.Pattern | None:
        """The file's word pattern for Latin-1 text, if the file lower-cases and splits by one pattern.

        Without it the library splits all texts, as it does those beyond Latin-1.
        """
        kinds = [n["type"] for n in (parsed.get("normalizer") or {}).get("normalizers", [])]
        steps = (parsed.get("pre_tokenizer") or {}).get("pretokenizers", [])
        if kinds != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in steps] != ["Split", "ByteLevel"]:
            return None
        if not steps[0]["invert"] or steps[0]["behavior"] != "Removed":
            return None
        return latin_pattern(steps[0]["pattern"]["Regex"])

    def words(self, text: str) -> list[str]:
        """The words of a text without added tokens, normalised and split as the tokenizer file says."""
        if self._pattern and is_latin(text):
            return self._pattern.findall(text.lower())
        if self._normalizer:
            text = self._normalizer.normalize_str(text)
        return [bytes(map(self._byte_of.__getitem__, w)).decode() for w, _ in self._splitter.pre_tokenize_str(text)]

    def merge(self, ids: list[int]) -> list[int]:
        """Apply the merges to a short run of symbols: best priority first, leftmost first."""
        priority, merged = self._priority, self._merged
        ranks = [priority(pair, LAST) for pair in zip(ids, ids[1:], strict=False)]
        while ranks and (best := min(ranks)) != LAST:
            at = ranks.index(best)
            ids[at:at + 2] = [merged[best]]
            del ranks[at]
            if at:
                ranks[at - 1] = priority((ids[at - 1], ids[at]), LAST)
            if at < len(ranks):
                ranks[at] = priority((ids[at], ids[at + 1]), LAST)
        return ids

    def stream(self, symbols: Iterable[int]) -> Iterator[int]:
        """Tokens of a word's symbols, each as soon as it is stable, holding a bounded buffer."""
        buffer: list[int] = []
        limit = 4 * self.lookahead + 64
        sizes = self._sizes
        for symbol in symbols:
            buffer.append(symbol)
            if len(buffer) > limit:
                end = stable = 0
                for token in self.merge(buffer.copy()):
                    end += sizes[token]
                    if end + self.lookahead > len(buffer):
                        break
                    stable = end
                    yield token
                if not stable:
                    limit *= 2  # a token longer than the buffer's stable part
                buffer = buffer[stable:]
        yield from self.merge(buffer)

    def _encode_word(self, word: str) -> tuple[int, ...]:
        data = word.encode()
        inner = self._inner
        if len(data) <= LONG_WORD:
            found = tuple(self.merge([inner[b] for b in data[:-1]] + [self._last[data[-1]]]))
            if len(self._cache) >= CACHE_WORDS:
                self._cache.clear()
            self._cache[word] = found
            return found
        return tuple(self.stream(chain(map(inner.__getitem__, data[:-1]), (self._last[data[-1]],))))

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text; added tokens in the text become their own ids."""
        if self._specials and self._specials.search(text):
            pieces = [[self._added[p]] if p in self._added else self.encode(p) for p in self._specials.split(text) if p]
            return list(chain.from_iterable(pieces))
        cache, encode_word = self._cache, self._encode_word
        return list(chain.from_iterable([cache.get(w) or encode_word(w) for w in self.words(text)]))

    def decode(self, ids: Iterable[int], readable: bool = False) -> str:
        """The library's decoded string, or readable text with a space after each word.

        A file that names no decoder joins its token names by spaces.
        """
        return "".join(self.decode_stream([ids], readable))[0 if readable else self._skip:]

    def decode_stream(self, chunks: Iterable[Iterable[int]], readable: bool = False) -> Iterator[str]:
        """Text for each chunk of ids; a character split between chunks waits for its last byte."""
        pieces = self._readable if readable else self._decoded
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in chunks:
            yield machine.decode(b"".join(map(pieces.__getitem__, ids)))
        yield machine.decode(b"", final=True)


@functools.cache
def transducer(definition: str) -> BpeTransducer:
    """The encoder for a tokenizer file's text, built once per worker."""
    return BpeTransducer(definition)


def read_definition(path: str | None = None) -> str:
    """Text of a tokenizer file; by default ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def encoded(spark: SparkSession, text: str = "text", path: str | None = None) -> Column:
    """Column of a text column's token ids, ``array<int>``; null and empty texts give an empty array."""
    shared = spark.sparkContext.broadcast(read_definition(path))

    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        encode = transducer(shared.value).encode
        return pd.Series([encode(t or "") for t in texts], dtype=object)

    return ids(F.col(text))


def decoded(spark: SparkSession, ids: str = "ids", readable: bool = False, path: str | None = None) -> Column:
    """Column of the text that an ``array<int>`` column of token ids stands for; null gives empty text."""
    shared = spark.sparkContext.broadcast(read_definition(path))

    @F.pandas_udf("string")
    def texts(column: pd.Series) -> pd.Series:
        decode = transducer(shared.value).decode
        return pd.Series([decode(() if i is None else i.tolist(), readable) for i in column], dtype=object)

    return texts(F.col(ids))
