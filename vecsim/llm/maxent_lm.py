"""Language-model scores from a maximum-entropy model with class-factored softmax.

A word's probability has two factors: its class given the words before it, and the word
given its class.  The class factor is a softmax over features of the history: the
previous word, the word before it (a skip), the previous three classes, and an earlier pair.  A word's class
follows from its ending, so unseen words have one too.
The word factor has a single feature per word, whose maximum-entropy solution is the
word's share of its class, with add-one smoothing; all unseen words of a class are one event.

Every pair of a history and a class that followed it in the training texts is a feature
with a weight of its own, so what the model learns grows with the corpus.  The gradient of
these weights depends on the texts only through counts.  The counts are summed over all
blocks of texts, and each block then takes the same gradient steps for the histories it
holds.  Histories of different kinds say similar things, so a scale for each kind and
frequency of history is trained by gradient steps on texts that the weights have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecsim.llm.common import batches_of_text, stored
from vecsim.llm.rolling import RollingHash, mixed, runs

CLASSES = 32
KINDS = 4
#: Words are counted beside the kinds of histories, under this number.
WORDS = KINDS
#: Bits of a bucket at most.  Smaller corpora use fewer, as ``bucket_bits`` says.
BUCKET_BITS = 58
#: Histories are grouped by the power of two of their count; the last group holds all from 2^12 on.
SIZES = 13
#: Gradient steps for the weights, and the penalty on their squares.
STEPS = 25
PENALTY = 0.05
#: Histories trained at once.
FIT_HISTORIES = 20_000
#: Keeps exponentials of 32-bit floats finite; trained logits stay far below it.
LOGIT_LIMIT = 60
#: Small enough for a batch's class probabilities to stay in the processor's cache.
BATCH_TOKENS = 8_000
#: Text whose words are cut and counted at once.
PART_CHARS = 2_000_000
#: Text per group of documents that is scored together with the counts of its words.
BLOCK_BYTES = 17_000_000
#: Tasks that score blocks at most; each then takes several blocks, one after the other.
MAX_TASKS = 20_000
END_WORD = np.uint64(0x5851F42D4C957F2D)
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


@dataclass
class Tokens:
    """Words and ends of several texts in a row: 64-bit word hashes, classes, and each text's first token."""

    words: np.ndarray
    classes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def tokens_of(texts: list[str]) -> Tokens:
    """Words are runs of non-space bytes with A-Z in lower case; every text closes with one end token."""
    data = [t.encode().lower() for t in texts]
    codes = np.frombuffer(b"\n".join([*data, b""]), np.uint8)
    begins = np.cumsum([0, *(len(d) + 1 for d in data)])
    starts, ends = runs(~IS_SPACE[codes])
    hashes = RollingHash(codes)
    lengths = np.diff(np.searchsorted(starts, begins)) + 1
    words = np.full(len(starts) + len(texts), END_WORD, np.uint64)
    classes = np.zeros(len(words), np.int64)
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(len(starts)) + np.repeat(np.arange(len(texts)), lengths - 1)
    words[place] = hashes.spans(starts, ends)
    classes[place] = 1 + hashes.spans(np.maximum(ends - 2, starts), ends) % np.uint64(CLASSES - 1)
    return Tokens(words, classes, firsts, lengths)


def bucket_bits(corpus_bytes: int) -> int:
    """Enough for about a hundred buckets per history of the corpus.  Only buckets in use are stored, at a cost that grows with the bits."""
    return min(corpus_bytes.bit_length() + 5, BUCKET_BITS)


def history_features(tokens: Tokens, bits: int = BUCKET_BITS) -> list[np.ndarray]:
    """Buckets of each kind of feature for every token; history before a text's start counts as 0."""
    return [history_feature(tokens, kind, bits) for kind in range(KINDS)]


def history_feature(tokens: Tokens, kind: int, bits: int) -> np.ndarray:
    """Buckets of one kind of feature for every token."""
    position = np.arange(len(tokens.words)) - np.repeat(tokens.starts, tokens.lengths)

    def back(values: np.ndarray, n: int) -> np.ndarray:
        shifted = np.concatenate([np.zeros(n, values.dtype), values])[: len(values)]
        shifted[position < n] = 0
        return shifted

    if kind < 2:
        history = back(tokens.words, kind + 1)
    else:
        history = np.zeros(len(tokens.words), np.uint64)
        for n in ((1, 2, 3), (3, 4))[kind - 2]:
            history = history * np.uint64(CLASSES) + back(tokens.classes, n).astype(np.uint64)
    return mixed(history * np.uint64(0x9E3779B97F4A7C15) + np.uint64(kind + 1)) >> np.uint64(64 - bits)


@dataclass
class Counts:
    """Class counts of one kind of history: sorted keys, each a bucket times ``CLASSES`` plus a class, and their counts."""

    keys: np.ndarray
    n: np.ndarray

    @property
    def classes(self) -> np.ndarray:
        return (self.keys % np.uint64(CLASSES)).astype(np.int64)

    def of(self, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of all entries of the sorted distinct ``buckets``, and for each the place of its bucket."""
        low = np.searchsorted(self.keys, buckets * np.uint64(CLASSES))
        many = np.searchsorted(self.keys, (buckets + np.uint64(1)) * np.uint64(CLASSES)) - low
        owner = np.repeat(np.arange(len(buckets)), many)
        return np.arange(len(owner)) + np.repeat(low - np.cumsum(many) + many, many), owner

    def each(self, keys: np.ndarray) -> np.ndarray:
        """The count of every key, 0 for those without an entry."""
        if not len(self.keys):
            return np.zeros(len(keys), np.int64)
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[place] == keys, self.n[place], 0)


def distinct(ascending: np.ndarray) -> np.ndarray:
    return ascending[np.flatnonzero(np.diff(ascending, prepend=~ascending[:1]))]


def added(parts: list[Counts]) -> Counts:
    """The sum of several counts, without entries that are 0."""
    keys, n = np.concatenate([p.keys for p in parts]), np.concatenate([p.n for p in parts])
    order = np.argsort(keys, kind="stable")
    keys, n = keys[order], n[order]
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    n = np.add.reduceat(n, first) if len(first) else n
    return Counts(keys[first][n > 0], n[n > 0])


def marked_keys(tokens: Tokens, used: np.ndarray, bits: int = BUCKET_BITS) -> list[np.ndarray]:
    """For each kind of history, every token's key with its training mark as the lowest bit."""
    return [marked(history_keys(tokens, kind, bits), used) for kind in range(KINDS)]


def marked(keys: np.ndarray, used: np.ndarray) -> np.ndarray:
    keys <<= np.uint64(1)
    keys |= used.astype(np.uint64)
    return keys


def history_keys(tokens: Tokens, kind: int, bits: int) -> np.ndarray:
    """Every token's history of one kind and its own class as a key of counts."""
    keys = history_feature(tokens, kind, bits)
    keys *= np.uint64(CLASSES)
    keys += tokens.classes.astype(np.uint64)
    return keys


def word_keys(tokens: Tokens) -> np.ndarray:
    """Every token's own word as a key of counts: a bucket that words practically never share, and the word's class."""
    return (mixed(tokens.words) >> np.uint64(64 - BUCKET_BITS)) * np.uint64(CLASSES) + tokens.classes.astype(np.uint64)


def counted(marked: list[np.ndarray]) -> Counts:
    """Training counts of all keys, also of those that only other texts hold."""
    marked = np.concatenate(marked)
    marked.sort()
    used = (marked & np.uint64(1)).astype(np.uint8)
    marked >>= np.uint64(1)
    first = np.flatnonzero(np.append(True, marked[1:] != marked[:-1])[:len(marked)])
    return Counts(marked[first], np.add.reduceat(used, first, dtype=np.int64))


def packed(counts: Counts) -> bytes:
    """Steps between the keys, then the counts, each with bytes of equal weight side by side, compressed."""
    columns = np.diff(counts.keys, prepend=np.uint64(0)), counts.n.astype(np.uint64)
    return zstandard.compress(b"".join(c.view(np.uint8).reshape(-1, 8).T.tobytes() for c in columns), 1)


def unpacked(data: bytes) -> Counts:
    steps, n = (np.ascontiguousarray(half.T).view(np.uint64).ravel() for half in np.frombuffer(zstandard.decompress(data), np.uint8).reshape(2, 8, -1))
    return Counts(np.cumsum(steps, dtype=np.uint64), n.astype(np.int64))


def answer(total: Counts, asked: Counts) -> bytes:
    """What ``total`` holds for each bucket in ``asked``, without the buckets: who asks knows them in the same order."""
    buckets = distinct(asked.keys // np.uint64(CLASSES))
    place, owner = total.of(buckets)
    many, n = np.bincount(owner, minlength=len(buckets)).astype(np.uint8), total.n[place]
    # Steps between classes repeat more than the classes do, so they take fewer bits.
    steps = np.diff(total.classes[place].astype(np.uint8), prepend=np.uint8(0))
    return zstandard.compress(b"".join([np.int64(len(buckets)).tobytes(), many.tobytes(), steps.tobytes(),
                                        n.view(np.uint8).reshape(-1, 8).T.tobytes()]), 1)


def answered(asked: Counts, answers: list[bytes]) -> Counts:
    """Counts for the buckets in ``asked`` from the answers for each range of buckets, in ascending order."""
    many, classes, n = [], [], []
    for data in map(zstandard.decompress, answers):
        size = 8 + int(np.frombuffer(data, np.int64, 1)[0])
        many.append(np.frombuffer(data, np.uint8, size - 8, 8))
        entries = (len(data) - size) // 9
        classes.append(np.cumsum(np.frombuffer(data, np.uint8, entries, size), dtype=np.uint8))
        n.append(np.ascontiguousarray(np.frombuffer(data, np.uint8, 8 * entries, size + entries).reshape(8, -1).T).view(np.int64).ravel())
    keys = np.repeat(distinct(asked.keys // np.uint64(CLASSES)), np.concatenate(many))
    keys *= np.uint64(CLASSES)
    keys += np.concatenate(classes)
    return Counts(keys, np.concatenate(n))


def count_group(n: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(n, 1)).astype(np.int64), SIZES - 1)


@dataclass
class Weights:
    """Trained weights of one kind of history: each ascending bucket's group by count and first entry, and the entries' classes and weights."""

    buckets: np.ndarray
    group: np.ndarray
    first: np.ndarray
    classes: np.ndarray
    weight: np.ndarray

    def __post_init__(self):
        # Buckets are hashes and spread evenly, so their leading bits lead close to their place.
        size = int(self.buckets[-1]).bit_length() if len(self.buckets) else 0
        self._shift = np.uint64(max(0, size - len(self.buckets).bit_length()))
        leading = (self.buckets >> self._shift).astype(np.int64)
        self._begins = np.append(0, np.cumsum(np.bincount(leading)))

    def places(self, buckets: np.ndarray) -> np.ndarray:
        """Where each bucket lies, or the number of known buckets for an unknown one."""
        unknown = len(self.buckets)
        cell = np.minimum(buckets >> self._shift, np.uint64(len(self._begins) - 1)).astype(np.int64)
        place, closed = self._begins[cell], np.append(self.buckets, ~np.uint64(0))
        behind = np.flatnonzero(closed[place] < buckets)
        while len(behind):
            place[behind] += 1
            behind = behind[closed[place[behind]] < buckets[behind]]
        place[closed[place] != buckets] = unknown
        return place


def fitted(counts: Counts, shares: np.ndarray) -> Weights:
    """Train the weight of every history and class by gradient steps on the likelihood of the classes that followed.

    Classes never seen after a history keep a weight of 0.  Steps are as long as the
    likelihood's curvature allows at most, so they never overshoot.  Histories do not
    depend on each other and are trained a slice at a time.
    """
    classes = (counts.keys & np.uint64(CLASSES - 1)).astype(np.uint8)
    buckets = counts.keys // np.uint64(CLASSES)
    first = np.append(np.flatnonzero(np.diff(buckets, prepend=~buckets[:1])), len(buckets))
    buckets, weight, group = buckets[first[:-1]], np.zeros(len(buckets), np.float32), np.zeros(len(first) - 1, np.uint8)
    for begin in range(0, len(group), FIT_HISTORIES):
        cuts = first[begin:begin + FIT_HISTORIES + 1]
        own = slice(cuts[0], cuts[-1])
        group[begin:begin + FIT_HISTORIES] = count_group(np.add.reduceat(counts.n[own], cuts[:-1] - cuts[0]))
        weight[own] = _descended(counts.n[own], shares[classes[own]].astype(np.float32), cuts - cuts[0])
    return Weights(buckets, group, first, classes, weight)


def _descended(n: np.ndarray, share: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Weights after all steps, for histories whose entries lie between ``cuts``."""
    first, many = cuts[:-1], np.diff(cuts)
    total = np.add.reduceat(n, first).astype(np.float32)
    unseen, weight = 1 - np.add.reduceat(share, first), np.zeros(len(share), np.float32)
    # Counts and penalties are multiplied by the length of the history's step.
    step = 1 / (total / 2 + np.float32(PENALTY))
    kept, seen = np.repeat(1 - np.float32(PENALTY) * step, many), n.astype(np.float32) * np.repeat(step, many)
    for _ in range(STEPS):
        expected = np.exp(weight)
        expected *= share
        expected *= np.repeat(total * step / (unseen + np.add.reduceat(expected, first)), many)
        weight *= kept
        weight += seen
        weight -= expected
    return weight


def evidence(known: Weights, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per distinct known bucket the weight of every class and the group by count, then a row of zeros for unknown ones; and each token's row."""
    place = known.places(buckets)
    asked = np.zeros(len(known.buckets) + 1, bool)
    asked[place] = True
    asked[-1] = False
    row = np.cumsum(asked) - 1
    held = np.flatnonzero(asked)
    row[-1] = len(held)
    rows, group = np.zeros((len(held) + 1, CLASSES), np.float32), np.append(known.group[held], np.uint8(0))
    low, many = known.first[held], known.first[held + 1] - known.first[held]
    entries = np.arange(many.sum()) + np.repeat(low - np.cumsum(many) + many, many)
    rows[np.repeat(np.arange(len(held)), many), known.classes[entries]] = known.weight[entries]
    return rows, group, row[place]


def class_logits(scales: np.ndarray, shares: np.ndarray, known: list[Weights], features: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Unnormalised log-probability of every class for each batch of tokens, up to ``LOGIT_LIMIT``."""
    kinds = []
    for scale, weights, buckets in zip(scales, known, features, strict=True):
        rows, group, inverse = evidence(weights, buckets)
        rows *= scale[group].astype(np.float32)[:, None]
        kinds.append((rows, inverse))
    start = np.log(shares).astype(np.float32)
    for begin in range(0, len(features[0]), BATCH_TOKENS):
        logits = start
        for rows, inverse in kinds:
            logits = logits + np.take(rows, inverse[begin:begin + BATCH_TOKENS], axis=0)
        yield np.minimum(logits, LOGIT_LIMIT, out=logits)


def chosen_log_probabilities(scales: np.ndarray, shares: np.ndarray, known: list[Weights], tokens: Tokens, bits: int = BUCKET_BITS) -> np.ndarray:
    """Log-probability of every token's own class."""
    chosen, ones = [], np.ones(CLASSES, np.float32)
    for batch, logits in enumerate(class_logits(scales, shares, known, history_features(tokens, bits))):
        begin = batch * BATCH_TOKENS
        own = logits[np.arange(len(logits)), tokens.classes[begin:begin + len(logits)]]
        chosen.append(own - np.log(np.exp(logits, out=logits) @ ones))
    return np.concatenate(chosen)


def descend(scales: np.ndarray, shares: np.ndarray, known: list[Weights], tokens: Tokens) -> None:
    """Steps of the scales over texts that the weights were not trained on, one for each batch of tokens, in place."""
    found = [evidence(weights, buckets) for weights, buckets in zip(known, history_features(tokens), strict=True)]
    ones, start = np.ones(CLASSES, np.float32), np.log(shares).astype(np.float32)
    for begin in range(0, len(tokens.words), BATCH_TOKENS):
        own = tokens.classes[begin:begin + BATCH_TOKENS]
        every, logits, kinds = np.arange(len(own)), start, []
        for scale, (rows, groups, inverse) in zip(scales, found, strict=True):
            place = inverse[begin:begin + BATCH_TOKENS]
            values, group = np.take(rows, place, axis=0), groups[place]
            logits = logits + values * scale[group].astype(np.float32)[:, None]
            kinds.append((values, group))
        chance = np.exp(np.minimum(logits, LOGIT_LIMIT, out=logits), out=logits)
        chance *= (1 / (chance @ ones))[:, None]
        for scale, (values, group) in zip(scales, kinds, strict=True):
            part = chance * values
            mean = part @ ones
            spread = np.einsum("ij,ij->i", part, values) - mean * mean
            # The kinds move at once, so each takes its share of the full step.
            scale += np.bincount(group, values[every, own] - mean, SIZES) / (KINDS * np.bincount(group, spread, SIZES) + 100)


def _train(shares: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scales, seen = np.full((KINDS, SIZES), 1 / KINDS), 0
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for part in batches_of_text(texts, PART_CHARS):
                # The weights learn from every other text, the scales from the rest.
                learned, rest = texts[part][::2], texts[part][1::2]
                tokens = tokens_of(learned)
                known = [fitted(counted([m]), shares) for m in marked_keys(tokens, np.ones(len(tokens.words), bool))]
                if rest:
                    descend(scales, shares, known, tokens := tokens_of(rest))
                    seen += len(tokens.words)
        if seen:
            yield pa.RecordBatch.from_pydict({"scales": [(scales * seen).ravel().tolist()], "seen": [seen]})
    return run


def fit_scales(training: DataFrame, shares: np.ndarray) -> np.ndarray:
    """Train the scale of each kind of history and count on all texts: every task descends over its texts, and the results are averaged.

    The scales are a few dozen numbers at any corpus size; what the histories predict is in their weights.
    """
    trained = training.select("text").mapInArrow(_train(shares), "scales array<double>, seen long")
    sums = trained.agg(F.sum("seen"), *(F.sum(F.col("scales")[i]) for i in range(KINDS * SIZES))).first()
    return np.array(sums[1:]).reshape(KINDS, SIZES) / sums[0] if sums[0] else np.full((KINDS, SIZES), 1 / KINDS)


def tokens_by_part(texts: pa.ChunkedArray) -> list[Tokens]:
    """Tokens of all texts, cut a part at a time, with classes in single bytes."""
    parts = []
    size = pc.cumulative_sum(pc.binary_length(texts).cast(pa.int64())).to_numpy() // PART_CHARS
    cuts = np.flatnonzero(np.diff(size, prepend=-1, append=-1))
    for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
        tokens = tokens_of(texts[begin:end].to_pylist())
        tokens.classes = tokens.classes.astype(np.uint8)
        parts.append(tokens)
    return parts


def block_counts(parts: list[Tokens], training: np.ndarray, bits: int) -> Iterator[Counts]:
    """Training counts of all histories, one kind after the other, and then of all words that the texts hold."""
    cuts = np.cumsum([0, *(len(tokens.lengths) for tokens in parts)])
    used = [np.repeat(training[a:b], tokens.lengths) for a, b, tokens in zip(cuts[:-1], cuts[1:], parts, strict=True)]
    for kind in range(KINDS + 1):
        yield counted([marked(word_keys(tokens) if kind == WORDS else history_keys(tokens, kind, bits), own)
                       for tokens, own in zip(parts, used, strict=True)])


def blocks_of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut rows into tables of at most ``BLOCK_BYTES`` of text, or of one longer text."""
    pending, size = [], 0
    for batch in batches:
        begin = 0
        for i, length in enumerate(pc.binary_length(batch.column("text")).to_pylist()):
            if size and size + length >= BLOCK_BYTES:
                yield pa.Table.from_batches([*pending, batch.slice(begin, i - begin)])
                pending, size, begin = [], 0, i
            size += length + 1
        pending.append(batch.slice(begin))
    if size:
        yield pa.Table.from_batches(pending)


def _write_blocks(ranges: int, bits: int):
    """Pack texts into blocks where they lie, without a shuffle.

    A block has one row with its compressed documents, whose ``kind`` is null, and for
    each kind of history, and for words, the packed counts in each of ``ranges`` equal
    ranges of buckets.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Unique over all tasks; the result is stored, so a block keeps its number.
        number = TaskContext.get().partitionId() << 33
        for documents in blocks_of_rows(batches):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, documents.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_table(documents.combine_chunks())
            rows = [(None, None, sink.getvalue().to_pybytes())]
            training = documents.column("training").to_numpy()
            for kind, found in enumerate(block_counts(tokens_by_part(documents.column("text")), training, bits)):
                place = _range_of(found.keys, ranges, BUCKET_BITS if kind == WORDS else bits)
                cuts = np.flatnonzero(np.diff(place, prepend=-1, append=-1))
                rows += [(kind, int(place[a]), packed(Counts(found.keys[a:b], found.n[a:b]))) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            kinds, places, content = zip(*rows, strict=True)
            yield pa.record_batch({"block": np.full(len(rows), number, np.int64), "kind": pa.array(kinds, pa.int32()),
                                   "range": pa.array(places, pa.int64()), "content": pa.array(content, pa.binary())})
            number += 1
    return run


def _range_of(keys: np.ndarray, ranges: int, bits: int) -> np.ndarray:
    """Which of the equal ranges of buckets each key lies in."""
    width = -(-(1 << bits) // ranges) * CLASSES
    return (keys // np.uint64(width)).astype(np.int64)


def _total_counts(table: pa.Table) -> pa.Table:
    """For each block of a range, the counts over all training texts of the histories or words it holds."""
    rows = [unpacked(x) for x in table.column("content").to_pylist()]
    total = added(rows)
    return table.select(["block", "kind", "range"]).append_column("content", pa.array([answer(total, own) for own in rows], pa.binary()))


def _class_sums(table: pa.Table) -> pa.Table:
    """Number of training tokens, then of distinct training words, in each class over one range of words."""
    total = added([unpacked(x) for x in table.column("content").to_pylist()])
    tokens = np.bincount(total.classes, total.n, CLASSES).astype(np.int64)
    return pa.table({"sums": [[*tokens.tolist(), *np.bincount(total.classes, minlength=CLASSES).tolist()]]})


def _score(shared, bits: int):
    def run(block: pa.Table) -> pa.Table:
        scales, class_total, all_tokens, all_words = shared.value
        answers = [[] for _ in range(KINDS + 1)]
        for row in block.select(["kind", "content"]).take(pc.sort_indices(block.column("range"))).to_pylist():
            if row["kind"] is None:
                documents = pa.ipc.open_stream(row["content"]).read_all()
            else:
                answers[row["kind"]].append(row["content"])
        parts, out = tokens_by_part(documents.column("text")), []
        documents, shares = documents.select(["doc_id", "training"]), class_total / class_total.sum()
        # One kind at a time, so that only its trained weights stay in memory.
        asked = block_counts(parts, documents.column("training").to_numpy(), bits)
        known = [fitted(answered(next(asked), answers.pop(0)), shares) for _ in range(KINDS)]
        words = answered(next(asked), answers.pop())
        for tokens in parts:
            count = words.each(word_keys(tokens))
            base = np.log10((count + 1) / (all_tokens + all_words + 1))
            chosen = chosen_log_probabilities(scales, shares, known, tokens, bits)
            model = chosen / np.log(10) + np.log10((count + 1) / class_total[tokens.classes])
            out.append([tokens.lengths, *(np.add.reduceat(x, tokens.starts) for x in ((count > 0).astype(np.int64), base, model))])
        lengths, known_words, base, model = (np.concatenate(x) for x in zip(*out, strict=True))
        return pa.table({"doc_id": documents.column("doc_id"), "training": documents.column("training"), "n_tokens": lengths.astype(np.int64),
                         "n_known": known_words.astype(np.int64), "train_tokens": np.full(len(lengths), all_tokens, np.int64),
                         "base_score": base.astype(float), "score": model.astype(float)})
    return run


def score_documents(documents: DataFrame, training: Column) -> DataFrame:
    """Train on the rows where ``training`` holds and score every row.

    Returns ``doc_id, training, n_tokens, n_known, train_tokens, base_score, score``;
    scores are log10 probabilities of the whole text, ``base_score`` by add-one word
    counts alone.  Null texts count as empty and hold the end token only.  Each row is
    scored by itself, repeated ones too.

    Texts are packed into compressed blocks where they lie.  Only packed counts are
    exchanged by history and word; each block then gets back the counts it needs.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    size = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    blocks, bits = max(1, -(-size // BLOCK_BYTES)), bucket_bits(size)
    packed_blocks = stored(texts.mapInArrow(_write_blocks(-(-blocks // 2), bits), "block long, kind int, range long, content binary"), "language_model", "blocks")
    sums = packed_blocks.where(F.col("kind") == WORDS).select("range", "content").groupBy("range").applyInArrow(_class_sums, "sums array<long>")
    sums = sums.agg(*(F.coalesce(F.sum(F.col("sums")[i]), F.lit(0)) for i in range(2 * CLASSES))).first()
    tokens, words = np.array(sums[:CLASSES]), np.array(sums[CLASSES:])
    class_total = 1.0 + tokens + words
    scales = fit_scales(texts.where("training"), class_total / class_total.sum())
    shared = documents.sparkSession.sparkContext.broadcast((scales, class_total, int(tokens.sum()), int(words.sum())))
    totals = packed_blocks.where("kind is not null").groupBy("kind", "range").applyInArrow(_total_counts, packed_blocks.schema)
    needed = packed_blocks.where("kind is null").unionAll(totals)
    # Packed rows are small for the work they bring, so the number of tasks follows the blocks, not the bytes.
    return needed.repartition(min(blocks, MAX_TASKS), "block").groupBy("block").applyInArrow(
        _score(shared, bits), "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
