"""Toxic spans and document scores from a linear-chain conditional random field.

Every word carries one of two tags, plain or toxic.  Hashed features of the word
(the word, its beginning, its ending) and the tag transitions give the chain's
weights.  Forward-backward yields each word's probability of being toxic; a
document scores as its most toxic word, and words at or above the threshold form
the offending spans.

Labels come per document, so the labelled words are derived first: a word is an
insult when it stands in toxic documents far more often than chance, counted over
distinct left neighbours so that copies of one document count once.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecsim.llm.common import batches_of_text, labelled_sample
from vecsim.llm.rolling import TextBatch, runs

FEATURE_BITS = 18
BATCH_CHARS = 1_000_000
#: Labelled documents that training reads at most.
MAX_TRAINING_DOCUMENTS = 5_000


@functools.cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """Which code points belong to words, and each code point's lower case."""
    word = np.fromiter((chr(c).isalnum() for c in range(0x110000)), bool, 0x110000)
    lower = np.fromiter((ord(s) if len(s := chr(c).lower()) == 1 else c for c in range(0x110000)), np.uint32, 0x110000)
    return word, lower


@dataclass
class TaggedWords:
    """Words of several texts: character spans, text bounds, and feature buckets."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    words: np.ndarray
    features: np.ndarray


def words_of(texts: list[str]) -> TaggedWords:
    batch = TextBatch(texts)
    is_word, lower = _letters()
    starts, ends = runs(is_word[batch.codes])
    hashes = batch.hashed(lower[batch.codes])
    word = hashes.spans(starts, ends)
    shift = np.uint64(64 - FEATURE_BITS)
    kinds = [word, hashes.spans(starts, np.minimum(starts + 4, ends)),
             hashes.spans(starts, np.minimum(starts + 5, ends)), hashes.spans(np.maximum(ends - 3, starts), ends)]
    features = np.stack([((h + np.uint64(k)) * np.uint64(0xBF58476D1CE4E5B9 + 2 * k)) >> shift
                         for k, h in enumerate(kinds)]).astype(np.int64)
    bounds = np.append(np.searchsorted(starts, batch.starts), len(starts))
    offset = np.repeat(batch.starts, np.diff(bounds))
    return TaggedWords(starts - offset, ends - offset, bounds, word, features)


@dataclass
class ToxicityModel:
    """Feature weights (log-odds of the toxic tag) and the 2 x 2 transition weights."""

    weights: np.ndarray
    transitions: np.ndarray

    def log_odds(self, emissions: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward and backward log-odds of every word; their sum is its marginal's.

        All texts advance together, longest first, one word at a time.
        """
        t = np.exp(self.transitions)
        forward, backward = np.zeros(len(emissions)), np.zeros(len(emissions))
        lengths = np.diff(bounds)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = bounds[:-1][order], lengths[order]
        if not len(lengths) or not lengths[0]:
            return forward, backward
        active = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), side="right")
        odds = np.ones(active[0])
        for i, k in enumerate(active):
            at = starts[:k] + i
            ratio = (t[0, 1] + t[1, 1] * odds[:k]) / (t[0, 0] + t[1, 0] * odds[:k]) if i else odds[:k]
            forward[at] = emissions[at] + np.log(ratio)
            odds = np.exp(forward[at])
        for i in range(len(active) - 2, -1, -1):
            at = starts[: active[i + 1]] + i
            odds = np.exp(emissions[at + 1] + backward[at + 1])
            backward[at] = np.log((t[1, 0] + t[1, 1] * odds) / (t[0, 0] + t[0, 1] * odds))
        return forward, backward

    def marginals(self, tagged: TaggedWords) -> np.ndarray:
        """Probability that each word is toxic."""
        emissions = np.clip(self.weights[tagged.features].sum(axis=0), -30, 30)
        forward, backward = self.log_odds(emissions, tagged.bounds)
        return 1 / (1 + np.exp(-(forward + backward)))

    def judge(self, texts: list[str], threshold: float) -> tuple[np.ndarray, list[list[tuple[int, int]]]]:
        """Each text's score (0 without words) and its spans at or above the threshold."""
        scores, spans = np.zeros(len(texts)), []
        for part in batches_of_text(texts, BATCH_CHARS):
            tagged = words_of(texts[part])
            p = self.marginals(tagged)
            for i, (a, b) in enumerate(zip(tagged.bounds[:-1], tagged.bounds[1:], strict=True), part.start):
                scores[i] = p[a:b].max() if b > a else 0.0
                hits = a + np.flatnonzero(p[a:b] >= threshold) if scores[i] >= threshold else []
                spans.append([(int(tagged.starts[h]), int(tagged.ends[h])) for h in hits])
        return scores, spans


def insult_words(texts: list[str], labels: np.ndarray) -> np.ndarray:
    """Hashes of the words that stand in toxic texts beyond chance (one expected error in a thousand runs).

    Only words of toxic texts can qualify, so the other texts are searched for those alone.
    """
    def contexts(chosen: np.ndarray, among: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, int]:
        """Words with the number of distinct left neighbours they have, and the number of words read."""
        found, read = [], 0
        some = [texts[i] for i in chosen]
        for part in batches_of_text(some, BATCH_CHARS):
            tagged = words_of(some[part])
            left = np.append(np.uint64(0), tagged.words[:-1])
            left[tagged.bounds[:-1][np.diff(tagged.bounds) > 0]] = 0
            pairs = np.stack([tagged.words, left], axis=1)
            found.append(pairs if among is None else pairs[np.isin(tagged.words, among)])
            read += len(left)
        pairs = np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 2), np.uint64)
        return *np.unique(pairs[:, 0], return_counts=True), read

    words, toxic, toxic_read = contexts(np.flatnonzero(labels == 1), None)
    others, plain, plain_read = contexts(np.flatnonzero(labels == 0), words)
    k, n = toxic.astype(float), toxic.astype(float)
    n[np.searchsorted(words, others)] += plain
    rate = np.clip(toxic_read / max(toxic_read + plain_read, 1), 1e-6, 1 - 1e-6)
    share = np.clip(k / n, 1e-9, 1 - 1e-9)
    gain = k * np.log(share / rate) + (n - k) * np.log((1 - share) / (1 - rate))
    return words[(share > max(0.8, rate)) & (gain > np.log(1000 * max(len(words), 1)))]


def train(texts: list[str], labels: list[int], epochs: int = 4, rate: float = 0.5, decay: float = 1e-5,
          seed: int = 7) -> ToxicityModel:
    """Fit the chain by adaptive gradient steps on batches of labelled texts.

    Toxic texts in which no insult was found say nothing about their words and
    are left out.  Without any insult the model scores every word near 0.
    """
    model = ToxicityModel(np.zeros(1 << FEATURE_BITS), np.zeros((2, 2)))
    model.weights -= 1.0
    label = np.asarray(labels, int)
    if not len(label):
        return model
    insults = insult_words(texts, label)
    if not len(insults):
        return model
    speed, speed_t = np.full(len(model.weights), 1e-2), np.full((2, 2), 1.0)
    shuffled = np.random.default_rng(seed).permutation(len(texts))
    mixed_texts = [texts[i] for i in shuffled]
    batches = list(batches_of_text(mixed_texts, BATCH_CHARS // 2))
    for _ in range(epochs):
        for batch in batches:
            part, mark = mixed_texts[batch], label[shuffled[batch]]
            tagged = words_of(part)
            text = np.repeat(np.arange(len(part)), np.diff(tagged.bounds))
            tag = np.isin(tagged.words, insults) & (mark[text] == 1)
            known = (mark == 0) | (np.bincount(text, tag, len(part)) > 0)
            use = known[text]
            if not use.any():
                continue
            emissions = np.clip(model.weights[tagged.features].sum(axis=0), -30, 30)
            forward, backward = model.log_odds(emissions, tagged.bounds)
            miss = np.where(use, tag - 1 / (1 + np.exp(-(forward + backward))), 0.0)
            slope = sum(np.bincount(f, miss, len(model.weights)) for f in tagged.features) - decay * model.weights
            speed += slope ** 2
            model.weights += rate * slope / np.sqrt(speed)
            pair = np.flatnonzero(use[:-1] & (text[1:] == text[:-1]))
            if len(pair):
                ahead = emissions[pair + 1] + backward[pair + 1]
                logs = np.stack([np.stack([np.zeros(len(pair)), ahead]), np.stack([forward[pair], forward[pair] + ahead])])
                logs = logs + model.transitions[:, :, None]
                expected = np.exp(logs - np.logaddexp.reduce(logs.reshape(4, -1), axis=0)).sum(axis=2)
                observed = np.bincount(2 * tag[pair] + tag[pair + 1], minlength=4).reshape(2, 2)
                speed_t += (observed - expected) ** 2
                model.transitions += rate * (observed - expected) / np.sqrt(speed_t)
    return model


def fit(documents: DataFrame, labels: DataFrame, training_fold: Column,
        max_documents: int = MAX_TRAINING_DOCUMENTS) -> ToxicityModel:
    """Train on at most ``max_documents`` documents with ``labels.toxic`` inside ``training_fold``."""
    return train(*labelled_sample(documents, labels, "toxic", training_fold, max_documents))


def toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.3) -> Column:
    """Column ``struct(score double, spans array<struct<start, end>>)`` of a text column.

    Spans are character offsets.  Null and empty texts score 0 and have no span.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, spans array<struct<start:int,end:int>>")
    def judged(texts: pd.Series) -> pd.DataFrame:
        scores, spans = shared.value.judge(texts.fillna("").tolist(), threshold)
        return pd.DataFrame({"score": scores, "spans": [[{"start": a, "end": b} for a, b in s] for s in spans]})

    return judged(F.col(text))
