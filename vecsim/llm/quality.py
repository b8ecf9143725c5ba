"""Document quality from averaged embeddings of hashed words and character n-grams.

Every word, word pair and character n-gram of a text has a learned vector, found by
its hash.  A text is the average of its vectors, and a softmax layer turns that into
the probability of good quality.  Training is plain stochastic gradient descent in
numpy.  For scoring, each vector is multiplied with the output layer once, so a text
costs one table look-up per n-gram.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecsim.llm.common import batches_of_text, labelled_sample
from vecsim.llm.rolling import TextBatch, mixed, runs, segment_sums

BUCKET_BITS = 18
GRAM_LENGTHS = (3, 5)
BATCH_CHARS = 1_000_000
SPACES = np.array([9, 10, 11, 12, 13, 32], np.uint32)
#: Labelled documents that training reads at most.
MAX_TRAINING_DOCUMENTS = 4_000


def features(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hash buckets of each kind of feature, with every text's first and last index among them.

    Kinds: character n-grams, words, and pairs of neighbouring words.  A word that
    repeats its predecessor falls in one bucket whatever the word.
    """
    batch = TextBatch(texts)
    hashes, shift = batch.hashed(), np.uint64(64 - BUCKET_BITS)
    found = [(((hashes.grams(n) + np.uint64(n)) >> shift).astype(np.int64), batch.starts, batch.ends) for n in GRAM_LENGTHS]
    starts, ends = runs(~np.isin(batch.codes, SPACES))
    words = hashes.spans(starts, ends)
    first, last = np.searchsorted(starts, batch.starts), np.searchsorted(starts, batch.ends)
    found.append((((words * np.uint64(3)) >> shift).astype(np.int64), first, last))
    pairs = np.where(words[1:] == words[:-1], np.uint64(0), mixed(words[:-1] * np.uint64(5) + words[1:]))
    found.append(((pairs >> shift).astype(np.int64), first, np.maximum(last - 1, first)))
    return found


@dataclass
class QualityModel:
    """Per-bucket contribution to the log-odds of good quality, and the bias."""

    contributions: np.ndarray
    bias: float

    def scores(self, texts: list[str]) -> np.ndarray:
        out = np.empty(len(texts))
        for part in batches_of_text(texts, BATCH_CHARS):
            total, count = 0.0, 0
            for buckets, first, last in features(texts[part]):
                total = total + segment_sums(self.contributions[buckets], first, last)
                count = count + last - first
            out[part] = 1 / (1 + np.exp(-(total / np.maximum(count, 1) + self.bias)))
        return out


def train(texts: list[str], labels: list[int], dimensions: int = 8, epochs: int = 8, rate: float = 1.0,
          seed: int = 7) -> QualityModel:
    """Stochastic gradient descent over the texts in random order, with a falling rate.

    Without labelled texts every document scores 0.5.
    """
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / dimensions, 1 / dimensions, (1 << BUCKET_BITS, dimensions))
    output, bias = np.zeros((dimensions, 2)), np.zeros(2)
    samples = []
    for text in texts:
        buckets = np.concatenate([b[i[0]:j[0]] for b, i, j in features([text])])
        ids, counts = np.unique(buckets, return_counts=True)
        samples.append((ids.astype(np.int32), (counts / max(len(buckets), 1)).astype(np.float32)))
    for step, i in enumerate(np.concatenate([random.permutation(len(texts)) for _ in range(epochs)]) if texts else []):
        now = rate * (1 - step / (epochs * len(texts)))
        ids, weights = samples[i]
        mean = weights @ vectors[ids]
        logits = mean @ output + bias
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[labels[i]] -= 1
        back = output @ error
        output -= now * np.outer(mean, error)
        bias -= 0.1 * now * error
        # A bucket's share of a long text is tiny; the square root keeps its step from vanishing.
        vectors[ids] -= now * np.outer(np.sqrt(weights), back)
    return QualityModel(vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0]))


def fit(documents: DataFrame, labels: DataFrame, training_fold: Column,
        max_documents: int = MAX_TRAINING_DOCUMENTS) -> QualityModel:
    """Train on at most ``max_documents`` documents with ``labels.quality`` inside ``training_fold``."""
    return train(*labelled_sample(documents, labels, "quality", training_fold, max_documents))


def quality(documents: DataFrame, model: QualityModel, text: str = "text") -> Column:
    """Probability that a text is of good quality; null and empty texts get the model's bias alone."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(texts.fillna("").tolist()))

    return scored(F.col(text))
