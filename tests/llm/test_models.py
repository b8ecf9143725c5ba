"""Learned scores: held-out accuracy on made-up texts, exact counts, and odd rows."""

import math
import random
import re
import time
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vecsim.llm import language_id, maxent_lm, quality, toxicity
from vecsim.llm.common import fold

INSULTS = ["zonkhead", "zonkface", "grubling"]  # made up for the test


def labelled(rng, toxic):
    words = ["".join(rng.choices(["ba", "ko", "li", "mu", "ne"], k=rng.randint(1, 4))) for _ in range(rng.randint(20, 80))]
    for _ in range(3 * toxic):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def test_toxic_words_are_found_in_new_texts():
    rng = random.Random(2)
    marks = [int(rng.random() < 0.2) for _ in range(600)]
    texts = [labelled(rng, m) for m in marks]
    model = toxicity.train(texts[:400], marks[:400])
    scores, spans = model.judge(texts[400:], 0.3)
    assert ((scores >= 0.3) == np.array(marks[400:])).all()
    for text, mark, found in zip(texts[400:], marks[400:], spans, strict=True):
        assert {text[a:b] for a, b in found} <= set(INSULTS) and bool(found) == bool(mark)


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(1)
    model = toxicity.ToxicityModel(np.zeros(4), rng.normal(size=(2, 2)))
    emissions, bounds = rng.normal(size=7), np.array([0, 4, 4, 7])
    forward, backward = model.log_odds(emissions, bounds)
    for a, b in ((0, 4), (4, 7)):
        n = b - a
        tags = np.array([[k >> i & 1 for i in range(n)] for k in range(1 << n)])
        weight = np.exp(tags @ emissions[a:b] + model.transitions[tags[:, :-1], tags[:, 1:]].sum(axis=1))
        want = (weight[:, None] * tags).sum(axis=0) / weight.sum()
        assert np.allclose(1 / (1 + np.exp(-(forward + backward)[a:b])), want)


def test_quality_separates_shouting_from_prose():
    rng = random.Random(3)
    marks = [rng.randrange(2) for _ in range(300)]
    texts = [labelled(rng, 0) if m else labelled(rng, 0).upper().replace(" ", "!! ") for m in marks]
    model = quality.train(texts[:200], marks[:200])
    assert ((model.scores(texts[200:]) >= 0.5) == np.array(marks[200:])).all()
    alone = np.concatenate([model.scores([t]) for t in texts[200:210]])
    assert np.allclose(alone, model.scores(texts[200:210]), atol=1e-12)


def test_scores_of_odd_and_missing_rows(odd_documents, odd_texts, no_documents):
    labels = odd_documents.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    for documents, n in ((odd_documents, len(odd_texts)), (no_documents, 0)):
        good = quality.quality(documents, quality.fit(documents, labels, fold("doc_id", 3) != 1))
        bad = toxicity.toxicity(documents, toxicity.fit(documents, labels.limit(0), F.lit(True)))
        rows = documents.select(good.alias("good"), bad.alias("bad")).collect()
        assert len(rows) == n and all(0 <= r.good <= 1 and 0 <= r.bad.score < 0.3 and r.bad.spans == [] for r in rows)


def test_language_model_counts_are_exact(odd_documents, odd_texts, no_documents):
    rows = maxent_lm.score_documents(odd_documents, F.coalesce(F.col("doc_id") % 2 == 0, F.lit(False))).collect()
    words = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for _, t in odd_texts]
    counts = Counter(w for (i, _), text in zip(odd_texts, words, strict=True) if i is not None and i % 2 == 0 for w in text)
    total = counts.total()
    want = sorted((i or 0, len(w), sum(x in counts for x in w), total, round(sum(math.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in w), 6))
                  for (i, _), w in zip(odd_texts, words, strict=True))
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in rows) == want
    assert all(r.score < 0 for r in rows)
    assert maxent_lm.score_documents(no_documents, F.lit(True)).count() == 0


def plain_weights(after, shares):
    """Gradient steps for one history: ``after`` counts the classes that followed it."""
    total, weights = after.total(), dict.fromkeys(after, 0.0)
    for _ in range(maxent_lm.STEPS):
        norm = 1 + sum(shares[c] * (math.exp(w) - 1) for c, w in weights.items())
        weights = {c: w + (after[c] - total * shares[c] * math.exp(w) / norm - maxent_lm.PENALTY * w) / (total / 2 + maxent_lm.PENALTY)
                   for c, w in weights.items()}
    return weights


def test_language_model_scores_equal_a_plain_version(spark, odd_documents, odd_texts, monkeypatch):
    monkeypatch.setattr(maxent_lm, "bucket_bits", lambda size: maxent_lm.BUCKET_BITS)
    monkeypatch.setattr(maxent_lm, "BLOCK_BYTES", 3_000)
    training = F.coalesce(F.col("doc_id") % 3 > 0, F.lit(False))
    got = sorted((r.doc_id or 0, r.score) for r in maxent_lm.score_documents(odd_documents, training).collect())
    histories, words, class_of, texts = defaultdict(Counter), Counter(), {}, []
    for i, text in odd_texts:
        tokens = [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]
        classes = maxent_lm.tokens_of([text or ""]).classes.tolist()
        past, c = [0, 0, *tokens], [0, 0, 0, 0, *classes]
        seen = [[("one", past[k + 1]), ("two", past[k]), ("classes", *c[k + 1:k + 4]), ("pair", *c[k:k + 2])] for k in range(len(tokens))]
        texts.append((i or 0, tokens, classes, seen))
        class_of.update(zip(tokens, classes, strict=True))
        if i is not None and i % 3 > 0:
            words.update(tokens)
            for own, kinds in zip(classes, seen, strict=True):
                for history in kinds:
                    histories[history][own] += 1
    class_total = np.ones(maxent_lm.CLASSES)
    for word, n in words.items():
        class_total[class_of[word]] += n + 1
    shares = class_total / class_total.sum()
    scales = maxent_lm.fit_scales(odd_documents.where(training), shares)
    weights = {h: plain_weights(after, shares) for h, after in histories.items()}
    want = []
    for i, tokens, classes, seen in texts:
        score = 0
        for word, own, kinds in zip(tokens, classes, seen, strict=True):
            logits = np.log(shares)
            for scale, history in zip(scales, kinds, strict=True):
                size = min(int(math.log2(max(histories[history].total(), 1))), maxent_lm.SIZES - 1) if history in histories else 0
                for c, w in weights.get(history, {}).items():
                    logits[c] += scale[size] * w
            score += (logits[own] - np.log(np.exp(logits).sum())) / math.log(10) + math.log10((words[word] + 1) / class_total[own])
        want.append((i, score))
    assert [i for i, _ in got] == [i for i, _ in sorted(want)]
    assert np.allclose([s for _, s in got], [s for _, s in sorted(want)], rtol=1e-4)


def test_class_probabilities_sum_to_one_and_learn():
    texts = ["on off on off on off on off"] * 40
    tokens = maxent_lm.tokens_of(texts)
    shares = np.full(maxent_lm.CLASSES, 1 / maxent_lm.CLASSES)
    scales = np.zeros((maxent_lm.KINDS, maxent_lm.SIZES))
    known = [maxent_lm.fitted(maxent_lm.counted([m]), shares) for m in maxent_lm.marked_keys(tokens, np.ones(len(tokens.words), bool))]
    before = maxent_lm.chosen_log_probabilities(scales, shares, known, tokens)
    for _ in range(20):
        maxent_lm.descend(scales, shares, known, tokens)
    after = maxent_lm.chosen_log_probabilities(scales, shares, known, tokens)
    every = []
    for chosen in range(maxent_lm.CLASSES):
        history = maxent_lm.history_features(tokens)
        logits = np.concatenate(list(maxent_lm.class_logits(scales, shares, known, history))).astype(float)
        every.append(logits[:, chosen] - np.log(np.exp(logits).sum(axis=1)))
    assert np.allclose(np.exp(every).sum(axis=0), 1, atol=1e-4)
    assert np.allclose(np.array(every)[tokens.classes, np.arange(len(after))], after, atol=1e-4)
    assert after.mean() > before.mean() + 1


def test_each_of_many_histories_is_learned_whatever_the_blocks(spark, monkeypatch):
    rng = random.Random(8)
    follower = {f"{i}x": rng.choice(["on", "off"]) for i in range(60_000)}
    other = {"on": "off", "off": "on"}
    rows = []
    for _ in range(3):
        words = rng.sample(sorted(follower), len(follower))
        rows += [(len(rows) + i, " ".join(f"{w} {follower[w]}" for w in words[i * 600:][:600]), True) for i in range(100)]
    for i in range(20):
        words = rng.sample(sorted(follower), 300)
        rows += [(1000 + i, " ".join(f"{w} {follower[w]}" for w in words), False), (2000 + i, " ".join(f"{w} {other[follower[w]]}" for w in words), False)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, known boolean").repartition(8, "doc_id")
    scores = {r.doc_id: r.score for r in maxent_lm.score_documents(documents, F.col("known")).collect()}
    assert min(scores[1000 + i] - scores[2000 + i] for i in range(20)) > 0.5 * 300
    monkeypatch.setattr(maxent_lm, "BLOCK_BYTES", 400_000)
    again = {r.doc_id: r.score for r in maxent_lm.score_documents(documents, F.col("known")).collect()}
    assert again.keys() == scores.keys() and np.allclose([again[i] for i in scores], list(scores.values()), rtol=1e-4)


def test_histories_are_counted_one_kind_at_a_time():
    words = [" ".join(f"{i}w" for i in range(begin, begin + 1_000)) for begin in range(0, 600_000, 1_000)]
    parts = maxent_lm.tokens_by_part(pa.chunked_array([words]))
    tracemalloc.start()
    entries = [int(counts.n.sum()) for counts in maxent_lm.block_counts(parts, np.ones(len(words), bool), 40)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert entries == [600_600] * 5
    # Marked keys of all kinds alone would take 40 bytes a token, besides what sorting and counting need.
    assert peak < 60 * 600_600


def test_page_evidence_is_fused(spark):
    documents = spark.createDataFrame([("en", "the cat and the dog " * 20), ("de", "der hund und die katze " * 20), (None, "x"), ("fr", None)], "lang string, text string")
    english, german = "<html lang='en'><p>the dog and the cat</p>", "<html lang=\"de-AT\"><p>die katze und der hund</p>"
    pages = [(i, f"http://{'a' if i % 2 else 'b'}.example.com/{i}", english if i % 2 else german) for i in range(20)]
    pages += [(100, "http://a.example.com/x", "<html lang='en'></html>"), (101, None, None), (102, "http://b.example.com/x", "<p></p>")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r.lang for r in language_id.identify_languages(table, documents).collect()}
    assert len(got) == len(pages) and all(got[i] == ("en" if i % 2 else "de") for i in range(20))
    assert got[100] == "en" and got[102] == "de" and got[101] in ("en", "de")
    assert {r.lang for r in language_id.identify_languages(table, documents.limit(0)).collect()} == {None}
    assert language_id.identify_languages(table.limit(0), documents).count() == 0


#: What the page stripper removes, as one pattern.  It takes quadratic time on elements that never close.
REMOVED = re.compile(r"<(script|style|nav|header|footer)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", re.S | re.I)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(["<nav>", "</nav >", "<NAV x='>'", "<header", "</header>", "<!--", "-->", "<p>", "<", ">", "a", " ", "\n", "</Script>", "<script>", "<navy>"])))
def test_markup_is_removed_as_by_the_pattern(parts):
    html = "".join(parts)
    assert language_id.without_markup(html) == REMOVED.sub(" ", html)


def test_unclosed_markup_takes_linear_time():
    started = time.perf_counter()
    for mark in ("<nav>a ", "<!-- a ", "<", "<header "):
        language_id.page_text(mark * (1_000_000 // len(mark)))
    assert time.perf_counter() - started < 10
