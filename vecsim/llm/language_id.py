"""Language of web pages by Bayesian fusion of four kinds of evidence.

* Text: likelihood of the page's character trigrams in each language, from counts over
  labelled documents.
* Markup: how often pages of each language declare what this page declares.
* Host: how the languages of the host's other pages are distributed.
* Address suffix: the same for the last label of the host name.

The priors are hierarchical: a host's counts are smoothed towards its suffix, and the
suffix's towards all pages.  They come from grouped sums of the pages' text-only
probabilities, less the page's own share, so a page never votes for itself.
"""

from __future__ import annotations

import html as markup
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecsim.llm.common import batches_of_text, stored
from vecsim.llm.rolling import TextBatch, segment_sums

BUCKET_BITS = 14
#: Trigrams of running text depend on each other; this share of them counts as independent evidence.
TEXT_WEIGHT = 0.05
#: Pages that a parent's distribution counts as, when it smooths its children's.
PRIOR_PAGES = 5.0
HIDDEN = re.compile(r"<(script|style|nav|header|footer)\b", re.I)
CLOSING = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "nav", "header", "footer")}


def without_markup(html: str) -> str:
    """A page with a space for each hidden element, comment and tag.

    Elements and comments that never close count as plain tags.  A closing mark that is
    missing is looked for only once, so the time grows with the page's length.
    """
    parts, start, at, missing = [], 0, html.find("<"), set()
    while at >= 0:
        end, opened = 0, HIDDEN.match(html, at)
        if opened and (name := opened[1].lower()) not in missing:
            closing = CLOSING[name].search(html, opened.end())
            end = closing.end() if closing else missing.add(name) or 0
        elif not opened and html.startswith("<!--", at) and "-->" not in missing:
            end = html.find("-->", at + 4) + 3
            if end < 3:
                end = missing.add("-->") or 0
        end = end or html.find(">", at) + 1
        if not end:
            break
        parts.append(html[start:at])
        start, at = end, html.find("<", end)
    return " ".join([*parts, html[start:]])


def page_text(html: str) -> str:
    """The text of a page without scripts, styles, navigation and tags."""
    return " ".join(markup.unescape(without_markup(html)).split())


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash buckets of all trigrams, and each text's first and last one."""
    batch = TextBatch([t.lower() for t in texts])
    grams = (batch.hashed().grams(3) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    return grams, batch.starts, np.maximum(batch.ends - 2, batch.starts)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        frame = batch.to_pandas()
        for language, texts in frame.groupby("lang")["text"]:
            sums = totals.setdefault(language, np.zeros(1 << BUCKET_BITS, np.int64))
            whole = texts.tolist()
            for part in batches_of_text(whole, 1_000_000):
                grams, first, last = trigrams(whole[part])
                inside = np.zeros(len(grams) + 1, np.int64)
                np.add.at(inside, first, 1)
                np.add.at(inside, last, -1)
                sums += np.bincount(grams[np.cumsum(inside)[:-1] > 0], minlength=len(sums))
    for language, sums in totals.items():
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_pydict({"lang": [language] * len(used), "bucket": used.astype(np.int32), "n": sums[used]})


def fit_text_model(documents: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and log-probabilities of every trigram bucket in each, from all documents with text and language."""
    labelled = documents.select(F.lower(F.trim("lang")).alias("lang"), "text").where("lang <> '' and text is not null")
    rows = labelled.mapInArrow(_count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.full((len(languages), 1 << BUCKET_BITS), 0.5)
    counts[np.searchsorted(languages, rows["lang"].to_numpy(str)) if len(rows) else [], rows["bucket"].to_numpy(int)] += rows["n"].to_numpy(float)
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True))


def _softmax(logs: np.ndarray) -> np.ndarray:
    odds = np.exp(logs - logs.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def _text_evidence(shared) -> Column:
    @F.pandas_udf("array<double>")
    def likelihoods(pages: pd.Series) -> pd.Series:
        tables, texts = shared.value, [page_text(p or "") for p in pages]
        out = np.empty((len(texts), len(tables)))
        for part in batches_of_text(texts, 1_000_000):
            grams, first, last = trigrams(texts[part])
            for i, table in enumerate(tables):
                out[part, i] = segment_sums(table[grams], first, last) * TEXT_WEIGHT
        return pd.Series(list(out - out.max(axis=1, keepdims=True)), dtype=object)

    return likelihoods(F.col("html"))


def _fused(languages: list[str]) -> Column:
    @F.pandas_udf("lang string, probability double, text_lang string")
    def fuse(text: pd.Series, host: pd.Series, suffix: pd.Series, declared: pd.Series, every: pd.Series) -> pd.DataFrame:
        logs, host, suffix, declared, every = (np.stack(c.to_numpy()) for c in (text, host, suffix, declared, every))
        own = _softmax(logs)
        host, suffix, declared, every = (np.maximum(x - own, 0) for x in (host, suffix, declared, every))
        overall = (every + 1) / (every + 1).sum(axis=1, keepdims=True)
        by_suffix = (suffix + PRIOR_PAGES * overall) / (suffix.sum(axis=1, keepdims=True) + PRIOR_PAGES)
        by_host = (host + PRIOR_PAGES * by_suffix) / (host.sum(axis=1, keepdims=True) + PRIOR_PAGES)
        share = declared.sum(axis=1, keepdims=True) / np.maximum(every.sum(axis=1, keepdims=True), 1)
        markup_given = (declared + PRIOR_PAGES * share + 1e-3) / (every + PRIOR_PAGES + 1e-3)
        joint = _softmax(logs + np.log(by_host) + np.log(markup_given))
        names = np.array(languages, object)
        return pd.DataFrame({"lang": names[joint.argmax(axis=1)], "probability": joint.max(axis=1), "text_lang": names[logs.argmax(axis=1)]})

    return fuse("text", "host_sums", "suffix_sums", "declared_sums", "all_sums")


def identify_languages(pages: DataFrame, documents: DataFrame) -> DataFrame:
    """``page_id, lang, probability, text_lang, declared_lang, host`` for every row of ``pages``.

    ``text_lang`` is the most likely language by text alone.  Pages without text rest
    on the other evidence.  Pages without a readable address share one unnamed host.
    Without any labelled document ``lang`` is null.
    """
    languages, tables = fit_text_model(documents)
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))
    declared = F.lower(F.coalesce(F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([A-Za-z]+)", 1), F.lit("")))
    rows = pages.select("page_id", host.alias("host"), F.substring_index(host, ".", -1).alias("suffix"), declared.alias("declared"), "html")
    if not languages:
        return rows.select("page_id", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"),
                           F.lit(None).cast("string").alias("text_lang"), F.col("declared").alias("declared_lang"), "host")
    shared = pages.sparkSession.sparkContext.broadcast(tables)
    evidence = stored(rows.select("page_id", "host", "suffix", "declared", _text_evidence(shared).alias("text")), "language_id", "evidence")

    odds = F.transform("text", F.exp)
    total = F.aggregate(odds, F.lit(0.0), lambda a, b: a + b)
    alone = evidence.select("host", "suffix", "declared", F.transform(odds, lambda x: x / total).alias("p"))

    def sums(name: str) -> Column:
        return F.array(*[F.sum(F.col(name)[i]) for i in range(len(languages))])

    # One grouped pass over the pages; the coarser sums add up its results.
    groups = stored(alone.groupBy("host", "suffix", "declared").agg(sums("p").alias("p")), "language_id", "groups")
    found = evidence.crossJoin(F.broadcast(groups.agg(sums("p").alias("all_sums"))))
    for key in ("host", "suffix", "declared"):
        # Stored, so that Spark can split the pages of the largest host.
        found = found.join(stored(groups.groupBy(key).agg(sums("p").alias(f"{key}_sums")), "language_id", key), key)
    return found.select("page_id", _fused(languages).alias("f"), F.col("declared").alias("declared_lang"), "host").select(
        "page_id", "f.*", "declared_lang", "host")
