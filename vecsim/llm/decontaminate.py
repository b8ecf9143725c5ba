"""Benchmark passages in documents, by a prefix-filtered set join in DataFrame operations.

A benchmark item is cut into windows of consecutive words.  A document holds a window
only if it holds every word of it, so one word is a sufficient prefix, and the rarest
one yields the fewest candidates.  Words are ordered by how often the documents use
them, and each distinct window is joined to documents on its rarest word.  The word's
position fixes where the window would start.  Candidates that would start before the
first word or end after the last are dropped, and the rest are compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vecsim.llm.common import stored

#: Everything in ASCII but letters and digits separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Benchmark tables of at most this many rows are broadcast; larger ones are shuffled.
BROADCAST_ROWS = 100_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def plain_words(text: str) -> Column:
    """The words of a text column with A-Z in lower case, joined by single spaces; null gives empty text."""
    return F.trim(F.regexp_replace(F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER), SEPARATORS, " "))


def _split(column: str) -> Column:
    return F.when(F.col(column) == "", F.array().cast("array<string>")).otherwise(F.split(column, " "))


def _bounded(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """``(item_id, window array<string>)``: each distinct window of each item; shorter items are one window."""
    words = benchmark.select("item_id", plain_words("text").alias("plain")).select("item_id", _split("plain").alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1)))
    return (words.where(F.size("words") > 0).select("item_id", "words", F.explode(starts).alias("start"))
            .select("item_id", F.slice("words", F.col("start"), F.lit(window_words)).alias("window")).distinct())


def candidates(texts: DataFrame, prefixes: DataFrame) -> DataFrame:
    """``doc_id, text_key, start, end, window``: where windows fit into documents by their rarest word.

    Only single words take part in the join, so what it moves is in proportion to the texts.
    """
    start, size = F.col("position") - F.col("offset"), F.size("window")
    return (texts.select("doc_id", "text_key", "n_words", F.posexplode(F.split("plain", " ")).alias("position", "word"))
            .join(prefixes, "word").where((start >= 0) & (start + size <= F.col("n_words")))
            .select("doc_id", "text_key", start.alias("start"), (start + size).alias("end"), "window"))


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """Per row of ``documents``: words, words inside benchmark windows, and the items found.

    Returns ``doc_id, n_words, n_hit, item_ids array<string>`` with the items sorted
    as strings.  Null and empty texts have no words.  Rows that repeat an id are
    judged by their own text.  Items without an id still mark words as hit but are
    not listed.
    """
    texts = stored(
        documents.select("doc_id", plain_words("text").alias("plain"))
        .select("doc_id", "plain", F.xxhash64("plain").alias("text_key"), F.size(_split("plain")).alias("n_words")),
        "decontaminate", "texts")
    items = stored(benchmark_windows(benchmark, window_words), "decontaminate", "windows")
    windows = items.select("window").distinct()
    n_windows = items.count()

    vocabulary = windows.select(F.explode("window").alias("word")).distinct()
    usage = (texts.select(F.explode(F.split("plain", " ")).alias("word"))
             .join(_bounded(vocabulary, n_windows * window_words), "word").groupBy("word").count())
    placed = windows.select("window", F.posexplode("window").alias("offset", "word"))
    # A word that no document uses makes its window impossible, so the inner join may drop that row
    # only if the window goes with it: such windows keep a count of 0 and sort first.
    ranked = placed.join(usage, "word", "left").groupBy("window").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("uses"), "word", "offset")).alias("rarest"))
    prefixes = stored(ranked.where("rarest.uses > 0").select("window", "rarest.word", "rarest.offset"), "decontaminate", "prefixes")

    possible = candidates(texts, _bounded(prefixes, n_windows)).groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("start", "end", "window")).alias("possible")).select(
        F.col("doc_id").alias("in_id"), F.col("text_key").alias("in_key"), "possible")
    holds = F.filter("possible", lambda p: F.slice("words", p.start + 1, p.end - p.start) == p.window)
    found = (
        texts.select("doc_id", "text_key", "plain").join(possible, F.col("doc_id").eqNullSafe(F.col("in_id")) & (F.col("text_key") == F.col("in_key")))
        .select("doc_id", "text_key", "possible", F.split("plain", " ").alias("words"))
        .select("doc_id", "text_key", F.explode(holds).alias("hit")).select("doc_id", "text_key", "hit.*")
    )
    found = stored(found.distinct(), "decontaminate", "found")

    row = ["doc_id", "text_key"]
    covered = F.max("end").over(Window.partitionBy(*row).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.greatest(F.col("end") - F.greatest("start", F.coalesce(covered, F.lit(0))), F.lit(0))
    hit = found.select(*row, "start", "end").distinct().select(*row, fresh.alias("fresh")).groupBy(*row).agg(F.sum("fresh").alias("n_hit"))
    listed = (found.select(*row, "window").distinct().join(_bounded(items, n_windows), "window")
              .groupBy(*row).agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")))
    hits = hit.join(listed, (hit.doc_id.eqNullSafe(listed.doc_id)) & (hit.text_key == listed.text_key)).select(
        hit.doc_id.alias("hit_id"), hit.text_key.alias("hit_key"), "n_hit", "item_ids")
    all_rows = texts.select("doc_id", "text_key", "n_words")
    return all_rows.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key")), "left").select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
