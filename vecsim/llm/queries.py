"""The text operators applied to whole tables, with production parameters.

Each function takes ``(spark, data_dir)``, reads the Parquet tables in ``data_dir``
and returns one row per document or page.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vecsim.llm import (
    bpe,
    decontaminate,
    exact_dedup,
    language_id,
    lz_fingerprint,
    maxent_lm,
    merkle,
    packed_tokens,
    prefix_trie,
    quality,
    simhash,
    toxicity,
    warc,
)
from vecsim.llm.common import fold, stored

#: Closes each document in packed id files.
END_ID = 2
TOXIC_FROM = 0.3
GOOD_FROM = 0.5


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every page, from its text, markup, host and address suffix."""
    return language_id.identify_languages(_table(spark, data_dir, "pages"), _table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrase fingerprint of every document, compared with an edited copy and with the next document."""
    return lz_fingerprint.fingerprint_documents(_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, length and checksum of every document's ids, read back from the packed files written here."""
    files = packed_tokens.write_packed(_table(spark, data_dir, "documents"), packed_tokens.read_definition(), END_ID)
    return packed_tokens.read_summaries(files)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's record, read back from the web archives written here."""
    return warc.read_archives(warc.write_archives(_table(spark, data_dir, "pages")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labelled ids."""
    documents = _table(spark, data_dir, "documents")
    held_out = fold("doc_id", 3) == 1
    model = quality.fit(documents, _table(spark, data_dir, "labels"), ~held_out)
    return documents.select("doc_id", held_out.alias("held_out"), quality.quality(documents, model).alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and offending character spans of every document, learned from three quarters of the labelled ids."""
    documents = _table(spark, data_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    model = toxicity.fit(documents, _table(spark, data_dir, "labels"), ~held_out)
    judged = documents.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(documents, model, threshold=TOXIC_FROM).alias("judged"))
    return judged.select("doc_id", "held_out", "judged.score", (F.col("judged.score") >= TOXIC_FROM).cast("int").alias("predicted"), "judged.spans")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: four-word shingles, at most four differing bits."""
    groups = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"), shingle_words=4, radius=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages of ten words or more in every document."""
    hits = decontaminate.benchmark_hits(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), window_words=10)
    return hits.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                       F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document, learned from six sevenths of the ids."""
    held_out = fold("doc_id", 7) == 2
    scored = maxent_lm.score_documents(_table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's tokens and of the text they decode to."""
    shared = spark.sparkContext.broadcast(bpe.read_definition())

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        transducer, rows = bpe.transducer(shared.value), []
        for text in texts:
            ids = transducer.encode(text or "")
            rows.append((len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                         hashlib.sha256(transducer.decode(ids).encode()).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return _table(spark, data_dir, "documents").select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")


def checked_manifest(documents: DataFrame) -> DataFrame:
    """Manifest of ``documents`` by language, and whether the copy of each text in ``received_text`` still leads to its root."""
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    leaves = documents.select(
        F.col("lang").alias("tree"), F.col("doc_id").alias("key"), merkle.leaf(*fields, F.col("text")).alias("leaf"),
        F.struct("doc_id", merkle.leaf(*fields, F.col("received_text")).alias("received")).alias("row"))
    proven = merkle.manifest(leaves).withColumn("folded_root", merkle.folded(F.col("row.received"), F.col("path")))
    return proven.select("row.doc_id", "leaf", "subroot", "root", F.sha2(merkle.siblings(F.col("path")), 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of equal texts of every document, and the document of each group that stays."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined ids, whose parts follow each other in order."""
    name, digest = None, None
    for batch in batches:
        for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if node == name:
                digest.update(b"," + ids.encode())
                continue
            if name is not None:
                yield pa.RecordBatch.from_pydict({"of": [name], "digest": [digest.hexdigest()]})
            name, digest = node, hashlib.sha256(ids.encode())
    if name is not None:
        yield pa.RecordBatch.from_pydict({"of": [name], "digest": [digest.hexdigest()]})


def conversation_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every distinct start of the conversations, with the tokens that sharing it saves and a digest of the conversations that end there."""
    trie = prefix_trie.prefix_trie(turns, conversations)

    def joined(ids: str) -> Column:
        return F.array_join(F.col(ids).cast("array<string>"), ",")

    parts = trie.ends.select("node", "part", joined("conv_ids").alias("ids")).repartition("node").sortWithinPartitions("node", "part")
    digests = stored(parts.select("node", "ids").mapInArrow(_list_digests, "of string, digest string"), "prefix_trie", "digests")
    figures = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_words").alias("saved_tokens")]
    own = trie.nodes.where("node is null").select(*figures, F.sha2(joined("ends"), 256).alias("ends_sha256"))
    shared = trie.nodes.where("node is not null").join(digests, F.col("node") == F.col("of"), "left")
    return own.unionAll(shared.select(*figures, F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
