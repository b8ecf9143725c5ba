"""Training-corpus pipeline: drop toxic, poor, duplicate and contaminated documents, then tokenise the rest.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, sf_dir)`` and
returns a DataFrame that is stored before the next stage reads it.  All but the
last return the columns of ``documents``.  ``sf_dir`` holds the tables that a
stage learns from or compares with: ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecsim.llm import bpe, decontaminate, quality, simhash, toxicity
from vecsim.llm.common import fold, stored
from vecsim.llm.queries import GOOD_FROM, TOXIC_FROM


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose most toxic word stays below the threshold; texts without words stay."""
    model = toxicity.fit(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"),
                         fold("doc_id", 4) != 2)
    return docs.where(toxicity.toxicity(docs, model, threshold=TOXIC_FROM).score < TOXIC_FROM)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are more likely of good quality than not; null and empty texts are scored like any other."""
    model = quality.fit(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"),
                        fold("doc_id", 3) != 1)
    return docs.where(quality.quality(docs, model) >= GOOD_FROM)


def _with_row_keys(docs: DataFrame) -> DataFrame:
    """Each row as ``row`` with a ``row_key``, stored so that every later read sees the same keys."""
    return stored(docs.select(F.struct(*docs.columns).alias("row"), F.monotonically_increasing_id().alias("row_key")), "corpus_pipeline", "rows")


def _by_row_key(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("row_key").alias("doc_id"), "row.text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, or one without an id if none has any.

    Every row is judged by its own text, also where ids repeat or are missing.
    """
    rows = _with_row_keys(docs)
    groups = simhash.near_duplicate_groups(_by_row_key(rows), shingle_words=4, radius=4)
    ids = rows.select("row_key", F.col("row.doc_id").alias("own_id"))
    members = groups.select(F.col("doc_id").alias("row_key"), "component_id").join(ids, "row_key")
    first = F.min(F.struct(F.col("own_id").isNull(), "own_id", "row_key"))
    kept = members.groupBy("component_id").agg(first.alias("first")).select("first.row_key")
    return rows.join(kept, "row_key", "left_semi").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark passage, each row judged by its own text."""
    rows = _with_row_keys(docs)
    hits = decontaminate.benchmark_hits(_by_row_key(rows), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), window_words=10)
    return rows.join(hits.where("n_hit > 0").select(F.col("doc_id").alias("row_key")), "row_key", "left_anti").select("row.*")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, ids array<int>, n_tokens``: the token ids of each remaining document."""
    encoded = docs.select("doc_id", bpe.encoded(spark).alias("ids"))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokenise", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing what each one returns."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus_pipeline", name)
    return docs
