"""Helpers shared by the text operators: folds, stored tables, labelled samples, id ranges, components."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vecsim.session import run_folder
from vecsim.sources.sinks import write_table


def fold(id_column: str, folds: int) -> Column:
    """The row's fold: crc32 of the id as text, modulo ``folds`` (a null id counts as empty text)."""
    text = F.coalesce(F.col(id_column).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % folds


def stored(df: DataFrame, job: str, name: str = "table", partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back, so that lost executors cost no recomputation."""
    spark = df.sparkSession
    path = write_table(df, run_folder(spark, job), name, partition_by)
    return spark.read.schema(df.schema).parquet(path)


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, training_fold: Column,
                    max_documents: int) -> tuple[list[str], list[int]]:
    """Texts and 0/1 labels of at most ``max_documents`` labelled documents.

    The sample takes the documents whose id hashes lowest, so it is repeatable
    and independent of row order.  Labels that are null or not 0/1 are left out,
    and so are rows outside ``training_fold``.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & training_fold)
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    )
    rows = (
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "text", "label").distinct().collect()
    )
    rows.sort(key=lambda r: (r.doc_id, r.text))
    return [r.text for r in rows], [r.label for r in rows]


def in_id_order(df: DataFrame, id_column: str, size: Column, target: int = 32_000_000, borrow_next: bool = False) -> DataFrame:
    """Deal ``df`` out by id ranges of about ``target`` summed ``size`` each, sorted within each range.

    Adds ``range``, which ascends with the ids.  With ``borrow_next`` the last row of
    each range is followed by a copy of the next range's first row (after the last
    range: the first range's), marked by ``borrowed``.  Rows without an id come first.
    Only a histogram of id intervals reaches the driver: 20,000 of equal width, of which
    those with too many rows are divided and counted again, so uneven ids are dealt evenly too.
    """
    spark = df.sparkSession
    low, high = df.agg(F.min(id_column), F.max(id_column)).first()
    low, high = (0, 0) if low is None else (low, high)
    width = -(-(high - low + 1) // 20_000)
    # Ids may lie farther apart than a 64-bit number holds.
    above = (F.col(id_column).cast("decimal(20,0)") - F.lit(low).cast("decimal(20,0)")).cast("double")
    slot = F.coalesce(F.floor(above / width), F.lit(-1))
    placed = df.withColumn("slot", slot)
    while True:
        sizes = placed.groupBy("slot").agg(F.sum(size).alias("size"), F.min(id_column).alias("first"), F.max(id_column).alias("last")).collect()
        most = max(target, sum(r.size for r in sizes) // 10_000)
        large = sum(r.size > most and r.first != r.last for r in sizes)
        if not large:
            break
        cuts, begin = [], 0
        for row in sorted(sizes, key=lambda r: r.slot):
            parts = max(2, 20_000 // large) if row.size > most and row.first != row.last else 1
            first, last = (0, 0) if row.first is None else (row.first, row.last)
            cuts.append((row.slot, begin, first, -(-(last - first + 1) // parts)))
            begin += parts
        divided = spark.createDataFrame(cuts, "slot long, begin long, low long, width long")
        inner = F.coalesce(F.floor((F.col(id_column) - F.col("low")) / F.col("width")), F.lit(0))
        placed = placed.join(F.broadcast(divided), "slot").select(*df.columns, (F.col("begin") + inner).alias("slot"))
    slots, firsts, filled = [], [], target
    for row in sorted(sizes, key=lambda r: r.slot):
        if filled >= target:
            firsts.append(row.first)
            filled = 0
        slots.append((row.slot, len(firsts) - 1))
        filled += row.size
    numbered = spark.createDataFrame(
        [(s, r, firsts[r], (r - 1) % len(firsts)) for s, r in slots], "slot long, range int, first long, previous int")
    placed = placed.join(F.broadcast(numbered), "slot").drop("slot")
    if borrow_next:
        own = F.struct("range", F.lit(False).alias("borrowed"))
        lent = F.struct(F.col("previous").alias("range"), F.lit(True).alias("borrowed"))
        is_first = F.col(id_column).eqNullSafe(F.col("first"))
        placed = placed.select(*df.columns, F.explode(F.when(is_first, F.array(own, lent)).otherwise(F.array(own))).alias("to"))
        placed = placed.select(*df.columns, "to.range", "to.borrowed")
        return placed.repartitionById(max(len(firsts), 1), F.col("range")).sortWithinPartitions("range", "borrowed", *df.columns)
    return placed.select(*df.columns, "range").repartitionById(max(len(firsts), 1), F.col("range")).sortWithinPartitions("range", *df.columns)


def batches_of_text(texts: list[str], max_chars: int) -> Iterator[slice]:
    """Slices of ``texts`` of at most ``max_chars`` characters, or of one longer text."""
    start = total = 0
    for i, text in enumerate(texts):
        if total and total + len(text) > max_chars:
            yield slice(start, i)
            start, total = i, 0
        total += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def component_roots(spark: SparkSession, links: DataFrame, job: str) -> DataFrame:
    """``(node, root)`` for every linked node, ``root`` being the smallest node it can reach.

    Alternates two contractions until nothing moves: every node hands its
    larger neighbours, then its smaller ones, to the smallest neighbour.  The
    number of rounds grows with the logarithm of a component's size.  Each
    round is stored, so the plan stays short and survives lost executors.  The
    smallest neighbours are stored before they are joined, so that Spark can
    split the links of a node that has very many.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), job)
    state = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("m")), job)
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = stored(larger.where("a <> b").distinct(), job)
        lowest = stored(larger.groupBy("a").agg(F.min("b").alias("m")), job)
        smaller = larger.join(lowest, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = stored(smaller.select("e.a", "e.b").where("a <> b").distinct(), job)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
