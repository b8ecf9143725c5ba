"""Shaping search matches into per-query results, reports and comparisons.

Every search returns flat matches ``(query_id, node_id, distance)``.  Counts
are hash aggregations (combined map-side, so a query matching a third of all
profiles costs one partial row per task); queries without matches keep their
row through a left join from the query batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vecsim import DIMS
from vecsim.sources.queries import index_queries, parse_queries
from vecsim.sources.sinks import stored

#: Entries of one part of a long list at most (about 0.5 MB of ids and distances).
PART_ROWS = 10_000


def counts_per_query(matches: DataFrame, name: str = "n") -> DataFrame:
    return matches.groupBy("query_id").agg(F.count(F.lit(1)).alias(name))


def match_counts(raw_queries: DataFrame, matches: DataFrame) -> DataFrame:
    """Matches per query, zeros included, numbered in batch order.

    Columns: query_idx, query_id, query (label), radius (``D`` as stored), n_found.
    """
    q = index_queries(raw_queries.select("query_id", "point_A", "D"))
    c = counts_per_query(matches, "n_found")
    return q.join(c, "query_id", "left").select(
        "query_idx",
        "query_id",
        F.col("point_A").alias("query"),
        F.col("D").alias("radius"),
        F.coalesce("n_found", F.lit(0)).cast("bigint").alias("n_found"),
    )


def collect_results(raw_queries: DataFrame, matches: DataFrame, dims: int = DIMS) -> DataFrame:
    """One record per query with its full match list, sorted by node_id.

    Columns: query_id, query, radius (``D`` as stored), valid, found_nodes
    (``array<struct<node_id, distance>>``, empty when nothing matches).
    """
    q = parse_queries(raw_queries, dims).select("query_id", "query", "valid")
    q = q.join(raw_queries.select("query_id", F.col("D").alias("radius")), "query_id")
    lists = matches.groupBy("query_id").agg(
        F.array_sort(F.collect_list(F.struct("node_id", "distance"))).alias("found_nodes"))
    empty = F.array().cast("array<struct<node_id:string,distance:double>>")
    return q.join(lists, "query_id", "left").select(
        "query_id", "query", "radius", "valid", F.coalesce("found_nodes", empty).alias("found_nodes"))


def list_parts(rows: DataFrame, group: str, columns: list[str], max_rows: int = PART_ROWS) -> DataFrame:
    """The rows of each ``group`` as sorted lists of at most ``max_rows`` entries: group, part, n_parts, entries.

    ``entries`` holds structs of ``columns``.  A group that fits has one part, 0.
    Larger ones are dealt out by a hash of the entry before anything is
    collected, so no task ever holds a whole group, however large it is.  Rows
    with a null group form a group of their own.
    """
    entry = F.struct(*columns)
    # A quarter more slices than needed leaves room for uneven ones; what still overflows gets a part of its own.
    slices = F.when(F.col("n") <= max_rows, 1).otherwise(F.ceil(F.col("n") * 1.25 / max_rows))
    counts = rows.groupBy(F.col(group).alias("key")).agg(F.count(F.lit(1)).alias("n")).select("key", slices.alias("slices"))
    # Spark splits a hot key of a join only if the other side is stored.
    counts = stored(counts, "list_parts", "slices")
    keyed = rows.select(F.col(group).alias("key"), entry.alias("entry"))
    dealt = keyed.join(counts.withColumnRenamed("key", "counted"), F.col("key").eqNullSafe(F.col("counted"))).select(
        "key", "entry", F.pmod(F.xxhash64("entry"), "slices").alias("slice"))
    position = F.row_number().over(Window.partitionBy("key", "slice").orderBy("entry")) - 1
    cut = dealt.withColumn("piece", F.floor(position / max_rows))
    lists = stored(cut.groupBy("key", "slice", "piece").agg(F.array_sort(F.collect_list("entry")).alias("entries")), "list_parts", "lists")
    # Numbered without their entries.
    every = Window.partitionBy("key")
    numbers = lists.select(F.col("key").alias("own"), F.col("slice").alias("own_slice"), F.col("piece").alias("own_piece"),
                           (F.row_number().over(every.orderBy("slice", "piece")) - 1).alias("part"),
                           F.count(F.lit(1)).over(every).cast("int").alias("n_parts"))
    same = F.col("key").eqNullSafe(F.col("own")) & (F.col("slice") == F.col("own_slice")) & (F.col("piece") == F.col("own_piece"))
    return lists.join(numbers, same).select(F.col("key").alias(group), "part", "n_parts", "entries")


def match_report(raw_queries: DataFrame, matches: DataFrame, include_empty: bool = False,
                 dims: int = DIMS) -> DataFrame:
    """The per-query match report: label, radius, count and each match at 4 decimals.

    One row per valid query and match.  With ``include_empty`` a valid query
    with no match gives one row whose node_id and distance_text are null.
    """
    from vecsim.operators.search import query_side

    q = parse_queries(raw_queries, dims).where("valid").select("query_id", "query")
    q = q.join(raw_queries.select("query_id", F.col("D").alias("radius")), "query_id")
    c = counts_per_query(matches, "n_found")
    rows = matches.select("query_id", "node_id",
                          F.format_string("%.4f", F.col("distance")).alias("distance_text"))
    cols = ["query_id", "query", "radius", F.col("n_found").cast("bigint").alias("n_found"), "node_id",
            "distance_text"]
    # Matches join the per-query side broadcast (an inner join), so they are
    # not shuffled; queries without matches are a separate branch, because
    # the preserved side of an outer join cannot be the broadcast one.
    report = query_side(q.join(c, "query_id")).join(rows, "query_id").select(*cols)
    if include_empty:
        empty = (q.join(c, "query_id", "left_anti")
                 .select("query_id", "query", "radius", F.lit(0).alias("n_found"),
                         F.lit(None).cast(rows.schema["node_id"].dataType).alias("node_id"),
                         F.lit(None).cast("string").alias("distance_text")))
        report = report.unionByName(empty.select(*cols))
    return report


def top_matches(matches: DataFrame, k: int = 10) -> DataFrame:
    """Each query's ``k`` nearest matches, ties to the smaller node_id: query_id, rank, node_id, distance.

    ``row_number() <= k`` is planned with a per-partition group limit before
    the shuffle, so a query with millions of matches ships at most ``k`` rows
    per task.
    """
    w = Window.partitionBy("query_id").orderBy("distance", "node_id")
    return (matches.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "node_id", "distance"))


def count_overlap(a: DataFrame, b: DataFrame, name_a: str, name_b: str) -> DataFrame:
    """Per query: distinct pairs in ``a``, in ``b`` and in both.

    Both match sets are tagged and unioned, grouped once by pair (which
    de-duplicates and marks membership) and once by query, each with
    map-side partial aggregation: two shuffles, however many matches a
    query has.
    """
    tagged = (a.select("query_id", "node_id", F.lit(1).alias("_a"), F.lit(0).alias("_b"))
              .unionByName(b.select("query_id", "node_id", F.lit(0).alias("_a"), F.lit(1).alias("_b"))))
    pairs = tagged.groupBy("query_id", "node_id").agg(F.max("_a").alias("_a"), F.max("_b").alias("_b"))
    return pairs.groupBy("query_id").agg(
        F.sum("_a").alias(name_a), F.sum("_b").alias(name_b), F.sum(F.col("_a") * F.col("_b")).alias("n_common"))


def compare_searches(raw_queries: DataFrame, a: DataFrame, b: DataFrame) -> DataFrame:
    """Line up the matches of two searches per query by batch position (see :func:`compare_counts`)."""
    return compare_counts(raw_queries, count_overlap(a, b, "n_a", "n_b"))


def compare_counts(raw_queries: DataFrame, counts: DataFrame) -> DataFrame:
    """Line up two searches per query by batch position, given their ``counts``: query_id, n_a, n_b, n_common.

    Columns: query_idx, query_id, n_a, n_b, n_common, recall = n_common/n_a,
    precision = n_common/n_b (null when the divisor is 0).
    """
    q = index_queries(raw_queries.select("query_id"))
    out = q.join(counts, "query_id", "left").fillna(0, subset=["n_a", "n_b", "n_common"])
    return out.select(
        "query_idx", "query_id",
        F.col("n_a").cast("bigint").alias("n_a"),
        F.col("n_b").cast("bigint").alias("n_b"),
        F.col("n_common").cast("bigint").alias("n_common"),
        F.try_divide(F.col("n_common").cast("double"), F.col("n_a")).alias("recall"),
        F.try_divide(F.col("n_common").cast("double"), F.col("n_b")).alias("precision"),
    )


def per_query_recall(exact: DataFrame, other: DataFrame, exact_name: str = "n_exact",
                     other_name: str = "n_other", queries: DataFrame | None = None) -> DataFrame:
    """Per query: exact and other counts, their overlap, recall and precision.

    ``queries`` (query_id) lists the queries to report; by default those in
    either input.
    """
    return recall_of_counts(count_overlap(exact, other, exact_name, other_name), exact_name, other_name, queries)


def recall_of_counts(counts: DataFrame, exact_name: str, other_name: str, queries: DataFrame | None = None) -> DataFrame:
    """Recall and precision per query, given ``counts`` of both searches and their overlap ``n_common``."""
    out = counts if queries is None else queries.join(counts, "query_id", "left")
    out = out.fillna(0, subset=[exact_name, other_name, "n_common"])
    return out.select(
        "query_id",
        F.col(exact_name).cast("bigint").alias(exact_name),
        F.col(other_name).cast("bigint").alias(other_name),
        F.col("n_common").cast("bigint").alias("n_common"),
        F.try_divide(F.col("n_common").cast("double"), F.col(exact_name)).alias("recall"),
        F.try_divide(F.col("n_common").cast("double"), F.col(other_name)).alias("precision"),
    )


def method_recall_summary(exact: DataFrame, methods: dict[str, DataFrame]) -> DataFrame:
    """One row per method: n_found, n_exact, n_common, recall, precision, n_queries_missing.

    ``n_queries_missing`` counts queries where the method shares fewer pairs
    with the exact search than the exact search has.  All methods are tagged
    and unioned, so each pair is looked up in the exact result by one join and
    every count comes from aggregations over it; nothing is recomputed per
    method or per figure.
    """
    names = list(methods)
    e = exact.select("query_id", "node_id")
    tagged = None
    for name, m in methods.items():
        part = m.select(F.lit(name).alias("method"), "query_id", "node_id")
        tagged = part if tagged is None else tagged.unionByName(part)
    flagged = tagged.join(e.withColumn("hit", F.lit(1)), ["query_id", "node_id"], "left")
    per_mq = flagged.groupBy("method", "query_id").agg(
        F.count(F.lit(1)).alias("found"), F.count("hit").alias("c"))
    name_list = F.array(*[F.lit(n) for n in names])
    grid = counts_per_query(e, "e").select(F.explode(name_list).alias("method"), "query_id", "e")
    per_exact = (grid.join(per_mq.select("method", "query_id", "c"), ["method", "query_id"], "left")
                 .groupBy("method").agg(
                     F.sum("e").alias("n_exact"),
                     F.sum(F.coalesce("c", F.lit(0))).alias("n_common"),
                     F.sum(F.when(F.coalesce("c", F.lit(0)) < F.col("e"), 1).otherwise(0)).alias("n_queries_missing")))
    found = per_mq.groupBy("method").agg(F.sum("found").alias("n_found"))
    all_names = exact.sparkSession.range(1).select(F.explode(name_list).alias("method"))
    out = all_names.join(found, "method", "left").join(per_exact, "method", "left")
    n_found = F.coalesce("n_found", F.lit(0)).cast("bigint")
    n_common = F.coalesce("n_common", F.lit(0)).cast("bigint")
    n_exact = F.coalesce("n_exact", F.lit(0))
    return out.select(
        "method", n_found.alias("n_found"), n_exact.cast("bigint").alias("n_exact"), n_common.alias("n_common"),
        F.try_divide(n_common.cast("double"), n_exact).alias("recall"),
        F.try_divide(n_common.cast("double"), n_found).alias("precision"),
        F.coalesce("n_queries_missing", F.lit(0)).cast("bigint").alias("n_queries_missing"),
    )
