"""Query files without ids are numbered in file order, in parallel."""

import os
import tempfile

from vecsim.sources import read_queries


def test_query_file_without_ids_is_numbered_in_file_order(spark):
    folder = tempfile.mkdtemp(prefix="vecsim-order-")
    # Made-up query rows: two files, labels record the intended order.
    for name, labels in (("a.csv", ["q0", "q1", "q2"]), ("b.csv", ["q3", "q4"])):
        with open(os.path.join(folder, name), "w") as f:
            f.write("point_A,A_vector,Y_vector,D\n")
            for label in labels:
                f.write(f"{label},1;2,1;1,0.5\n")
    rows = read_queries(spark, folder, fmt="csv").select("query_id", "point_A").collect()
    assert sorted((r["query_id"], r["point_A"]) for r in rows) == [(i, f"q{i}") for i in range(5)]


def test_numbering_across_many_splits_of_one_file(spark):
    folder = tempfile.mkdtemp(prefix="vecsim-order-")
    # Made-up query rows; the label is the intended position.
    with open(os.path.join(folder, "big.csv"), "w") as f:
        f.write("point_A,A_vector,Y_vector,D\n")
        for i in range(600):
            f.write(f"q{i},1;2,1;1,0.5\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        df = read_queries(spark, folder, fmt="csv")
        assert df.rdd.getNumPartitions() > 5
        rows = df.select("query_id", "point_A").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted((r["query_id"], r["point_A"]) for r in rows) == [(i, f"q{i}") for i in range(600)]
