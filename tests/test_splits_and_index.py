"""Splits are repeatable under any partitioning; global numbering is dense and ordered."""

import os

from pyspark.sql import functions as F

from ratewise.operators.indexing import frequency_index, global_index
from ratewise.operators.split import exact_fraction_split, global_split, per_user_split
from ratewise.sources.reviews import current_ratings


def ratings(spark, tiny):
    return current_ratings(spark.read.parquet(os.path.join(tiny, "reviews.parquet")),
                           ["review_id"])


def sides(df):
    return sorted((r["review_id"], r["side"]) for r in df.collect())


def test_global_split_is_partition_proof_and_keeps_pairs_together(spark, tiny):
    r = ratings(spark, tiny)
    runs = [sides(global_split(r.repartition(n))) for n in (1, 7, 50)]
    assert runs[0] == runs[1] == runs[2]
    split = global_split(r)
    straddle = split.groupBy("user_id", "item_id").agg(F.countDistinct("side").alias("s"))
    assert straddle.where("s > 1").count() == 0


def test_per_user_split_keeps_a_train_row_per_user(spark, tiny):
    r = ratings(spark, tiny)
    runs = [sides(per_user_split(r.repartition(n), "review_id")) for n in (1, 7, 50)]
    assert runs[0] == runs[1] == runs[2]
    split = per_user_split(r, "review_id")
    per_user = split.groupBy("user_id").agg(F.count_if(F.col("side") == "train").alias("t"))
    assert per_user.where("t = 0").count() == 0
    assert split.count() == r.count()


def test_per_user_split_moves_one_row_when_nothing_went_to_test(spark):
    # Two users with two rows each, test fraction 0: only the fallback can create a test row.
    rows = [("a", "x", 1.0, "r1"), ("a", "y", 2.0, "r2"), ("b", "x", 3.0, "r3"),
            ("b", "z", 4.0, "r4")]
    df = spark.createDataFrame(rows, "user_id string, item_id string, rating double, review_id string")
    split = per_user_split(df, "review_id", test_fraction=0.0)
    assert split.where("side = 'test'").count() == 1
    assert split.groupBy("user_id").agg(F.count_if(F.col("side") == "train").alias("t")) \
        .where("t = 0").count() == 0


def test_exact_fraction_split_hits_the_count(spark, tiny):
    r = ratings(spark, tiny)
    n = r.count()
    split = exact_fraction_split(r, 0.8, 42, ["user_id", "item_id"], ["review_id"])
    assert split.where("side = 'train'").count() == round(0.8 * n)
    again = exact_fraction_split(r.repartition(13), 0.8, 42, ["user_id", "item_id"], ["review_id"])
    assert sides(split) == sides(again)


def test_global_index_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).select(((F.col("id") * 7919) % 1000).alias("v")).repartition(9)
    idx = global_index(df, [F.col("v").desc()], "i").collect()
    pairs = sorted((r["i"], r["v"]) for r in idx)
    assert [i for i, _ in pairs] == list(range(1000))
    assert [v for _, v in pairs] == list(range(999, -1, -1))


def test_frequency_index_breaks_ties_by_id(spark):
    ids = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,), ("b",)], "u string")
    got = sorted((r["idx"], r["u"], r["n"]) for r in frequency_index(ids, "u", "idx").collect())
    assert got == [(0, "b", 2), (1, "c", 2), (2, "a", 1)]
