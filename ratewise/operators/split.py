"""Reproducible train/test splits.

Assignment is a pure function of the row's key and a seed (``hash_fraction``), never
``rand()``: the same input and seed give the same split however the data is partitioned and
however often the plan is re-run. Keys are ``(user, item)``, so repeated ratings of a pair land
on the same side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions import hash_fraction


def global_split(ratings: DataFrame, fraction: float = 0.8, seed: int = 42) -> DataFrame:
    """Add ``side`` = 'train' with probability ``fraction`` per (user, item) pair, else 'test'."""
    u = hash_fraction(seed, "user_id", "item_id")
    return ratings.withColumn("side", F.when(u < F.lit(float(fraction)), F.lit("train"))
                              .otherwise(F.lit("test")))


def per_user_split(ratings: DataFrame, row_id: str, test_fraction: float = 0.2,
                   seed: int = 42) -> DataFrame:
    """Split so every user keeps a training row and about ``test_fraction`` of the rest is test.

    ``row_id`` names a column unique per row. Each user's anchor row (smallest seeded hash) is
    always train; the other rows go to test when their (user, item) hash falls under
    ``test_fraction``. The anchor is found with a hash aggregate per user (partial aggregation,
    so a user holding a large share of the rows is never gathered into one task). If no row at
    all lands in test while some user has two or more rows, exactly one such row (the smallest
    hash among non-anchor rows) is moved to test.
    """
    key = F.struct(hash_fraction(seed, "user_id", row_id).alias("h"), F.col(row_id).alias("r"))
    anchors = ratings.groupBy("user_id").agg(F.min(key).alias("_anchor"),
                                             F.count(F.lit(1)).alias("_n"))
    pick = hash_fraction(seed + 1, "user_id", "item_id") < F.lit(float(test_fraction))
    marked = (ratings.join(anchors, "user_id")
              .withColumn("_is_anchor", F.col(row_id) == F.col("_anchor.r"))
              .withColumn("side", F.when(~F.col("_is_anchor") & pick, F.lit("test"))
                          .otherwise(F.lit("train"))))
    if marked.where(F.col("side") == "test").isEmpty():
        spare = (marked.where(~F.col("_is_anchor") & (F.col("_n") >= 2))
                 .select(row_id, hash_fraction(seed, "user_id", row_id).alias("_h"))
                 .orderBy("_h", row_id).limit(1))
        row = spare.first()
        if row is not None:
            marked = marked.withColumn(
                "side", F.when(F.col(row_id) == F.lit(row[row_id]), F.lit("test"))
                .otherwise(F.col("side")))
    return marked.drop("_anchor", "_n", "_is_anchor")


def exact_fraction_split(df: DataFrame, fraction: float, seed: int, key: list[str],
                         order: list[str], buckets: int = 1 << 16) -> DataFrame:
    """Add ``side`` with exactly ``round(fraction * n)`` rows on 'train'.

    Rows are ordered by a seeded hash of ``key`` (then ``order`` to break ties). The hash range
    is cut into ``buckets`` equal buckets and counted (one aggregate, at most ``buckets`` rows
    to the driver); whole buckets below the boundary are train, whole buckets above are test,
    and only the rows of the single boundary bucket are numbered to hit the exact count.
    Repeatable and independent of partitioning.
    """
    h = hash_fraction(seed, *key)
    tagged = df.withColumn("_h", h).withColumn("_b", F.floor(F.col("_h") * F.lit(buckets)))
    counts = sorted((int(r["_b"]), int(r["n"])) for r in
                    tagged.groupBy("_b").agg(F.count(F.lit(1)).alias("n")).collect())
    total = sum(n for _, n in counts)
    target = int(round(fraction * total))
    boundary, need, seen = None, 0, 0
    for b, n in counts:
        if seen + n >= target:
            boundary, need = b, target - seen
            break
        seen += n
    if boundary is None:
        return tagged.withColumn("side", F.lit("train")).drop("_h", "_b")
    w = Window.partitionBy("_b").orderBy("_h", *order)
    edge = (tagged.where(F.col("_b") == F.lit(boundary))
            .withColumn("side", F.when(F.row_number().over(w) <= F.lit(need), F.lit("train"))
                        .otherwise(F.lit("test"))))
    rest = (tagged.where(F.col("_b") != F.lit(boundary))
            .withColumn("side", F.when(F.col("_b") < F.lit(boundary), F.lit("train"))
                        .otherwise(F.lit("test"))))
    return rest.unionByName(edge).drop("_h", "_b")
