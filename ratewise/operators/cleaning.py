"""Rating cleaning: activity filters, pair de-duplication, profiles and cold-start counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def min_activity(ratings: DataFrame, n: int, user_col: str = "user_id") -> DataFrame:
    """Keep every rating of users with at least ``n`` ratings (repeats count).

    Counting is a partial/final aggregate and the filter a left-semi join, which AQE splits
    when one user holds a large share of the rows (a window would put that user in one task).
    """
    active = (ratings.where(F.col(user_col).isNotNull()).groupBy(user_col)
              .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= F.lit(n))
              .select(user_col))
    return ratings.join(active, user_col, "left_semi")


def dedupe_pairs(ratings: DataFrame) -> DataFrame:
    """One row per (user, item): ``max_rating``, ``mean_rating`` and ``n`` ratings."""
    return ratings.groupBy("user_id", "item_id").agg(
        F.max("rating").alias("max_rating"), F.avg("rating").alias("mean_rating"),
        F.count(F.lit(1)).alias("n"))


def review_profile(reviews: DataFrame) -> DataFrame:
    """Row count, distinct versions/users/businesses and null and non-positive counts."""
    return reviews.agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("review_id").alias("versions"),
        F.countDistinct("user_id").alias("users"),
        F.countDistinct("business_id").alias("items"),
        F.count_if(F.col("user_id").isNull()).alias("null_user"),
        F.count_if(F.col("business_id").isNull()).alias("null_item"),
        F.count_if(F.col("stars").isNull()).alias("null_stars"),
        F.count_if(F.col("stars") <= F.lit(0)).alias("nonpositive_stars"))


def approx_distinct(reviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct users, businesses and reviews (one pass)."""
    return reviews.agg(
        F.approx_count_distinct("user_id", rsd).alias("users"),
        F.approx_count_distinct("business_id", rsd).alias("items"),
        F.approx_count_distinct("review_id", rsd).alias("reviews"))


def cold_start_counts(train: DataFrame, test: DataFrame) -> DataFrame:
    """Test rows/users/items and how many of them never occur in training."""
    tu = train.select("user_id").distinct().withColumn("_wu", F.lit(True))
    ti = train.select("item_id").distinct().withColumn("_wi", F.lit(True))
    flagged = (test.join(tu, "user_id", "left").join(ti, "item_id", "left")
               .withColumn("_cu", F.col("_wu").isNull())
               .withColumn("_ci", F.col("_wi").isNull()))
    return flagged.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.countDistinct("user_id").alias("test_users"),
        F.countDistinct("item_id").alias("test_items"),
        F.countDistinct(F.when(F.col("_cu"), F.col("user_id"))).alias("cold_users"),
        F.countDistinct(F.when(F.col("_ci"), F.col("item_id"))).alias("cold_items"),
        F.count_if(F.col("_cu") | F.col("_ci")).alias("cold_rows"))


def table_profile(df: DataFrame, user_col: str | None = None, item_col: str | None = None,
                  sample_rows: int = 10) -> tuple[DataFrame, DataFrame]:
    """Schema-driven profile: ``(summary, sample)``.

    The summary holds the row count, the column list and distinct counts of the user and item
    columns when given and present; the sample is the first ``sample_rows`` rows in column order
    (a distributed top-n).
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    if user_col and user_col in df.columns:
        aggs.append(F.countDistinct(user_col).alias("users"))
    if item_col and item_col in df.columns:
        aggs.append(F.countDistinct(item_col).alias("items"))
    summary = df.agg(*aggs).withColumn("columns", F.array(*[F.lit(c) for c in df.columns]))
    sample = df.orderBy(*df.columns).limit(sample_rows)
    return summary, sample
