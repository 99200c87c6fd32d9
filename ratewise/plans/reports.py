"""Reports for the team running the recommender: catalogue coverage of the served lists,
reviewer activity, and plain and fair ratings of businesses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import sinks
from ratewise.operators.distinct_counts import daily_summaries, rolling_months
from ratewise.operators.frames import count_part, part, tagged_union
from ratewise.operators.rating_levels import rating_levels
from ratewise.plans.ratings import POSITIVE_THRESHOLD
from ratewise.plans.serving import unseen_recommendations
from ratewise.session import checkpoint_root, run_folder
from ratewise.sources.bundle import load_bundle
from ratewise.sources.reviews import current_ratings, training_ratings
from ratewise.sources.tables import read_table


def catalogue_coverage(spark: SparkSession, data_dir: str, k: int = 10, head: int = 10
                       ) -> DataFrame:
    """How much of the scorable catalogue the batch top-k lists use, and how concentrated.

    One row: users served, recommendation slots, distinct items recommended, scorable items,
    coverage (recommended / scorable) and the share of slots held by the ``head`` most
    recommended items.
    """
    bundle = load_bundle(spark, data_dir)
    recs = unseen_recommendations(bundle, read_table(spark, data_dir, "reviews"), k)
    per_item = recs.groupBy("item_id").agg(F.count(F.lit(1)).alias("slots"))
    top = per_item.orderBy(F.col("slots").desc(), F.col("item_id").desc()).limit(head)
    stacked = tagged_union({"r": recs.select("user_id"), "i": per_item.select("slots"),
                            "t": top.select("slots"), "c": bundle.items().select("item_id")})
    out = stacked.agg(
        F.countDistinct(part("r", "user_id")).alias("users"),
        F.coalesce(F.sum(part("i", "slots")), F.lit(0)).alias("slots"),
        count_part("i").alias("items_recommended"),
        count_part("c").alias("catalogue_items"),
        F.coalesce(F.sum(part("t", "slots")), F.lit(0)).alias("_head"))
    return out.select(
        "users", "slots", "items_recommended", "catalogue_items",
        (F.col("items_recommended") / F.col("catalogue_items")).alias("coverage"),
        F.when(F.col("slots") > 0, F.col("_head") / F.col("slots")).alias("head_share"))


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer: current ratings, distinct businesses, mean rating, first and last review."""
    ratings = current_ratings(read_table(spark, data_dir, "reviews"), ["review_date"])
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.countDistinct("item_id").alias("n_items"),
        F.avg("rating").alias("mean_rating"),
        F.min("review_date").alias("first_review"),
        F.max("review_date").alias("last_review"))


def business_rating_summary(spark: SparkSession, data_dir: str,
                            threshold: float = POSITIVE_THRESHOLD) -> DataFrame:
    """Per business with current ratings: count, mean, population spread, share of positives,
    with its name and city when known."""
    ratings = current_ratings(read_table(spark, data_dir, "reviews"))
    stats = ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("cnt"), F.avg("rating").alias("mean_rating"),
        F.stddev_pop("rating").alias("std_rating"),
        F.avg((F.col("rating") >= F.lit(threshold)).cast("double")).alias("positive_share"))
    meta = read_table(spark, data_dir, "businesses").select(
        F.col("business_id").alias("item_id"), "name", "city")
    return (stats.join(meta, "item_id", "left")
            .select(F.col("item_id").alias("business_id"), "name", "city", "cnt", "mean_rating",
                    "std_rating", "positive_share"))


def fair_rating_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good each business is apart from how lenient its reviewers are, and the reverse."""
    checkpoint_root(spark)
    return rating_levels(training_ratings(read_table(spark, data_dir, "reviews")))


def active_reviewers_by_city(spark: SparkSession, data_dir: str, months: int = 12, out_dir: str | None = None
                             ) -> DataFrame:
    """For each city and month the estimated number of different reviewers of the last 12 months.

    Daily summaries per city are written first; ``operators.distinct_counts`` answers any other period
    from them without the reviews.
    """
    reviews = read_table(spark, data_dir, "reviews")
    cities = read_table(spark, data_dir, "businesses").select(
        "business_id", F.lower(F.trim("city")).alias("city_key"))
    day = F.to_date(F.to_utc_timestamp("review_date", F.current_timezone())).alias("day")
    # One row per reviewer, business and day is enough, however often they wrote.
    visits = reviews.select("user_id", "business_id", day).dropna().distinct()
    path = sinks.write_parquet(daily_summaries(visits.join(cities, "business_id"), "city_key", "user_id", "day"),
                               out_dir or run_folder(spark, "daily_reviewers"))
    last = reviews.select(day).agg(F.max("day")).first()[0]
    return (rolling_months(spark.read.parquet(path), "city_key", "day", months, last)
            .withColumnRenamed("members", "reviewers"))
