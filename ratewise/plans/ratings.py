"""Rating preparation jobs on review input: extraction, profiles, filters, indices, splits,
popularity and the seen table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions import categories_array, hash_fraction, utc_month
from ratewise.operators import sinks
from ratewise.operators.cleaning import (approx_distinct, cold_start_counts, dedupe_pairs,
                                         min_activity, review_profile)
from ratewise.operators.indexing import frequency_indices
from ratewise.operators.popularity import item_popularity as popularity_of, popular_unseen
from ratewise.operators.ranking import top_k_per_group
from ratewise.operators.split import global_split as split_globally
from ratewise.operators.split import per_user_split as split_per_user
from ratewise.session import run_folder
from ratewise.sources.cohort import clean_user_list
from ratewise.sources.bundle import normalize_map
from ratewise.sources.reviews import current_ratings, current_reviews, to_rating_shape, rating_columns
from ratewise.sources.reviews import seen_pairs as seen_pair_counts
from ratewise.sources.tables import read_table

# Start of the evaluation window: ratings written on or after it are "later".
DEFAULT_CUTOFF = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)
POSITIVE_THRESHOLD = 3.5


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def cutoff_literal(cutoff: dt.datetime = DEFAULT_CUTOFF):
    """A timestamp literal for an aware datetime, independent of the session time zone."""
    return F.timestamp_micros(F.lit(int(cutoff.timestamp() * 1_000_000)))


def business_ratings_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical ``(user_id, item_id, rating)`` from current reviews.

    A table that holds ratings already is taken as is; unknown shapes fail.
    """
    reviews = _reviews(spark, data_dir)
    if "stars" not in rating_columns(reviews):
        return to_rating_shape(reviews)
    cur = current_reviews(reviews, ["user_id", "business_id", "stars"])
    cur = cur.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull()
                    & F.col("stars").isNotNull())
    return to_rating_shape(cur.drop("review_id", "loaded_at"))


def profile_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the raw review rows (every version and copy)."""
    return review_profile(_reviews(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users, businesses and reviews (1% relative standard deviation)."""
    return approx_distinct(_reviews(spark, data_dir))


def min_activity_filter(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Current ratings of users with at least ``n`` current ratings."""
    return min_activity(current_ratings(_reviews(spark, data_dir)), n)


def interaction_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (user, item) with max and mean rating and the number of ratings."""
    return dedupe_pairs(current_ratings(_reviews(spark, data_dir)))


def index_maps(ratings: DataFrame) -> DataFrame:
    """``(kind, id, idx, n)`` for users and items, densest id first, ties by id ascending."""
    maps = frequency_indices(ratings, {"user": "user_id", "item": "item_id"})
    return maps.withColumn("idx", F.col("idx").cast("int"))


def string_index_maps(spark: SparkSession, data_dir: str, out_dir: str | None = None
                      ) -> DataFrame:
    """Dense frequency-ordered indices for users and items, written as one table partitioned
    by ``kind`` (``kind=user`` and ``kind=item`` are the two maps)."""
    maps = index_maps(current_ratings(_reviews(spark, data_dir)))
    path = sinks.write_version(maps, out_dir or run_folder(spark, "index_maps"),
                               partition_by=["kind"])
    return spark.read.parquet(path).select("kind", "id", "idx", "n")


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per business and ``pop_score = ln(1 + cnt)``."""
    return popularity_of(current_ratings(_reviews(spark, data_dir)))


def popularity_recommender(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each rated user, the k most-rated businesses the user has not rated."""
    ratings = current_ratings(_reviews(spark, data_dir))
    return popular_unseen(ratings.select("user_id"), popularity_of(ratings),
                          ratings.select("user_id", "item_id"), k)


def category_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each business's categories as a clean keyword array."""
    return read_table(spark, data_dir, "businesses").select(
        "business_id", categories_array("categories").alias("categories_arr"))


def truth_sets(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF,
               threshold: float = POSITIVE_THRESHOLD) -> DataFrame:
    """Per user, the sorted distinct items rated >= threshold on or after the cutoff."""
    ratings = current_ratings(_reviews(spark, data_dir), ["review_date"])
    pos = ratings.where((F.col("rating") >= F.lit(threshold))
                        & (F.col("review_date") >= cutoff_literal(cutoff)))
    return (pos.groupBy("user_id").agg(F.sort_array(F.collect_set("item_id")).alias("truth"))
            .withColumn("n_truth", F.size("truth").cast("int")))


def popular_in_city(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per normalised city, the k most-rated businesses with their mean rating."""
    ratings = current_ratings(_reviews(spark, data_dir))
    per_item = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("cnt"),
                                               F.avg("rating").alias("mean_rating"))
    cities = (read_table(spark, data_dir, "businesses")
              .select(F.col("business_id").alias("item_id"),
                      F.lower(F.trim(F.col("city"))).alias("city_key"))
              .where(F.col("city_key").isNotNull()))
    joined = per_item.join(cities, "item_id")
    ranked = top_k_per_group(joined, k, "city_key",
                             [F.col("cnt").desc(), F.col("item_id").desc()])
    return ranked.select("city_key", "rank", F.col("item_id").alias("business_id"), "cnt",
                         "mean_rating")


def seen_pairs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct reviewed (user, business) pairs with their row counts, written as a table."""
    pairs = seen_pair_counts(_reviews(spark, data_dir))
    path = sinks.write_version(pairs, out_dir or run_folder(spark, "seen_pairs"))
    return spark.read.parquet(path)


def global_split(spark: SparkSession, data_dir: str, fraction: float = 0.8,
                 seed: int = 42) -> DataFrame:
    """Current ratings with a repeatable 'train'/'test' side per (user, item) pair."""
    return split_globally(current_ratings(_reviews(spark, data_dir)), fraction, seed).select(
        "user_id", "item_id", "rating", "side")


def per_user_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Current ratings split per user: one guaranteed train row, about 20% of the rest test."""
    ratings = current_ratings(_reviews(spark, data_dir), ["review_id"])
    return split_per_user(ratings, "review_id", 0.2, seed).select(
        "user_id", "item_id", "rating", "side")


def cold_start_report(spark: SparkSession, data_dir: str,
                      cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Test users, items and rows (written on/after the cutoff) unseen in training."""
    ratings = current_ratings(_reviews(spark, data_dir), ["review_date"])
    cut = cutoff_literal(cutoff)
    return cold_start_counts(ratings.where(F.col("review_date") < cut),
                             ratings.where(F.col("review_date") >= cut))


def late_arrival_report(spark: SparkSession, data_dir: str, late_days: int = 30) -> DataFrame:
    """Per UTC month of writing: rows, rows loaded more than ``late_days`` later, max delay."""
    reviews = _reviews(spark, data_dir)
    delay = F.unix_micros("loaded_at") - F.unix_micros("review_date")
    day = 86_400_000_000
    return (reviews.select(utc_month("review_date").alias("month"), delay.alias("_d"))
            .groupBy("month").agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("_d") > F.lit(late_days * day)).alias("late_rows"),
                F.max(F.floor(F.col("_d") / F.lit(float(day)))).cast("long")
                .alias("max_delay_days")))


def approx_heavy_hitter_items(spark: SparkSession, data_dir: str, support: float = 0.01
                              ) -> DataFrame:
    """Businesses holding at least ``support`` of all rows with a business id.

    Counts are combined map-side (each task ships one partial count per business it saw), so
    the cost is one scan plus a shuffle of partial counts; the reported count is exact, which
    is within any error bound.
    """
    rows = _reviews(spark, data_dir).where(F.col("business_id").isNotNull())
    total = rows.count()
    counts = rows.groupBy("business_id").agg(F.count(F.lit(1)).alias("est_cnt"))
    return counts.where(F.col("est_cnt") >= F.lit(support * total))


def cohort_upload_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cleaned cohort ids with whether the bundle's user map knows them."""
    cohort = clean_user_list(read_table(spark, data_dir, "user_cohort"))
    known = (normalize_map(read_table(spark, data_dir, "bundle_user_map"), "user")
             .select("user_id").distinct().withColumn("known", F.lit(True)))
    return (cohort.join(known, "user_id", "left")
            .select("user_id", F.coalesce("known", F.lit(False)).alias("known")))


def user_list_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct union of the cohort and the mapped users with membership flags."""
    cohort = clean_user_list(read_table(spark, data_dir, "user_cohort")).withColumn(
        "in_cohort", F.lit(True))
    pool = (normalize_map(read_table(spark, data_dir, "bundle_user_map"), "user")
            .select("user_id").distinct().withColumn("in_pool", F.lit(True)))
    return (cohort.join(pool, "user_id", "full_outer")
            .select("user_id", F.coalesce("in_cohort", F.lit(False)).alias("in_cohort"),
                    F.coalesce("in_pool", F.lit(False)).alias("in_pool"))
            .orderBy("user_id"))


def user_pool_sample(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 42
                     ) -> DataFrame:
    """A seeded, sorted sample of ``n`` distinct mapped users (each equally likely).

    Users are ordered by a seeded hash of their id and the first ``n`` kept: a distributed
    top-n, not a scan through the driver.
    """
    pool = (normalize_map(read_table(spark, data_dir, "bundle_user_map"), "user")
            .select("user_id").where(F.col("user_id").isNotNull()).distinct())
    chosen = pool.orderBy(hash_fraction(seed, "user_id"), "user_id").limit(n)
    return chosen.orderBy("user_id")
