"""Offline evaluation of a frozen bundle against later reviews.

Ratings written before the cutoff are the history (excluded from recommendations); distinct
pairs written on or after it with a rating >= 3.5 are the truth. Each scorable user gets the
top 10 scorable items outside its history, and the usual ranking metrics compare the two.

Every metric involves only users with truth, so only those users are scored (only the sampled
ones for sampled metrics). Whether a user has any recommendation at all is known without
scoring: a scorable user has one exactly when its history does not cover every scorable item.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.functions import dot_product, hash_fraction
from ratewise.operators.frames import count_part, part, tagged_union
from ratewise.operators.metrics import mean_metrics, per_user_metrics, rating_errors
from ratewise.operators.popularity import popular_unseen
from ratewise.operators.resampling import mean_differences
from ratewise.operators.scoring import top_k_by_dot_product
from ratewise.plans.ratings import DEFAULT_CUTOFF, POSITIVE_THRESHOLD, cutoff_literal
from ratewise.sources.bundle import Bundle, load_bundle
from ratewise.session import checkpoint_root
from ratewise.sources.reviews import current_ratings, training_ratings
from ratewise.sources.tables import read_table


@dataclass
class Evaluation:
    bundle: Bundle
    ratings: DataFrame
    history: DataFrame
    later: DataFrame
    truth: DataFrame
    k: int

    def recs_for(self, users: DataFrame) -> DataFrame:
        """Top-k outside the history for the scorable users among ``users`` (``user_id``)."""
        scorable = self.bundle.users().join(users.select("user_id").distinct(), "user_id",
                                            "left_semi")
        return top_k_by_dot_product(scorable, self.bundle.items(), self.k,
                                    exclude=self.history.select("user_id", "item_id"))

    @property
    def recs(self) -> DataFrame:
        """Recommendations of the users with truth (all that any metric looks at)."""
        return self.recs_for(self.truth)

    def users_with_recs(self) -> DataFrame:
        """Scorable users with at least one scorable item outside their history, unscored."""
        items = self.bundle.items().select("item_id")
        n_items = items.count()
        covered = (self.history.select("user_id", "item_id").distinct()
                   .join(items, "item_id", "left_semi")
                   .groupBy("user_id").agg(F.count(F.lit(1)).alias("_h")))
        return (self.bundle.users().select("user_id").join(covered, "user_id", "left")
                .where(F.coalesce(F.col("_h"), F.lit(0)) < F.lit(n_items))
                .select("user_id"))


def prepare_evaluation(spark: SparkSession, data_dir: str, k: int = 10,
                       cutoff: dt.datetime = DEFAULT_CUTOFF,
                       threshold: float = POSITIVE_THRESHOLD,
                       ratings_of: Callable[..., DataFrame] = current_ratings) -> Evaluation:
    """History/truth split at ``cutoff``; recommendations are computed per need."""
    bundle = load_bundle(spark, data_dir)
    ratings = ratings_of(read_table(spark, data_dir, "reviews"), ["review_date"])
    cut = cutoff_literal(cutoff)
    history = ratings.where(F.col("review_date") < cut)
    later = ratings.where(F.col("review_date") >= cut)
    truth = (later.where(F.col("rating") >= F.lit(threshold))
             .select("user_id", "item_id").distinct())
    return Evaluation(bundle, ratings, history, later, truth, k)


def bundle_ranking_evaluation(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Mean precision, recall, NDCG and MAP at k over users with recommendations and truth."""
    ev = prepare_evaluation(spark, data_dir, k)
    return mean_metrics(per_user_metrics(ev.recs, ev.truth, k)).select(
        "precision_at_k", "recall_at_k", "ndcg_at_k", "map_at_k", "users")


def precision_recall_at_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Precision (both denominators) and recall under both user-eligibility rules."""
    ev = prepare_evaluation(spark, data_dir, k)
    recs = ev.recs
    rows = []
    for rule in ("both", "truth"):
        m = mean_metrics(per_user_metrics(recs, ev.truth, k, eligible=rule))
        rows.append(m.select(F.lit(rule).alias("eligible"),
                             F.col("precision_at_k").alias("precision_final"),
                             F.col("precision_sweep"), F.col("recall_at_k").alias("recall"),
                             "users"))
    return rows[0].unionByName(rows[1])


def ndcg_at_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Mean NDCG at k with binary relevance."""
    ev = prepare_evaluation(spark, data_dir, k)
    return mean_metrics(per_user_metrics(ev.recs, ev.truth, k)).select("ndcg_at_k", "users")


def map_at_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Mean average precision at k."""
    ev = prepare_evaluation(spark, data_dir, k)
    return mean_metrics(per_user_metrics(ev.recs, ev.truth, k)).select("map_at_k", "users")


def per_user_ranking_metrics(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per evaluated user: hits, list sizes, precision, recall, NDCG and AP."""
    ev = prepare_evaluation(spark, data_dir, k)
    return per_user_metrics(ev.recs, ev.truth, k).select(
        "user_id", "hits", "n_recs", "n_truth", "precision", "recall", "ndcg", "ap")


def hit_statistics(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Users evaluated, users with a hit, mean hits, hits per hit-user and list coverage."""
    ev = prepare_evaluation(spark, data_dir, k)
    stacked = tagged_union({
        "e": per_user_metrics(ev.recs, ev.truth, k).select("user_id", "hits"),
        "t": ev.truth.select("user_id").distinct(),
        "r": ev.users_with_recs()})
    stats = stacked.agg(
        count_part("e").alias("users_evaluated"),
        count_part("e", F.col("hits") >= 1).alias("users_with_hit"),
        F.coalesce(F.avg(part("e", F.col("hits").cast("double"))), F.lit(0.0)).alias("mean_hits"),
        F.sum(part("e", "hits")).alias("_total"),
        count_part("t").alias("users_truth"),
        count_part("r").alias("users_recs"))
    return stats.select(
        "users_evaluated", "users_with_hit", "mean_hits",
        F.when(F.col("users_with_hit") > 0,
               F.col("_total").cast("double") / F.col("users_with_hit")).alias("hits_per_hit_user"),
        "users_truth", "users_recs")


def top_hit_users(spark: SparkSession, data_dir: str, k: int = 10, n: int = 10) -> DataFrame:
    """The ``n`` evaluated users with most hits (then most truth, then id) with a position."""
    ev = prepare_evaluation(spark, data_dir, k)
    pu = per_user_metrics(ev.recs, ev.truth, k)
    order = [F.col("hits").desc(), F.col("n_truth").desc(), F.col("user_id").asc()]
    top = pu.orderBy(*order).limit(n)
    # ``top`` holds at most n rows, so numbering them in one window is bounded.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "user_id", "hits", "n_truth", "n_recs")


def user_sampled_metrics(spark: SparkSession, data_dir: str, k: int = 10,
                         fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Metrics on a seeded random ``fraction`` of the users with truth.

    Each user is kept when a seeded hash of its id falls under ``fraction`` (independent,
    repeatable, partition-proof); only kept users are scored, so the cost falls with the
    fraction.
    """
    ev = prepare_evaluation(spark, data_dir, k)
    kept = (ev.truth.select("user_id").distinct()
            .where(hash_fraction(seed, "user_id") < F.lit(float(fraction))))
    truth = ev.truth.join(kept, "user_id", "left_semi")
    recs = ev.recs_for(kept)
    stacked = tagged_union({"m": per_user_metrics(recs, truth, k), "s": kept})
    return stacked.agg(
        count_part("s").alias("sampled_users"),
        F.coalesce(F.avg(part("m", "precision")), F.lit(0.0)).alias("precision_at_k"),
        F.coalesce(F.avg(part("m", "recall")), F.lit(0.0)).alias("recall_at_k"),
        F.coalesce(F.avg(part("m", "ndcg")), F.lit(0.0)).alias("ndcg_at_k"))


def dataset_run_counts(spark: SparkSession, data_dir: str, k: int = 10,
                       threshold: float = POSITIVE_THRESHOLD) -> DataFrame:
    """Counts recorded with an evaluation run: data sizes, positives and served users."""
    ev = prepare_evaluation(spark, data_dir, k)
    later = F.col("review_date") >= cutoff_literal()
    stacked = tagged_union({"d": ev.ratings,
                            "t": ev.truth.select("user_id").distinct(),
                            "r": ev.users_with_recs()})
    return stacked.agg(
        F.countDistinct(part("d", "user_id")).alias("users"),
        F.countDistinct(part("d", "item_id")).alias("items"),
        count_part("d").alias("rows"),
        count_part("d", ~later).alias("train_rows"),
        count_part("d", later).alias("test_rows"),
        count_part("d", later & (F.col("rating") >= F.lit(threshold))).alias("test_pos_rows"),
        count_part("t").alias("users_with_pos"),
        count_part("r").alias("users_with_recs"))


def bundle_rating_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and MAE of the bundle's dot-product predictions against current stars.

    Ratings whose user or item is not scorable are dropped (cold-start drop); repeated pairs
    count once per rating.
    """
    bundle = load_bundle(spark, data_dir)
    ratings = current_ratings(read_table(spark, data_dir, "reviews"))
    users = bundle.users().withColumnRenamed("features", "_uf")
    items = bundle.items().withColumnRenamed("features", "_if")
    scored = (ratings.join(users, "user_id").join(items, "item_id")
              .select("rating", dot_product("_uf", "_if").alias("score")))
    return rating_errors(scored)


def weighted_recall(recs: DataFrame, truth: DataFrame) -> DataFrame:
    """``(user_id, rare_recall)``: the part of each user's truth ``weight`` that was recommended."""
    hit = recs.select("user_id", "item_id").withColumn("_hit", F.lit(1))
    return (truth.join(hit, ["user_id", "item_id"], "left").groupBy("user_id")
            .agg((F.sum(F.when(F.col("_hit") == 1, F.col("weight")).otherwise(F.lit(0.0)))
                  / F.sum("weight")).alias("rare_recall")))


def model_versus_popularity(spark: SparkSession, data_dir: str, k: int = 10, few: int = 10) -> DataFrame:
    """Whether the bundle ranks better than simply recommending what is popular, and how surely.

    One row per metric with both means over the same users, their difference and its 95% interval.
    ``rare_recall`` is recall with truth weighted against popularity, so that hits anyone could guess
    count less; items with fewer than ``few`` earlier ratings weigh alike.
    """
    checkpoint_root(spark)
    ev = prepare_evaluation(spark, data_dir, k, ratings_of=training_ratings)
    counts = ev.history.groupBy("item_id").agg(F.count(F.lit(1)).alias("cnt")).checkpoint()
    scorable = ev.bundle.items().select("item_id").join(counts, "item_id", "left").fillna(0, ["cnt"])
    users = ev.truth.select("user_id").distinct().join(ev.bundle.users(), "user_id", "left_semi")
    weight = 1 / F.greatest(F.lit(few), F.coalesce("cnt", F.lit(0)))
    truth = (ev.truth.join(counts, "item_id", "left").select("user_id", "item_id", weight.alias("weight"))
             .checkpoint())
    lists = {"model": ev.recs, "popular": popular_unseen(users, scorable, ev.history, k)}
    columns = {"precision": "precision", "recall": "recall", "ndcg": "ndcg", "map": "ap",
               "rare_recall": "rare_recall"}
    sides = []
    for side, recs in lists.items():
        recs = recs.select("user_id", "rank", "item_id").checkpoint()
        sides.append(per_user_metrics(recs, truth, k).join(weighted_recall(recs, truth), "user_id")
                     .select("user_id", *[F.col(c).alias(f"{side}_{name}") for name, c in columns.items()]))
    rows = mean_differences(sides[0].join(sides[1], "user_id"), "user_id",
                            {name: (f"model_{name}", f"popular_{name}") for name in columns})
    return spark.createDataFrame(rows, "metric string, model double, popular double, difference double, "
                                       "low double, high double, users bigint")
