"""Ranking and rating metrics on flat frames.

Recommendations are ``(user_id, rank, item_id)`` rows with ranks 1..n per user and truth is
distinct ``(user_id, item_id)`` positives. Everything is computed per user with joins and
aggregates (each user has at most k recommendation rows, so the running hit count is a tiny
window), then averaged. Binary relevance throughout:

* precision: ``hits / least(k, n_recs)`` (``denominator='recs'``) or ``hits / k`` (``'k'``)
* recall: ``hits / n_truth``
* NDCG: ``sum over hit ranks of 1/log2(rank+1)`` over the same sum for ranks
  ``1..least(n_truth, k)``
* AP: ``sum over hit ranks r of (hits within 1..r) / r`` divided by ``least(n_truth, k)``
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _log2(x):
    return F.log2(x.cast("double"))


def ideal_gains(k: int) -> F.Column:
    """Array whose n-th element is the gain of n hits in the first n places, for n up to k."""
    gains = itertools.accumulate(1 / math.log2(place + 2) for place in range(k))
    return F.array(*map(F.lit, gains))


def per_user_metrics(recs: DataFrame, truth: DataFrame, k: int,
                     eligible: str = "both") -> DataFrame:
    """Per-user ``hits, n_recs, n_truth, precision, precision_k, recall, ndcg, ap``.

    ``eligible='both'`` keeps users having recommendations and truth; ``'truth'`` keeps every
    user with truth and scores users without recommendations as 0.
    """
    truth = truth.select("user_id", "item_id").distinct()
    n_truth = truth.groupBy("user_id").agg(F.count(F.lit(1)).cast("int").alias("n_truth"))
    flagged = (recs.select("user_id", "rank", "item_id")
               .join(truth.withColumn("_t", F.lit(1)), ["user_id", "item_id"], "left")
               .withColumn("hit", F.coalesce(F.col("_t"), F.lit(0))))
    running = Window.partitionBy("user_id").orderBy("rank").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    flagged = flagged.withColumn("_cum", F.sum("hit").over(running))
    per_user = flagged.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_recs"),
        F.sum("hit").cast("int").alias("hits"),
        F.sum(F.col("hit") / _log2(F.col("rank") + F.lit(1))).alias("_dcg"),
        F.sum(F.when(F.col("hit") == 1, F.col("_cum") / F.col("rank")).otherwise(F.lit(0.0)))
        .alias("_ap"))
    how = "inner" if eligible == "both" else "right"
    joined = per_user.join(n_truth, "user_id", how)
    joined = joined.select(
        "user_id",
        F.coalesce("hits", F.lit(0)).alias("hits"),
        F.coalesce("n_recs", F.lit(0)).alias("n_recs"),
        "n_truth",
        F.coalesce("_dcg", F.lit(0.0)).alias("_dcg"),
        F.coalesce("_ap", F.lit(0.0)).alias("_ap"))
    cap = F.least(F.col("n_truth"), F.lit(k))
    return joined.select(
        "user_id", "hits", "n_recs", "n_truth",
        F.when(F.col("n_recs") > 0,
               F.col("hits").cast("double") / F.least(F.lit(k), F.col("n_recs")))
        .otherwise(F.lit(0.0)).alias("precision"),
        (F.col("hits").cast("double") / F.lit(float(k))).alias("precision_k"),
        (F.col("hits").cast("double") / F.col("n_truth")).alias("recall"),
        (F.col("_dcg") / F.element_at(ideal_gains(k), cap.cast("int"))).alias("ndcg"),
        (F.col("_ap") / cap).alias("ap"))


def mean_metrics(per_user: DataFrame) -> DataFrame:
    """One row of means (0.0 when there are no users) and the user count."""
    return per_user.agg(
        F.coalesce(F.avg("precision"), F.lit(0.0)).alias("precision_at_k"),
        F.coalesce(F.avg("precision_k"), F.lit(0.0)).alias("precision_sweep"),
        F.coalesce(F.avg("recall"), F.lit(0.0)).alias("recall_at_k"),
        F.coalesce(F.avg("ndcg"), F.lit(0.0)).alias("ndcg_at_k"),
        F.coalesce(F.avg("ap"), F.lit(0.0)).alias("map_at_k"),
        F.count(F.lit(1)).alias("users"))


def rating_errors(pairs: DataFrame, rating: str = "rating", prediction: str = "score"
                  ) -> DataFrame:
    """``rmse, mae, n`` over rows with both values; errors are null when there are no rows."""
    err = F.col(rating) - F.col(prediction)
    return pairs.agg(F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(F.abs(err)).alias("mae"),
                     F.count(F.lit(1)).alias("n"))
