"""Per-user ranking primitives: total-order top-k, exclusion, blending and re-ranking.

The order of recommendations is total everywhere: score descending, then item id descending
as a string (code point order). Top-k is ``row_number() <= k`` over that order, which Spark
turns into a map-side ``WindowGroupLimit`` so a hot user never ships more than k rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rec_order(score: str = "score", item: str = "item_id") -> list[Column]:
    return [F.col(score).desc_nulls_last(), F.col(item).desc_nulls_last()]


def top_k_per_group(df: DataFrame, k: int, group: str | list[str] = "user_id",
                    order: list[Column] | None = None, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order`` and number them 1..n."""
    group_cols = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*group_cols).orderBy(*(order or rec_order()))
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= F.lit(k))
            .withColumn(rank_col, F.col(rank_col).cast("int")))


def renumber(df: DataFrame, order: list[Column], group: str = "user_id",
             rank_col: str = "rank") -> DataFrame:
    """Gapless 1-based rank within each group (groups hold at most k rows here)."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int"))


def exclude_pairs(candidates: DataFrame, exclude: DataFrame,
                  keys: tuple[str, str] = ("user_id", "item_id")) -> DataFrame:
    """Drop candidate rows whose (user, item) pair is in ``exclude`` (a left-anti join)."""
    return candidates.join(exclude.select(*keys), list(keys), "left_anti")


def blend_popularity(candidates: DataFrame, popularity: DataFrame, alpha: float,
                     score: str = "score") -> DataFrame:
    """``final_score = score + alpha * pop_score``; items without popularity get 0.

    ``popularity`` has one row per item (``item_id, pop_score``); a left join keeps every
    candidate. With ``alpha = 0`` the order is the plain model order.
    """
    pop = popularity.select("item_id", "pop_score")
    return (candidates.join(pop, "item_id", "left")
            .withColumn("final_score",
                        F.col(score) + F.lit(float(alpha)) * F.coalesce(F.col("pop_score"),
                                                                          F.lit(0.0)))
            .drop("pop_score"))


def nest_recommendations(recs: DataFrame, item_name: str = "business_id",
                         score_name: str = "pred") -> DataFrame:
    """One row per user with its list of ``(item, score)`` structs in rank order.

    Each list holds at most k entries, so collecting it per user is bounded; it is sorted by
    rank explicitly because collection order after a shuffle is not defined.
    """
    return (recs.groupBy("user_id")
            .agg(F.sort_array(F.collect_list(F.struct("rank", "item_id", "score"))).alias("_r"))
            .select("user_id", F.transform("_r", lambda r: F.struct(
                r["item_id"].alias(item_name), r["score"].alias(score_name)))
                .alias("recommendations")))
