"""Item popularity and popularity-based recommendations.

``popular_unseen`` answers "the k most popular items this user has not rated" for every user
exactly. Items are numbered by popularity. The numbers of the items a user has seen leave gaps, and
the first k numbers in those gaps are the answer, so every user gets at most k rows and no candidate
has to be excluded afterwards. Low numbers, which nearly all users share, are looked up in a
broadcast table of a fixed size; only users who have seen more items than it holds reach numbers
beyond it, and those are joined by a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.operators.indexing import global_index

# Most popular items, by number, that are broadcast.
BROADCAST_ITEMS = 100_000


def item_popularity(ratings: DataFrame) -> DataFrame:
    """``(item_id, cnt, pop_score)``: ratings per item (repeats count) and ``ln(1 + cnt)``."""
    return (ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("cnt"))
            .withColumn("pop_score", F.log1p(F.col("cnt").cast("double"))))


def popular_unseen(users: DataFrame, popularity: DataFrame, seen: DataFrame,
                   k: int = 10) -> DataFrame:
    """Per user the ``k`` items of highest ``cnt`` not in ``seen``.

    ``users``: ``(user_id)``; ``popularity``: ``(item_id, cnt)``; ``seen``: ``(user_id, item_id)``.
    Output ``(user_id, rank, item_id, score)`` with ``score = cnt``; ties by item id descending.
    """
    ranked = global_index(popularity.select("item_id", "cnt"),
                          [F.col("cnt").desc(), F.col("item_id").desc()], "place", start=1)
    users = users.select("user_id").distinct()
    taken = (seen.select("user_id", "item_id").distinct().join(users, "user_id", "left_semi")
             .join(ranked.select("item_id", "place"), "item_id").select("user_id", "place"))
    # Place 0 opens the gap before the first seen item.
    by_place = Window.partitionBy("user_id").orderBy("place")
    gaps = (users.withColumn("place", F.lit(0).cast("long")).unionByName(taken)
            .select("user_id", "place", F.lead("place").over(by_place).alias("_next"),
                    (F.col("place") - F.row_number().over(by_place) + F.lit(1)).alias("_before")))
    # ``_before`` unseen items precede a gap, so it gives the list at most k - _before more.
    last = F.least(F.col("_next") - F.lit(1), F.col("place") + F.lit(k) - F.col("_before"))
    picks = (gaps.where((F.col("_before") < F.lit(k)) & (last > F.col("place")))
             .select("user_id", (F.col("_before") - F.col("place")).alias("_shift"),
                     F.explode(F.sequence(F.col("place") + F.lit(1), last)).alias("place")))
    common = F.col("place") <= F.lit(BROADCAST_ITEMS)
    found = (picks.where(common).join(F.broadcast(ranked.where(common)), "place")
             .unionByName(picks.where(~common).join(ranked.where(~common), "place")))
    return found.select("user_id", (F.col("place") + F.col("_shift")).cast("int").alias("rank"),
                        "item_id", F.col("cnt").cast("double").alias("score"))
