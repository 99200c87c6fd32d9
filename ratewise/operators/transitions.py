"""What people turn to next, from the order in which they tried things.

A route lists a user's items by first visit; each item but the last leads to the next one. The chance
that an item follows another is its share of the steps taken from there, drawn towards its share of all
steps, so that items left only a few times borrow from the whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.operators.popularity import popular_unseen
from ratewise.operators.ranking import top_k_per_group


def _first_new(users: DataFrame, ranked: DataFrame, route: DataFrame, k: int) -> DataFrame:
    """Per user the first ``k`` items of the list of ``last_id`` that are not on the route.

    Items on the route leave gaps between their places in the list, and the answer is read off the
    gaps, so a user gets at most ``k`` rows however long the list is.
    """
    taken = (route.select("user_id", "item_id").join(users.select("user_id", "last_id"), "user_id")
             .join(ranked.select("last_id", "item_id", "place"), ["last_id", "item_id"]))
    places = users.select("user_id", "last_id", F.lit(0).alias("place")).unionByName(
        taken.select("user_id", "last_id", "place"))
    by_place = Window.partitionBy("user_id").orderBy("place")
    gaps = places.select("user_id", "last_id", "place", F.lead("place").over(by_place).alias("_next"),
                         (F.col("place") - F.row_number().over(by_place) + 1).alias("_before"))
    last = F.least(F.col("_next") - 1, F.col("place") + k - F.col("_before"))
    picks = (gaps.where((F.col("_before") < k) & (last > F.col("place")))
             .select("user_id", "last_id", F.explode(F.sequence(F.col("place") + 1, last)).alias("place")))
    return picks.join(ranked, ["last_id", "place"]).select("user_id", "last_id", "item_id", "chance")


def next_items(visits: DataFrame, k: int = 10, trust: float = 10.0) -> DataFrame:
    """``(user_id, rank, last_id, item_id, chance)``: the ``k`` likeliest new items after the last one.

    ``visits`` holds ``(user_id, item_id, at)`` with any sortable ``at``; repeats count from the first.
    ``trust`` is the number of steps that an item's share of all steps weighs. Ties go to the greater
    item id. Only items that some step leads to are suggested.
    """
    order = Window.partitionBy("user_id").orderBy("at", "item_id")
    route = (visits.groupBy("user_id", "item_id").agg(F.min("at").alias("at"))
             .select("user_id", "item_id", F.lead("item_id").over(order).alias("next")).checkpoint())
    steps = (route.where(F.col("next").isNotNull())
             .groupBy(F.col("item_id").alias("last_id"), F.col("next").alias("item_id"))
             .agg(F.count(F.lit(1)).alias("n")).checkpoint())
    ends = steps.groupBy("item_id").agg(F.sum("n").alias("cnt")).checkpoint()
    leaving = steps.groupBy("last_id").agg(F.sum("n").alias("left")).checkpoint()
    total = ends.agg(F.sum("cnt")).first()[0] or 1
    chance = ((F.coalesce("n", F.lit(0)) + trust * (F.col("cnt") / total))
              / (F.coalesce("left", F.lit(0)) + trust))
    likely = steps.join(ends, "item_id").join(leaving, "last_id").withColumn("chance", chance)
    place = F.row_number().over(Window.partitionBy("last_id").orderBy(
        F.col("chance").desc(), F.col("item_id").desc()))
    ranked = likely.select("last_id", "item_id", "chance", place.alias("place")).checkpoint()
    users = (route.where(F.col("next").isNull()).select("user_id", F.col("item_id").alias("last_id"))
             .join(leaving, "last_id", "left").checkpoint())
    # Items never tried right after the last one are ordered by their share of all steps alone.
    common = (popular_unseen(users.select("user_id"), ends, route.select("user_id", "item_id"), k)
              .select("user_id", "item_id", F.col("score").cast("long").alias("cnt")).join(users, "user_id")
              .join(steps, ["last_id", "item_id"], "left")
              .select("user_id", "last_id", "item_id", chance.alias("chance")))
    found = _first_new(users, ranked, route, k).unionByName(common).dropDuplicates(["user_id", "item_id"])
    order = [F.col("chance").desc(), F.col("item_id").desc()]
    return top_k_per_group(found, k, order=order).select("user_id", "rank", "last_id", "item_id", "chance")
