"""How good items are and how generous users are, separated from each other.

A rating is explained as mean + user offset + item offset. Offsets minimise the squared errors plus
``damping`` times their own squares, so that few ratings move an offset little. Given the items'
offsets, those of users are damped averages of what remains, and the reverse. Averaging in turns
settles slowly, so the steps are combined by conjugate gradients, which reach the one solution in a
dozen turns. Only sums per user and per item are formed; no user's ratings are gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rating_levels(ratings: DataFrame, damping: float = 5.0, tolerance: float = 1e-4,
                  most_turns: int = 200) -> DataFrame:
    """``(side, id, ratings, mean_rating, level)`` for each user and item of ``(user_id, item_id, rating)``.

    ``level`` is the mean of all ratings plus the offset, at most ``tolerance`` from the exact solution.
    Repeated ratings each count. No ratings give no rows. If ``most_turns`` do not suffice, that is
    an error.
    """
    pairs = (ratings.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("times"),
                                                       F.sum("rating").alias("total")).checkpoint())
    mean = pairs.agg(F.sum("total") / F.sum("times")).first()[0] or 0.0

    def totals(side: str) -> DataFrame:
        return pairs.groupBy(side).agg(F.sum("times").alias("n"), F.sum("total").alias("total")).checkpoint()

    users, items = totals("user_id"), totals("item_id")
    weight = F.col("n") + F.lit(damping)

    def user_averages(values: DataFrame, value: str) -> DataFrame:
        """Per user the damped average of a value of the rated items."""
        sums = (pairs.join(values.select("item_id", F.col(value).alias("_v")), "item_id")
                .groupBy("user_id").agg(F.sum(F.col("times") * F.col("_v")).alias("_s")))
        return users.join(sums, "user_id").select("user_id", (F.col("_s") / weight).alias("average")).checkpoint()

    def from_users(averages: DataFrame) -> DataFrame:
        """Per item the sum of its users' averages."""
        return (pairs.join(averages, "user_id").groupBy("item_id")
                .agg(F.sum(F.col("times") * F.col("average")).alias("back")))

    own = users.select("user_id", ((F.col("total") - F.lit(mean) * F.col("n")) / weight).alias("average"))
    rest = F.col("total") - F.lit(mean) * F.col("n") - F.col("back")
    # ``offset`` so far, what it leaves unexplained (``rest``), and the direction of the next step.
    state = (items.join(from_users(own), "item_id")
             .select("item_id", "n", F.lit(0.0).alias("offset"), rest.alias("rest"))
             .withColumn("step", F.col("rest") / weight).checkpoint())
    left, size = _sums(state, F.col("rest") * F.col("rest"), F.col("rest") * F.col("rest") / weight)
    turns = 0
    # The damping bounds the distance to the solution by the length of ``rest`` divided by it.
    while left ** 0.5 > damping * tolerance:
        if (turns := turns + 1) > most_turns:
            raise RuntimeError(f"rating levels have not settled after {most_turns} turns")
        state = (state.join(from_users(user_averages(state, "step")), "item_id")
                 .withColumn("moved", weight * F.col("step") - F.col("back")).drop("back").checkpoint())
        length = size / _sums(state, F.col("step") * F.col("moved"))[0]
        left_over = F.col("rest") - F.lit(length) * F.col("moved")
        left, next_size = _sums(state, left_over * left_over, left_over * left_over / weight)
        state = state.select("item_id", "n", (F.col("offset") + F.lit(length) * F.col("step")).alias("offset"),
                             left_over.alias("rest"),
                             (left_over / weight + F.lit(next_size / size) * F.col("step")).alias("step"))
        size = next_size
    away = user_averages(state, "offset").withColumnRenamed("average", "away")
    user_offset = F.col("average") - F.col("away")
    offsets = {"user": users.join(own, "user_id").join(away, "user_id")
               .select(F.col("user_id").alias("id"), "n", "total", user_offset.alias("offset")),
               "business": items.join(state.select("item_id", "offset"), "item_id")
               .select(F.col("item_id").alias("id"), "n", "total", "offset")}
    rows = [part.select(F.lit(side).alias("side"), "id", F.col("n").alias("ratings"),
                        (F.col("total") / F.col("n")).alias("mean_rating"),
                        (F.lit(mean) + F.col("offset")).alias("level")) for side, part in offsets.items()]
    return rows[0].unionByName(rows[1])


def _sums(rows: DataFrame, *values: F.Column) -> tuple[float, ...]:
    return tuple(v or 0.0 for v in rows.agg(*[F.sum(v) for v in values]).first())
