"""Running totals over groups of any size, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ranges that each group is cut into. A group's totals by range are this many rows at most.
RANGES = 1 << 14


def running_total(rows: DataFrame, group: Column, at: Column, order: list[str | Column],
                  value: Column, name: str) -> DataFrame:
    """Adds ``name``, the sum of ``value`` up to and including a row in its group's order.

    Rows are ordered by ``at`` (a number from 0 to below 1 spread about evenly, such as a hash)
    and then by ``order``. Also adds ``{name}_all``, the total of the whole group. Null is a group
    like any other. Each range of ``at`` is summed on its own and starts from the totals of the
    ranges before it.
    """
    tagged = (rows.withColumn("_value", value)
              # Null becomes a value of its own that no other group can have.
              .withColumn("_group", F.coalesce(F.concat(F.lit("="), group.cast("string")),
                                               F.lit("")))
              .withColumn("_range", F.floor(at * RANGES).cast("int")))
    ranges = Window.partitionBy("_group")
    before = (tagged.groupBy("_group", "_range").agg(F.sum("_value").alias("_sum"))
              .select("_group", "_range",
                      (F.sum("_sum").over(ranges.orderBy("_range")) - F.col("_sum"))
                      .alias("_before"),
                      F.sum("_sum").over(ranges).alias(f"{name}_all")))
    inside = (Window.partitionBy("_group", "_range").orderBy(at, *order)
              .rowsBetween(Window.unboundedPreceding, 0))
    return (tagged.withColumn(name, F.sum("_value").over(inside))
            .join(before, ["_group", "_range"])
            .withColumn(name, F.col(name) + F.col("_before"))
            .drop("_value", "_group", "_range", "_before"))
