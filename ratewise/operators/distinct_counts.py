"""Distinct counts for any period, from stored daily summaries.

Each day's members are kept as a small sketch (HyperLogLog). Sketches of any days can be merged, and the
merged sketch estimates how many different members those days had, so a count for a new period reads
the summaries and never the events.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A sketch has 2^14 registers: estimates are off by 0.8% on average, and by 5% practically never.
PRECISION = 14


def daily_summaries(events: DataFrame, group: str, member: str, day: str) -> DataFrame:
    """``(group, day, members)`` with one sketch per group and day; nulls are left out."""
    return (events.where(F.col(group).isNotNull() & F.col(member).isNotNull() & F.col(day).isNotNull())
            .groupBy(group, day).agg(F.hll_sketch_agg(member, F.lit(PRECISION)).alias("members")))


def distinct_members(summaries: DataFrame, by: list[str]) -> DataFrame:
    """``(*by, members)``: the estimated number of distinct members over the rows of each group."""
    return (summaries.groupBy(*by).agg(F.hll_union_agg("members").alias("_all"))
            .select(*by, F.hll_sketch_estimate("_all").alias("members")))


def rolling_months(summaries: DataFrame, group: str, day: str, months: int, last: date) -> DataFrame:
    """``(group, month, members)``: distinct members of the ``months`` months that end with each month.

    Months run to that of the day ``last``, and only those with members appear.
    """
    monthly = (summaries.groupBy(group, F.trunc(day, "month").alias("_from"))
               .agg(F.hll_union_agg("members").alias("members")))
    month = F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda i: F.add_months("_from", i)))
    return distinct_members(monthly.select(group, "members", month.alias("month")).where(F.col("month") <= F.lit(last)),
                            [group, "month"])
