"""Small DataFrame helpers used by the jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TAG = "_part"


def tagged_union(parts: dict[str, DataFrame]) -> DataFrame:
    """Stack frames with different columns, marking each row with the name of its part.

    One aggregate over the stacked frame then yields statistics of several inputs in a single
    row, with no join between one-row results.
    """
    frames = [df.withColumn(TAG, F.lit(name)) for name, df in parts.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def part(name: str, value: Column | str) -> Column:
    """``value`` on rows of part ``name``, null elsewhere (use inside aggregates)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(F.col(TAG) == F.lit(name), v)


def count_part(name: str, condition: Column | None = None) -> Column:
    cond = F.col(TAG) == F.lit(name)
    return F.count_if(cond if condition is None else cond & condition)
