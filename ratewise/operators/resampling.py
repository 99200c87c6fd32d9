"""Confidence intervals for differences of means, by redrawing the rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Groups that rows are dealt into, and times that the groups are redrawn.
GROUPS = 4096
DRAWS = 4000


def mean_differences(rows: DataFrame, key: str, pairs: dict[str, tuple[str, str]], seed: int = 42) -> list[tuple]:
    """``(name, mean of a, mean of b, difference, low, high, rows)`` for each ``name: (a, b)`` of ``pairs``.

    ``low`` and ``high`` hold 95% of the differences that come out when as many rows are drawn again with
    replacement. Rows are dealt into groups by a hash of ``key`` and summed there once; groups are then
    drawn instead of rows, which spreads alike and needs no more than ``GROUPS`` sums on the driver. The
    same rows and seed give the same result. Without rows all values but the count are None.
    """
    columns = sorted({c for pair in pairs.values() for c in pair})
    sums = (rows.groupBy(F.pmod(F.xxhash64(key), F.lit(GROUPS)).alias("_group"))
            .agg(F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(c) for c in columns])
            .orderBy("_group").toPandas())
    n = int(sums["_n"].sum())
    if n == 0:
        return [(name, None, None, None, None, None, 0) for name in pairs]
    values = np.column_stack([sums["_n"], *[sums[a] - sums[b] for a, b in pairs.values()]])
    rng = np.random.default_rng(seed)
    drawn = np.vstack([rng.multinomial(len(values), np.full(len(values), 1 / len(values)), 100) @ values
                       for _ in range(DRAWS // 100)])
    lows, highs = np.percentile(drawn[:, 1:] / drawn[:, :1], [2.5, 97.5], axis=0)
    out = []
    for (name, (a, b)), low, high in zip(pairs.items(), lows, highs):
        means = [sums[c].sum() / n for c in (a, b)]
        # Sums carry noise of the order they were added in; 12 digits are free of it.
        out.append((name, *[round(float(x), 12) for x in (*means, means[0] - means[1], low, high)], n))
    return out
