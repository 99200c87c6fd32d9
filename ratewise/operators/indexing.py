"""Dense, gapless global numbering of rows in a total order, without a single-task window.

The rows are range-partitioned and sorted by Spark; each row gets its partition id and its
position inside the partition, the result is checkpointed so those positions are fixed, and
each partition's start offset comes from the (tiny) table of partition sizes. This is how
string ids become the dense integer ids a factor model needs, at any scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_MASK = (1 << 33) - 1


def global_index(df: DataFrame, order: list[Column], index_col: str = "idx",
                 start: int = 0) -> DataFrame:
    """Number the rows ``start, start+1, ...`` in ``order`` (which must be a total order)."""
    tagged = (df.orderBy(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"))
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(index_col, (F.coalesce(F.col("_off"), F.lit(0))
                                    + F.col("_mid").bitwiseAND(F.lit(_LOCAL_MASK))
                                    + F.lit(start)).cast("long"))
            .drop("_pid", "_mid", "_off"))


def frequency_indices(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Frequency indices of several id columns at once: ``(kind, id, idx, n)``.

    ``columns`` maps a kind name to the column holding its ids. Within each kind index 0 is the
    most frequent id and ties go to the smaller id; one global numbering over all kinds
    (ordered by kind first) is shifted by each kind's first number, so every kind costs one
    count and all of them share one sort.
    """
    counts = None
    for kind, column in columns.items():
        part = (df.where(F.col(column).isNotNull()).groupBy(column)
                .agg(F.count(F.lit(1)).alias("n"))
                .select(F.lit(kind).alias("kind"), F.col(column).cast("string").alias("id"), "n"))
        counts = part if counts is None else counts.unionByName(part)
    ranked = global_index(counts, [F.col("kind").asc(), F.col("n").desc(), F.col("id").asc()],
                          "_g")
    # One row per kind: bounded by the number of kinds.
    first = ranked.groupBy("kind").agg(F.min("_g").alias("_first"))
    return (ranked.join(F.broadcast(first), "kind")
            .select("kind", "id", (F.col("_g") - F.col("_first")).alias("idx"), "n"))


def frequency_index(ids: DataFrame, id_col: str, index_col: str) -> DataFrame:
    """Index ids by descending frequency, ties by id ascending: ``(id, index, n)``.

    Index 0 is the most frequent id. Counting is a partial/final hash aggregate, so a hot id
    never collects its rows in one task.
    """
    counts = ids.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(
        F.count(F.lit(1)).alias("n"))
    return global_index(counts, [F.col("n").desc(), F.col(id_col).asc()], index_col)
