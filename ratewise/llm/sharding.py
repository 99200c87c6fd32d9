"""Equal shards that all hold the same mixture of sources.

Rows are shuffled within their source by a seeded hash and ranked there; the rank divided by the
source's size spreads every source evenly over one line from 0 to 1, and the line is cut into
shards of equal row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.columns import hash_fraction
from ratewise.llm.running_totals import running_total


def interleave(rows: DataFrame, shards: int, source: str = "source", key: str = "doc_id",
               seed: int = 7) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 in its shard).

    Shard sizes differ by one row at most, and a source's count in any shard is its fair share up
    to a row or two, or up to the number of other sources for one that outweighs them all. Rows of a
    source are shuffled by a hash of ``key``; rows with equal keys are interchangeable copies, and each
    gets a slot of its own. Null is a source like any other. No rows give no rows. Columns named
    ``shard`` or ``slot`` are replaced, all others stay as they are.
    """
    columns = [F.col(f"`{c}`") for c in rows.columns if c.lower() not in ("shard", "slot")]
    packed = rows.select(F.struct(*columns).alias("_doc"), F.col(source).alias("_source"), F.col(key).alias("_id"))
    shuffled = hash_fraction(seed, F.coalesce(F.col("_id").cast("string"), F.lit("")))
    ranked = running_total(packed.withColumn("_mark", shuffled), F.col("_source"), F.col("_mark"), ["_id"],
                           F.lit(1), "_rank")
    # The middle of each row's share of the line, so that sources of any size interleave.
    middle = (2 * F.col("_rank") - 1) / (2 * F.col("_rank_all"))
    line = ranked.withColumn("_at", middle).drop("_rank", "_rank_all")
    placed = running_total(line, F.lit(None), F.col("_at"), ["_source", "_mark", "_id"], F.lit(1),
                           "_place")
    return (placed
            .withColumn("shard", F.expr(f"cast((_place - 1) * {shards} div _place_all as int)"))
            # A shard starts at place ceil(shard * rows / shards), counted from 0.
            .withColumn("slot", F.expr(
                f"_place - 1 - (shard * _place_all + {shards - 1}) div {shards}"))
            .select("_doc.*", "shard", "slot"))
