"""Connected components of a graph given as links, by repeated shuffles of the link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    Alternates two steps until the links stop changing: every node hands its larger neighbours to
    its smallest neighbour, then its smaller neighbours. Both keep what is connected and leave
    one star around each smallest node after about log(nodes) rounds. Each round is written to the
    checkpoint folder, so a lost executor costs one round at most.
    """
    edges = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a <> b").distinct().checkpoint())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both, F.col("a") < F.col("b"))
        edges = _to_smallest(large, F.lit(True), own=True).checkpoint()
        # Rows and an order-free checksum tell whether the last round changed a link.
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(
        stars.select(F.col("component").alias("node"), "component").distinct())


def _to_smallest(edges: DataFrame, moved, own: bool = False) -> DataFrame:
    """Links every neighbour ``b`` of ``a`` for which ``moved`` holds to the smallest of them all.

    ``own`` links ``a`` itself as well. The result has the larger node in ``a``.
    """
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    out = edges.join(least, "a").where(moved).select(F.col("b").alias("a"), F.col("least").alias("b"))
    if own:
        out = out.unionByName(least.select("a", F.col("least").alias("b")))
    return out.where("a <> b").distinct()
