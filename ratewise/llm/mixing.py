"""Mix sources to target token weights by entropy balancing.

Every document gets a rate, the expected number of its copies in the mix. Among all rates that
give each source its target of tokens, the chosen ones stay closest (in relative entropy, each
token counting once) to the documents' prior rates. The dual of that problem is convex with one
multiplier for each source, and a document's rate is its prior times the exponential of its
source's multiplier, up to a highest rate. Newton's method finds the multipliers; every step is
one Spark aggregate over the token totals of documents that share a source and a prior.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions.columns import hash_fraction, trim_space
from ratewise.llm.running_totals import running_total
from ratewise.llm.text_batches import SPACE
from ratewise.operators.indexing import global_index
from ratewise.session import checkpoint_root

# Weights of the sources in code point order, repeated as often as needed.
WEIGHTS = (5.0, 2.0, 1.0)


def word_count(text: str) -> Column:
    """Number of words between white space; 0 for null."""
    inner = trim_space(text)
    return F.when(F.length(inner) > 0, F.size(F.split(inner, SPACE))).otherwise(0).cast("long")


def source_targets(sizes: DataFrame, max_repeat: float = 3.0,
                   weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``(source, source_size, target)`` from documents' ``(source, size)``.

    Sources share the total size by weight; a source stops at ``max_repeat`` times its own size,
    and what it cannot take is shared by weight among the others until none is above its limit.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = [F.col("source").asc_nulls_last()]
    wheel = F.array(*[F.lit(float(w)) for w in weights])
    table = (global_index(totals, order, "_i")
             .withColumn("_w", F.get(wheel, (F.col("_i") % len(weights)).cast("int")))
             .withColumn("_most", F.col("source_size") * float(max_repeat)).checkpoint())
    # The share of one unit of weight; each round takes the sources at their limit out.
    share, full = None, F.lit(False)
    while True:
        free = table.agg(F.sum("source_size"), F.sum(F.when(full, F.col("_most"))),
                         F.sum(F.when(~full, F.col("_w")))).first()
        if not free[2]:
            break
        now = (free[0] - (free[1] or 0.0)) / free[2]
        if now == share:
            break
        share, full = now, F.col("_w") * now >= F.col("_most")
    target = F.least(F.col("_most"), F.col("_w") * float(share or 0.0))
    return table.select("source", "source_size", target.alias("target"))


def entropy_rates(cells: DataFrame, targets: DataFrame, max_rate: float = 3.0,
                  tolerance: float = 1e-9, max_steps: int = 60) -> DataFrame:
    """``(source, multiplier)``: the dual solution for token totals ``(source, prior, tokens)``.

    A document's rate is ``min(max_rate, prior * exp(multiplier))``, and the rates give each
    source its target. A Newton step that leaves the interval known to hold the solution is
    replaced by the interval's middle.
    """
    key = ["source_key"]
    state = targets.select(*key, "target", F.lit(0.0).alias("x"), F.lit(-40.0).alias("low"),
                           F.lit(40.0).alias("high")).checkpoint()
    grown = F.col("prior") * F.exp("x")
    for _ in range(max_steps):
        sums = (cells.join(state, key).groupBy(*key, "target", "x", "low", "high")
                .agg(F.sum(F.col("tokens") * F.least(F.lit(max_rate), grown)).alias("have"),
                     F.sum(F.when(grown < max_rate, F.col("tokens") * grown).otherwise(0.0))
                     .alias("slope")))
        gap = F.col("target") - F.col("have")
        step = F.col("x") + F.try_divide(gap, F.col("slope"))
        close = F.abs(gap) <= tolerance * F.col("target")
        moved = (sums.withColumn("close", close)
                 .withColumn("low", F.when(gap > 0, F.col("x")).otherwise(F.col("low")))
                 .withColumn("high", F.when(gap < 0, F.col("x")).otherwise(F.col("high"))))
        inside = (step > F.col("low")) & (step < F.col("high"))
        state = moved.select(*key, "target", "low", "high", "close", F.when(
            F.col("close"), F.col("x")).when(inside, step).otherwise(
                (F.col("low") + F.col("high")) / 2).alias("x")).checkpoint()
        if state.where(~F.col("close")).isEmpty():
            break
    return state.select(*key, F.col("x").alias("multiplier"))


def mix(docs: DataFrame, id_col: str = "doc_id", text: str = "text", source: str = "source",
        prior: str | None = None, max_repeat: int = 3, seed: int = 11) -> DataFrame:
    """``(id, text_key, size, source_size, target, copies)`` for every row of ``docs``.

    Each rate is rounded to whole copies: its whole part, and one more for the documents that come
    first in a seeded order (hash divided by the rate's fraction) and fit into what is left of their
    source's target. More copies of any document follow until none fits. Null is a source like any other; null and empty texts have size 0 and follow their source's rate. The result
    depends only on the rows and the seed.
    """
    checkpoint_root(docs.sparkSession)
    rate_prior = F.col(prior).cast("double") if prior else F.lit(1.0)
    sized = (docs.select(F.col(id_col), F.xxhash64(text).alias("text_key"),
                         F.col(source).cast("string").alias("source"),
                         word_count(text).alias("size"), rate_prior.alias("prior"))
             .withColumn("source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
             .checkpoint())
    targets = (source_targets(sized, max_repeat)
               .withColumn("source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
               .drop("source").checkpoint())
    cells = (sized.groupBy("source_key", "prior").agg(F.sum("size").alias("tokens"))
             .where("tokens > 0").checkpoint())
    rates = entropy_rates(cells, targets.where("source_size > 0"), float(max_repeat))
    # Rates just below a whole number, by rounding errors of the exponential, count as whole.
    rate = F.least(F.lit(float(max_repeat)), F.round(F.col("prior") * F.exp(
        F.coalesce("multiplier", F.lit(0.0))), 9))
    rated = (sized.join(targets, "source_key").join(rates, "source_key", "left")
             .withColumn("rate", rate).withColumn("whole", F.floor("rate"))
             .withColumn("part", F.col("rate") - F.col("whole")).drop("multiplier", "prior"))
    turn = hash_fraction(seed, F.coalesce(F.col(id_col).cast("string"), F.lit("")), "text_key")
    last = F.lit(1 - 2.0 ** -30)
    rated = (rated.withColumn("turn", F.least(turn, last))
             .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    gaps = (rated.groupBy("source_key", "target").agg(F.sum(F.col("whole") * F.col("size")).alias("sure"))
            .select("source_key", (F.col("target") - F.col("sure") + 0.5).alias("gap")))
    order = [id_col, "text_key"]
    rows = rated.where("size > 0").select("row", "source_key", "size", "turn", "part", "whole", *order)
    # Spread over 0 to 1.
    at = F.least(F.col("turn") / (F.col("turn") + F.col("part")), last)
    extra, gaps = _fill(rows.where("part > 0").withColumn("at", at).withColumn("room", F.lit(1)), gaps, order)
    # Texts without words cost nothing and follow their rate.
    free = rated.where("size = 0 and turn < part").select("row", F.lit(1).alias("more"))
    extra = extra.unionByName(free)
    room = F.lit(max_repeat) - F.col("whole") - F.coalesce("more", F.lit(0))
    others = (rows.join(gaps, "source_key").where("size <= gap").drop("gap").join(extra, "row", "left")
              .withColumn("room", room.cast("int")).withColumn("at", F.col("turn")).drop("more"))
    more = extra.unionByName(_fill(others, gaps, order)[0]).groupBy("row").agg(F.sum("more").alias("more"))
    return rated.join(more, "row", "left").select(
        id_col, "text_key", "size", "source_size", "target",
        (F.col("whole") + F.coalesce("more", F.lit(0))).alias("copies"))


def _fill(rows: DataFrame, gaps: DataFrame, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """``(row, more)``, the copies added until no row with ``room`` fits its source's gap, and the gaps left.

    Each pass takes rows in the order of ``at`` up to the first that does not fit. Rows larger than
    the gap that is left can never fit and do not stand in the way of the next pass.
    """
    added = rows.select("row", F.lit(1).alias("more")).limit(0)
    while True:
        fitting = rows.join(gaps, "source_key").where("size <= gap and room > 0")
        lined = running_total(fitting, F.col("source_key"), F.col("at"), order, F.col("size"), "used")
        taken = (F.col("used") <= F.col("gap")).cast("int")
        rows = (lined.withColumn("more", taken).withColumn("room", F.col("room") - taken)
                .select("row", "source_key", "size", "at", "room", "more", *order).checkpoint())
        now = rows.where("more = 1")
        if now.isEmpty():
            return added, gaps
        added = added.unionByName(now.select("row", "more"))
        used = now.groupBy("source_key").agg(F.sum("size").alias("used"))
        gaps = (gaps.join(used, "source_key", "left")
                .select("source_key", (F.col("gap") - F.coalesce("used", F.lit(0))).alias("gap")).checkpoint())
        rows = rows.drop("more")


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                    source: str = "source", **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``mix`` says, with unchanged columns.

    Rows equal in id and text are copies of each other and share their number of copies.
    """
    plan = (mix(docs, id_col, text, source, **options).groupBy(id_col, "text_key")
            .agg(F.sum("copies").cast("int").alias("_copies")).where("_copies > 0")
            .withColumnRenamed(id_col, "_mix_id"))
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"), F.col(id_col).alias("_id"),
                        F.xxhash64(text).alias("_key")).dropDuplicates(["_id", "_key"])
    joined = keyed.join(plan, keyed["_id"].eqNullSafe(plan["_mix_id"]) & (keyed["_key"] == plan["text_key"]))
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("_doc.*")
