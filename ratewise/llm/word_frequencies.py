"""Word counts of a corpus, and each text's log probability under them (add-one smoothing)."""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.text_batches import add_text_fields

END = b"\n"


def tokens(text: bytes) -> list[bytes]:
    """The words (A-Z lower-cased) and one end token."""
    return [*text.lower().split(), END]


def count_tokens(docs: DataFrame, text: str = "text", held: int = 250_000) -> DataFrame:
    """``(token, n)`` over all texts; a task holds at most about ``held`` distinct tokens at a time."""
    def count(batches):
        found: Counter[bytes] = Counter()
        for batch in batches:
            for value in batch["_text"]:
                found.update(tokens(bytes(value)))
                if len(found) > held:
                    yield pd.DataFrame({"token": list(found), "n": list(found.values())})
                    found.clear()
        if found:
            yield pd.DataFrame({"token": list(found), "n": list(found.values())})

    texts = docs.select(F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary").alias("_text"))
    return texts.mapInPandas(count, "token binary, n long").groupBy("token").agg(F.sum("n").alias("n"))


def unigram_scores(docs: DataFrame, counts: DataFrame, text: str = "text", keep: list[str] | None = None,
                   common_share: float = 2e-6) -> DataFrame:
    """``docs`` with ``n_tokens``, ``n_known``, ``train_tokens`` and ``unigram_score``.

    The score is the sum of log10((c + 1) / (N + V + 1)) over a text's tokens, with the token's count
    c, all N tokens and V distinct ones in ``counts``. Tokens that make up at least
    ``common_share`` of all, at most ``1 / common_share`` of them, are sent to every task; each
    text's other tokens are looked up by a join.
    """
    all_tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    common = counts.where(F.col("n") >= common_share * all_tokens).toPandas()
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(
        {bytes(t): math.log10(n + 1) for t, n in zip(common["token"], common["n"])})

    def make():
        known = shared.value

        def measure(texts: list[bytes]) -> dict[str, list]:
            out: dict[str, list] = {"n_tokens": [], "n_known": [], "unigram_score": [], "rare": []}
            for text in texts:
                words = tokens(text)
                logs = list(map(known.get, words))
                rare = Counter([w for w, x in zip(words, logs) if x is None]) if None in logs else {}
                found = [x for x in logs if x is not None] if rare else logs
                out["n_tokens"].append(len(words))
                out["n_known"].append(len(found))
                out["unigram_score"].append(math.fsum(found))
                out["rare"].append([{"token": t, "times": n} for t, n in rare.items()])
            return out
        return measure

    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in (
        "n_tokens", "n_known", "train_tokens", "unigram_score")]
    read = (add_text_fields(
        docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_doc"),
                    F.col(text).alias("_text")), "_text",
        "n_tokens long, n_known long, unigram_score double, rare array<struct<token:binary,times:long>>",
        make, keep=["_doc"]).withColumn("_row", F.monotonically_increasing_id()).checkpoint())
    looked_up = (read.select("_row", F.inline("rare")).join(counts, "token").groupBy("_row")
                 .agg(F.sum("times").alias("_more"),
                      F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("_sum")))
    even = F.log10(F.lit(float(all_tokens + distinct + 1)))
    return read.drop("rare").join(looked_up, "_row", "left").select(
        "_doc.*", "n_tokens", (F.col("n_known") + F.coalesce("_more", F.lit(0))).alias("n_known"),
        F.lit(all_tokens).cast("long").alias("train_tokens"),
        (F.col("unigram_score") + F.coalesce("_sum", F.lit(0.0)) - F.col("n_tokens") * even)
        .alias("unigram_score"))
