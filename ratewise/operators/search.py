"""A stored word index over texts, and keywords of groups of texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions import word_tokens
from ratewise.operators import sinks
from ratewise.operators.ranking import top_k_per_group

# Weight of repeated words, and how far long texts are marked down (the usual BM25 values).
REPEATS, LENGTH = 1.2, 0.75


def write_index(texts: DataFrame, key: str, text: str, path: str, keep: list[str] | None = None) -> str:
    """Index ``texts``, one row per ``key``, by word under ``path``; searches return the columns of ``keep`` as well.

    ``words`` holds one row per text and word, sorted by word and text over all files: a very common word
    is spread over several, and a search skips the files and row groups without its words. ``terms``
    holds each word's number of texts, ``totals`` the number of texts and of words in all.
    """
    spark = texts.sparkSession
    tokens = texts.select(key, *(keep or []), word_tokens(text).alias("tokens"))
    sized = tokens.withColumn("length", F.size("tokens"))
    words = sized.select(key, *(keep or []), "length", F.sort_array("tokens").alias("tokens"))
    # Equal words are neighbours now; each run of them is one word of the text.
    starts = F.filter(F.sequence(F.lit(0), F.col("length") - 1), lambda i: (i == 0) | (
        F.get("tokens", i) != F.get("tokens", i - 1)))
    words = words.where(F.col("length") > 0).withColumn("starts", starts)
    runs = F.transform("starts", lambda start, i: F.struct(
        F.get("tokens", start).alias("term"),
        (F.coalesce(F.get("starts", i + 1), F.col("length")) - start).cast("long").alias("times")))
    words = words.select(key, *(keep or []), "length", F.inline(runs))
    sinks.write_parquet(words.orderBy("term", key), f"{path}/words")
    stored = spark.read.parquet(f"{path}/words")
    sinks.write_parquet(stored.groupBy("term").agg(F.count(F.lit(1)).alias("texts")).orderBy("term"),
                        f"{path}/terms")
    sinks.write_parquet(sized.agg(F.count(F.lit(1)).alias("texts"), F.sum("length").alias("length")),
                        f"{path}/totals")
    return path


def search(spark: SparkSession, path: str, phrases: list[str], k: int = 10, key: str = "review_id") -> DataFrame:
    """The ``k`` most relevant texts for each phrase: ``(phrase, rank, key, kept columns, score)``.

    Relevance is BM25 over the phrase's distinct words, rounded to 6 decimals; ties go to the greater
    key. Only the index is read, and of it only the phrases' words.
    """
    asked = (spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string")
             .select("phrase", F.explode(F.array_distinct(word_tokens("phrase"))).alias("term")))
    # As many words as the caller typed, so this list is small.
    looked_up = [r[0] for r in asked.select("term").distinct().collect()]
    n, length = spark.read.parquet(f"{path}/totals").first()

    def read(table: str) -> DataFrame:
        return spark.read.parquet(f"{path}/{table}").where(F.col("term").isin(looked_up))

    rarity = F.log1p((n - F.col("texts") + 0.5) / (F.col("texts") + 0.5))
    weights = asked.join(read("terms"), "term").select("phrase", "term", rarity.alias("rarity"))
    damping = REPEATS * (1 - LENGTH + LENGTH * F.col("length") / F.lit((length or 1) / max(n, 1)))
    found = read("words")
    kept = [c for c in found.columns if c not in (key, "length", "term", "times")]
    scored = (found.join(F.broadcast(weights), "term").groupBy("phrase", key, *kept)
              .agg(F.round(F.sum(F.col("rarity") * F.col("times") * (REPEATS + 1) / (F.col("times") + damping)), 6)
                   .alias("score")))
    best = top_k_per_group(scored, k, "phrase", [F.col("score").desc(), F.col(key).desc()])
    return best.select("phrase", "rank", key, *kept, "score")


def telling_words(texts: DataFrame, group: str, text: str, k: int = 10, least: int = 2) -> DataFrame:
    """``(group, rank, term, mentions, score)``: words that a group's texts hold more often than others.

    The score is mentions * ln(share of the group's texts with the word / share of all texts). Words in
    fewer than ``least`` of the group's texts and those without a positive score are left out; repeats
    within a text count once, and texts without a group not at all.
    """
    rows = (texts.where(F.col(group).isNotNull())
            .select(group, F.array_distinct(word_tokens(text)).alias("tokens")).checkpoint())
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = sizes.agg(F.sum("n")).first()[0] or 0
    mentions = (rows.select(group, F.explode("tokens").alias("term")).groupBy(group, "term")
                .agg(F.count(F.lit(1)).alias("mentions")).checkpoint())
    everywhere = mentions.groupBy("term").agg(F.sum("mentions").alias("_all")).checkpoint()
    score = F.round(F.col("mentions") * F.log(F.col("mentions") * F.lit(total) / (F.col("n") * F.col("_all"))), 6)
    scored = (mentions.where(F.col("mentions") >= least).join(everywhere, "term").join(sizes, group)
              .withColumn("score", score).where(F.col("score") > 0))
    best = top_k_per_group(scored, k, group, [F.col("score").desc(), F.col("term").asc()])
    return best.select(group, "rank", "term", "mentions", "score")
