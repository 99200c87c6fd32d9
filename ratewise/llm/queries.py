"""Jobs over a data folder that apply the corpus operators to whole tables.

Each takes ``(spark, data_dir)`` and returns one row for each row of its table, with the numbers and
digests that make results of two runs or two systems easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.collocations import collocations
from ratewise.llm.decontamination import find_leaks, leaked_words
from ratewise.llm.language import fit_languages, identify_languages
from ratewise.llm.main_text import extract_main_text
from ratewise.llm.mixing import mix
from ratewise.llm.near_duplicates import near_duplicate_groups
from ratewise.llm.personal_data import personal_data
from ratewise.llm.quality import fit_label_model, quality_metrics
from ratewise.llm.secrets import secret_spans
from ratewise.llm.sharding import interleave
from ratewise.llm.suffix_tree import add_rare, fit_suffix_tree, score_common
from ratewise.llm.url_filter import judge_urls
from ratewise.llm.word_frequencies import count_tokens, unigram_scores
from ratewise.session import checkpoint_root
from ratewise.sources.tables import read_table

SHARDS = 40


def _fold(id_col: str, folds: int) -> Column:
    """A row's fold, from a checksum of its id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined in the order given."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _of(spans: str, kinds: tuple[str, ...]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near-duplicates (4 words, 4 bits)."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle=4, distance=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         "component_id")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return (extract_main_text(pages, keep=["page_id", "url"])
            .withColumn("n_chars", F.length("text").cast("long")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 40 shards of equal row counts and equal mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return interleave(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from three quarters of the labelled documents."""
    checkpoint_root(spark)
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", _fold("doc_id", 4) == 2)
    model = fit_languages(docs.where(~F.col("held_out")))
    return identify_languages(docs, model, keep=["doc_id", "held_out"]).select(
        "doc_id", "held_out", "lang_pred", F.col("similarity").alias("score"), "rejected")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document inside passages of benchmark items, and the items concerned."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_leaks(docs, read_table(spark, data_dir, "benchmark"), window=10, keep=["doc_id"])
    n_hit = leaked_words()
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"),
                        F.size("leak_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("leak_items", ","), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix with fixed source weights takes."""
    return mix(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    checkpoint_root(spark)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    metrics = quality_metrics(docs, keep=["doc_id"]).checkpoint()
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    quality = fit_label_model(metrics).probability()
    return metrics.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                          "n_repeat_words", failed.alias("base_failed"),
                          (~failed & (quality >= 0.5)).alias("kept"), quality.alias("quality"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and a digest of all spans."""
    sure, kinds = ("email", "ip", "card", "phone"), ("email", "ip", "card", "phone", "iban", "ssn")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data(docs, keep=["doc_id"])
    return found.select("doc_id", *[_count("personal_data", k).alias(f"n_{k}") for k in sure],
                        F.sha2(_listed(_of("personal_data", sure)), 256).alias("base_sha256"),
                        _listed(F.col("personal_data")).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind and a digest of all spans."""
    base = ("assign", "access", "hex")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = secret_spans(docs, keep=["doc_id"])
    return found.select("doc_id", *[_count("secrets", k).alias(f"n_{k}") for k in base],
                        F.sha2(_listed(_of("secrets", base)), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log probability under a suffix tree and under word frequencies.

    Both are learned from six sevenths of the documents.
    """
    checkpoint_root(spark)
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", (_fold("doc_id", 7) == 2).alias("held_out"))
    training = docs.where(~F.col("held_out"))
    model = fit_suffix_tree(training)
    counts = count_tokens(training).checkpoint()
    scored = unigram_scores(score_common(docs, model), counts,
                            keep=["doc_id", "held_out", "log10_probability", "rare_runs"])
    return add_rare(scored, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens",
        F.col("unigram_score").alias("base_score"), F.col("log10_probability").alias("score"))


def language_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 most telling phrases of two or three words of each language."""
    checkpoint_root(spark)
    return collocations(read_table(spark, data_dir, "documents").select("lang", "text"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the address of each page is allowed.

    A page counts as labelled if the document with its id is: bad if that is toxic or of low quality.
    """
    checkpoint_root(spark)
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_table(spark, data_dir, "labels").select(
        F.col("doc_id").alias("page_id"), ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad"))
    judged = judge_urls(pages.join(labels, "page_id", "left"), F.col("bad"))
    return judged.select("page_id", "host", "path", "rule", "verdict")
