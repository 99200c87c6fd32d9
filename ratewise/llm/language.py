"""Language identification by nearest centroid over TF-IDF vectors of character trigrams.

Each language is described by several centroids, found by spherical k-means over a sample of its
documents, because one language is written in several ways. A text gets the language of the centroid
with the highest cosine similarity and counts as rejected when even that one is too far away.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.llm.text_batches import add_text_fields

UNKNOWN = "und"
# Trigrams are counted in so many hashed places.
PLACES = 1 << 12
# Bytes of a text counted at a time.
BLOCK = 1 << 22
# ASCII capitals count as small letters; every other ASCII character but letters as a space.
_FOLD = np.array([b if b >= 0x80 or 97 <= b < 123 else b + 32 if 65 <= b < 91 else 32
                  for b in range(256)], np.uint32)


def trigram_counts(text: bytes) -> np.ndarray:
    """Counts of hashed byte trigrams of the letters in a text; runs of other characters count once."""
    total = np.zeros(PLACES, np.float32)
    for start in range(0, max(len(text), 1), BLOCK):
        codes = _FOLD[np.frombuffer(b" " + text[start:start + BLOCK + 2] + b" ", np.uint8)]
        codes = codes[np.r_[True, (codes[1:] != 32) | (codes[:-1] != 32)]]
        if len(codes) > 2:
            mixed = (codes[:-2] * 0x9E3779B1 + codes[1:-1] * 0x85EBCA6B + codes[2:] * 0xC2B2AE35)
            total += np.bincount((mixed ^ (mixed >> 15)) & (PLACES - 1), minlength=PLACES)
    return total


def unit_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Rows of log-scaled counts times ``idf``, with length 1 (or 0 for texts without letters)."""
    weighted = np.log1p(counts) * idf
    length = np.linalg.norm(weighted, axis=1, keepdims=True)
    return weighted / np.where(length > 0, length, 1)


def spherical_k_means(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Up to ``k`` unit centroids; starts from vectors far from one another, so runs agree."""
    centres = vectors[:1]
    while len(centres) < min(k, len(vectors)):
        centres = np.vstack([centres, vectors[np.argmin((vectors @ centres.T).max(axis=1))]])
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == c].sum(axis=0) for c in range(len(centres))])
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = (sums / np.where(length > 0, length, 1))[length[:, 0] > 0]
    return centres


@dataclass
class LanguageModel:
    """Unit centroids (rows), their languages, and the trigrams' inverse document frequencies."""
    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", order: str = "doc_id",
                  per_language: int = 1000, centroids: int = 6) -> LanguageModel:
    """Fits the model on at most ``per_language`` documents of each language.

    The sample holds the documents whose hashed ``order`` column comes first, so runs agree. Only
    inverse document frequencies and centroids reach the driver. Rows without text or language are
    left out.
    """
    known = (labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
             .select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("_text"),
                     F.xxhash64(order).alias("_at")))
    # Where each language's sample ends is found without moving texts: one row for each language.
    place = Window.partitionBy("lang").orderBy("_at")
    ends = (known.select("lang", "_at", F.row_number().over(place).alias("_n"))
            .where(F.col("_n") <= per_language).groupBy("lang").agg(F.max("_at").alias("_end")))
    sample = known.join(F.broadcast(ends), "lang").where(F.col("_at") <= F.col("_end"))
    counted = add_text_fields(sample, "_text", "counts array<float>", lambda: lambda texts: {
        "counts": [trigram_counts(t) for t in texts]}, keep=["lang"]).checkpoint()

    def seen(frames):
        total, n = np.zeros(PLACES), 0
        for frame in frames:
            counts = np.stack(frame["counts"]) if len(frame) else np.zeros((0, PLACES))
            total, n = total + (counts > 0).sum(axis=0), n + len(frame)
        yield pd.DataFrame({"n": [n], "seen": [total]})

    parts = counted.select("counts").mapInPandas(seen, "n long, seen array<double>")
    documents = parts.agg(F.sum("n")).first()[0] or 0
    with_place = (parts.select(F.posexplode("seen").alias("place", "seen"))
                  .groupBy("place").agg(F.sum("seen").alias("seen")).collect())
    document_count = np.zeros(PLACES)
    for row in with_place:
        document_count[row["place"]] = row["seen"]
    idf = np.log((1 + documents) / (1 + document_count)).astype(np.float32) + 1

    def cluster(frame: pd.DataFrame) -> pd.DataFrame:
        vectors = unit_vectors(np.stack(frame["counts"]), idf)
        found = spherical_k_means(vectors[np.lexsort(vectors.T[:8])], centroids)
        return pd.DataFrame({"lang": frame["lang"].iloc[0], "centre": list(found)})

    rows = (counted.groupBy("lang").applyInPandas(cluster, "lang string, centre array<float>")
            .toPandas().sort_values("lang", kind="stable"))
    centres = np.stack(rows["centre"]) if len(rows) else np.zeros((0, PLACES))
    return LanguageModel(rows["lang"].tolist(), centres.astype(np.float32), idf)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text",
                       keep: list[str] | None = None, least_similarity: float = 0.25) -> DataFrame:
    """``docs`` with ``lang_pred``, ``similarity`` (0 to 1) and ``rejected``.

    ``rejected`` marks texts less similar than ``least_similarity`` to every centroid; they still
    carry the nearest language. Null, empty and letterless texts are rejected as ``und`` with 0.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((model.languages, model.centroids.T.copy(), model.idf))

    def make():
        languages, centres, idf = shared.value

        def measure(texts: list[bytes]) -> dict[str, list]:
            names, scores = [], []
            for start in range(0, len(texts), 256):
                part = texts[start:start + 256]
                vectors = unit_vectors(np.stack([trigram_counts(t) for t in part]), idf)
                near = vectors @ centres if languages else np.zeros((len(part), 1))
                best = near.argmax(axis=1)
                names += [languages[b] if languages else UNKNOWN for b in best]
                scores += np.clip(near.max(axis=1), 0, 1).tolist()
            return {"lang_pred": names, "similarity": scores}
        return measure

    columns = [c for c in (docs.columns if keep is None else keep)
               if c.lower() not in ("lang_pred", "similarity", "rejected")]
    marked = docs.select(*[F.col(f"`{c}`") for c in columns], F.col(text).alias("_text"),
                         F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("_letter"))
    read = add_text_fields(marked, "_text", "lang_pred string, similarity double", make,
                           keep=[*columns, "_letter"])
    known = F.col("_letter")
    return read.select(
        *[F.col(f"`{c}`") for c in columns],
        F.when(known, F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(known, F.col("similarity")).otherwise(0.0).alias("similarity"),
        (~known | (F.col("similarity") < least_similarity)).alias("rejected"))
