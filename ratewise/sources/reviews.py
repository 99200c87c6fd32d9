"""Review input: versioned review rows to current reviews and explicit ratings.

Reviews are delivered as versions: the same ``review_id`` can arrive again later with new
stars or text, and some deliveries are exact copies. The *current* review is the version with
the greatest ``loaded_at``. Ratings are derived from current reviews only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REVIEW_COLUMNS = ["review_id", "user_id", "business_id", "stars", "useful",
                  "review_date", "loaded_at", "text_norm"]


def current_reviews(reviews: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``review_id``: its version with the greatest ``loaded_at``.

    Only ``columns`` (plus the key and ``loaded_at``) travel through the shuffle, so callers
    that do not need the review text never read or move it. The reduction is an aggregate
    keyed by review id, so copies collapse map-side before the shuffle.
    """
    wanted = [c for c in (columns or reviews.columns) if c not in ("review_id", "loaded_at")]
    payload = F.struct(*[F.col(c) for c in ["loaded_at", *wanted]])
    latest = (reviews.groupBy("review_id")
              .agg(F.max_by(payload, F.col("loaded_at")).alias("_v")))
    return latest.select("review_id", *[F.col(f"_v.{c}").alias(c) for c in ["loaded_at", *wanted]])


def current_ratings(reviews: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Explicit ratings from current reviews: ``user_id, item_id, rating`` (+ ``extra``).

    The latest version is chosen first and then dropped if its user, business or stars is
    null, so an edit that blanks a field removes the rating. Ids are kept exactly as stored.
    """
    extra = list(extra or [])
    cur = current_reviews(reviews, ["user_id", "business_id", "stars", *extra])
    cur = cur.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull()
                    & F.col("stars").isNotNull())
    return cur.select(F.col("user_id"), F.col("business_id").alias("item_id"),
                      F.col("stars").cast("double").alias("rating"), *extra)


def training_ratings(reviews: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Current ratings that a model or an average can use: those that are a number (not NaN)."""
    return current_ratings(reviews, extra).where(~F.isnan("rating"))


# Accepted rating inputs: their user, item and rating columns, first match wins.
RATING_SHAPES = (("user_id", "business_id", "stars"), ("user_id", "item_id", "rating"))


def rating_columns(df: DataFrame) -> tuple[str, str, str]:
    """The columns of ``df`` that hold user, item and rating; an error lists unknown columns."""
    for shape in RATING_SHAPES:
        if not set(shape).difference(df.columns):
            return shape
    wanted = " or ".join(f"({', '.join(shape)})" for shape in RATING_SHAPES)
    raise ValueError(f"unsupported rating input: expected columns {wanted}; "
                     f"found {sorted(df.columns)}")


def to_rating_shape(df: DataFrame) -> DataFrame:
    """Any accepted rating input as ``(user_id, item_id, rating)``."""
    user, item, rating = rating_columns(df)
    return df.select(F.col(user).cast("string").alias("user_id"),
                     F.col(item).cast("string").alias("item_id"),
                     F.col(rating).cast("double").alias("rating"))


def seen_pairs(reviews: DataFrame) -> DataFrame:
    """Distinct ``(user_id, business_id)`` of any review row with both ids, with row counts."""
    return (reviews.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
            .groupBy("user_id", "business_id").agg(F.count(F.lit(1)).alias("n_rows")))


def seen_items(reviews: DataFrame) -> DataFrame:
    """Seen pairs in the canonical exclusion shape ``(user_id, item_id)``."""
    return (reviews.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
            .select("user_id", F.col("business_id").alias("item_id")).distinct())
