"""Explicit alternating-least-squares factor models (Spark ML) on string-id ratings.

String ids are mapped to dense int indices with the distributed frequency index, the model is
fitted on the indices, and factors are mapped back to ids, so callers only see
``(user_id, item_id, rating)`` in and ``(id, features)`` out.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.indexing import frequency_indices
from ratewise.session import checkpoint_root


@dataclass(frozen=True)
class AlsParams:
    rank: int = 32
    regParam: float = 0.02
    maxIter: int = 15
    seed: int = 1
    nonnegative: bool = False
    implicitPrefs: bool = False
    coldStartStrategy: str = "drop"
    checkpointInterval: int = 2
    # Factors depend on the number of blocks, so it does not follow the cluster's size. Raise it
    # for inputs whose blocks would not fit an executor.
    numBlocks: int = 10

    def record(self) -> dict:
        keep = ("rank", "regParam", "maxIter", "implicitPrefs", "coldStartStrategy")
        return {k: v for k, v in asdict(self).items() if k in keep}


@dataclass
class IndexedRatings:
    """Ratings with int indices, plus the maps ``(user_id, user_idx)`` and
    ``(item_id, item_idx)``."""

    ratings: DataFrame
    user_map: DataFrame
    item_map: DataFrame


def index_ratings(ratings: DataFrame, user_map: DataFrame | None = None,
                  item_map: DataFrame | None = None) -> IndexedRatings:
    """Attach dense frequency indices (most frequent id = 0) to users and items.

    Every rating row is kept; a null id gets a null index (such rows cannot be fitted). With the
    maps of an earlier run, ids keep the indices they had there and new ids get none.
    """
    if user_map is not None and item_map is not None:
        indexed = ratings.join(user_map, "user_id", "left").join(item_map, "item_id", "left")
        return IndexedRatings(indexed, user_map, item_map)
    maps = frequency_indices(ratings, {"user": "user_id", "item": "item_id"})
    users = maps.where(F.col("kind") == "user").select(
        F.col("id").alias("user_id"), F.col("idx").cast("int").alias("user_idx"))
    items = maps.where(F.col("kind") == "item").select(
        F.col("id").alias("item_id"), F.col("idx").cast("int").alias("item_idx"))
    indexed = ratings.join(users, "user_id", "left").join(items, "item_id", "left")
    return IndexedRatings(indexed, users, items)


def fit_als(indexed: DataFrame, params: AlsParams = AlsParams()) -> ALSModel:
    """Fit explicit ALS on ``(user_idx, item_idx, rating)``; lineage is checkpointed."""
    checkpoint_root(indexed.sparkSession)
    als = ALS(userCol="user_idx", itemCol="item_idx", ratingCol="rating",
              rank=params.rank, regParam=params.regParam, maxIter=params.maxIter,
              seed=params.seed, nonnegative=params.nonnegative,
              implicitPrefs=params.implicitPrefs, coldStartStrategy=params.coldStartStrategy,
              checkpointInterval=params.checkpointInterval)
    als = als.setNumBlocks(params.numBlocks)
    usable = indexed.where(F.col("user_idx").isNotNull() & F.col("item_idx").isNotNull()
                           & F.col("rating").isNotNull())
    return als.fit(usable.select("user_idx", "item_idx", "rating"))


def user_vectors(model: ALSModel, user_map: DataFrame) -> DataFrame:
    """``(user_id, features)`` of a fitted model."""
    return model.userFactors.join(user_map, model.userFactors["id"] == user_map["user_idx"]) \
        .select("user_id", "features")


def item_vectors(model: ALSModel, item_map: DataFrame) -> DataFrame:
    """``(item_id, features)`` of a fitted model."""
    return model.itemFactors.join(item_map, model.itemFactors["id"] == item_map["item_idx"]) \
        .select("item_id", "features")


def predict(model: ALSModel, indexed: DataFrame) -> DataFrame:
    """Model predictions as ``score`` (cold users/items dropped)."""
    return model.transform(indexed).withColumn("score", F.col("prediction").cast("double"))
