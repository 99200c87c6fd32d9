"""Give a frozen bundle vectors for users and businesses it cannot score, without retraining."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions import dot_product
from ratewise.operators import sinks
from ratewise.operators.indexing import global_index
from ratewise.operators.scoring import top_k_by_dot_product
from ratewise.session import run_folder
from ratewise.sources.bundle import load_bundle
from ratewise.sources.reviews import seen_items, training_ratings
from ratewise.sources.tables import read_table

# Task functions of this module travel by value, so executors need only NumPy and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def mean_vector(vectors: DataFrame) -> list[float]:
    """The mean of all ``features``, which have one common length (empty without rows)."""
    first = vectors.select(F.size("features")).first()
    if first is None:
        return []
    return list(vectors.agg(*[F.avg(F.col("features")[i].cast("double"))
                              for i in range(first[0])]).first())


def fit_vectors(ratings: DataFrame, known: DataFrame, mean: list[float], weight: float) -> DataFrame:
    """Least-squares vectors ``(id, features, ratings)`` from ratings of things with known vectors.

    ``ratings``: ``(id, other, rating)``; ``known``: ``(other, features)``. A vector p minimises
    the sum of ``(rating - p.q)^2`` plus ``weight * n * |p - mean|^2``. Spark sums the products of
    vector elements per id, so an id with very many ratings is not gathered in one task; only the
    small system of equations of each id is solved in Python.
    """
    dim = len(mean)
    q = [F.col("features")[i].cast("double") for i in range(dim)]
    rest = F.col("rating") - dot_product("features", F.array(*map(F.lit, mean)))
    rows = ratings.join(known, "other").select("id", rest.alias("rest"),
                                               *[x.alias(f"q{i}") for i, x in enumerate(q)])
    products = [F.sum(F.col(f"q{i}") * F.col(f"q{j}")) for i in range(dim) for j in range(i + 1)]
    sums = rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("ratings"), F.array(*products).alias("products"),
        F.array(*[F.sum(F.col(f"q{i}") * F.col("rest")) for i in range(dim)]).alias("right"))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lower = np.tril_indices(dim)
        for batch in batches:
            n = len(batch)
            left = np.zeros((n, dim, dim))
            values = batch.column("products").flatten().to_numpy().reshape(n, -1)
            left[:, lower[0], lower[1]] = left[:, lower[1], lower[0]] = values
            counts = batch.column("ratings").to_numpy()
            left += weight * counts[:, None, None] * np.eye(dim)
            right = batch.column("right").flatten().to_numpy().reshape(n, dim, 1)
            vectors = np.linalg.solve(left, right)[:, :, 0] + np.array(mean)
            yield pa.record_batch({"id": batch.column("id"), "features": pa.array(list(vectors)),
                                   "ratings": batch.column("ratings")})

    return sums.mapInArrow(solve, "id string, features array<double>, ratings long")


def top_up_bundle(spark: SparkSession, data_dir: str, k: int = 10, weight: float = 0.1,
                  out_dir: str | None = None) -> DataFrame:
    """Top-k unseen businesses for users the bundle could not score, from their ratings.

    Users and businesses without a vector get one from their current ratings of, or by, those that
    have one; known vectors stay as they are. The bundle of old and new ids is written for serving.
    """
    bundle, reviews = load_bundle(spark, data_dir), read_table(spark, data_dir, "reviews")
    ratings = training_ratings(reviews)
    users, items = bundle.users(), bundle.items()

    def missing(column: str, own: DataFrame, other: str, others: DataFrame, index_map: DataFrame,
                factors: DataFrame) -> DataFrame:
        pairs = (ratings.join(own.select(column), column, "left_anti")
                 .select(F.col(column).alias("id"), F.col(other).alias("other"), "rating"))
        found = fit_vectors(pairs, others.withColumnRenamed(other, "other"), mean_vector(own), weight)
        used = index_map.select(F.col(index_map.columns[1]).alias("id")).union(factors.select("id"))
        last = used.agg(F.max("id")).first()[0]
        return global_index(found, [F.col("id").asc()], "idx", start=last + 1)

    new_users = missing("user_id", users, "item_id", items, bundle.user_map, bundle.user_factors)
    new_items = missing("item_id", items, "user_id", users, bundle.item_map, bundle.item_factors)

    def write(folder: str) -> None:
        for kind, new, ids, factors in (("user", new_users, bundle.user_map, bundle.user_factors),
                                        ("item", new_items, bundle.item_map, bundle.item_factors)):
            added = new.select(F.col("id").alias(f"{kind}_id"),
                               F.col("idx").cast("int").alias(f"{kind}_idx"))
            sinks.write_parquet(ids.join(added, f"{kind}_id", "left_anti").unionByName(added),
                                f"{folder}/bundle_{kind}_map.parquet")
            vectors = new.select(F.col("idx").cast("int").alias("id"), "features")
            sinks.write_parquet(factors.withColumn("features", F.col("features").cast("array<double>"))
                                .unionByName(vectors), f"{folder}/{kind}_factors.parquet")

    folder = sinks.add_version(spark, out_dir or run_folder(spark, "topped_up_bundle"), "bundle", write)
    cold = new_users.select(F.col("id").alias("user_id"), "features", "ratings")
    recs = top_k_by_dot_product(cold.drop("ratings"), load_bundle(spark, folder).items(), k,
                                exclude=seen_items(reviews), decimals=6)
    return recs.join(cold.select("user_id", "ratings"), "user_id")
