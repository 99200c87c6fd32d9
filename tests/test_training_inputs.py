"""Ratings that cannot be learned from."""

import math

import pytest

from ratewise.plans import training
from ratewise.sources.reviews import current_ratings, training_ratings


def test_nan_ratings_stay_out_of_training(spark, tiny, tmp_path):
    reviews = spark.read.parquet(f"{tiny}/reviews.parquet")
    row = reviews.where("user_id is not null and business_id is not null").first().asDict()
    # A made-up review whose stars are not a number.
    odd = spark.createDataFrame([tuple((row | {"review_id": "nan", "stars": math.nan}).values())], reviews.schema)
    reviews.unionByName(odd).write.parquet(f"{tmp_path}/reviews.parquet")
    both = spark.read.parquet(f"{tmp_path}/reviews.parquet")
    assert current_ratings(both).count() == training_ratings(both).count() + 1
    with_nan = training.train_als_run(spark, str(tmp_path)).drop("rmse").first()
    assert with_nan == training.train_als_run(spark, tiny).drop("rmse").first()
