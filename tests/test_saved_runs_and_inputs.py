"""Saved training runs, rating inputs of either shape, odd times and CSV values."""

import tempfile

import pytest
from pyspark.sql import functions as F

from ratewise.functions import categories_array
from ratewise.operators import sinks
from ratewise.operators.als import AlsParams, user_vectors
from ratewise.plans.movies import parse_event_time
from ratewise.plans.ratings import business_ratings_extract
from ratewise.plans.training import load_run, prepare_training_data, run_training, train_als_run
from ratewise.sources.reviews import current_ratings


def test_training_beats_the_mean_rating(spark, sf001):
    row = train_als_run(spark, sf001).first()
    assert row["rmse"] < row["baseline_rmse"]


def test_users_keep_their_vectors_when_others_leave(spark, tiny):
    ratings = current_ratings(spark.read.parquet(f"{tiny}/reviews.parquet"))
    params = AlsParams(rank=4, maxIter=2, regParam=0.3)
    record = run_training(spark, ratings, "reviews", params, write_recs=False)
    saved = load_run(spark, record["run_dir"])
    assert saved.params.regParam == 0.3 and saved.params.rank == 4
    before = {r["user_id"]: r["features"] for r in user_vectors(saved.model, saved.user_map).collect()}
    fewer = ratings.where(F.crc32(F.col("user_id").cast("binary")) % 3 != 0)
    data = prepare_training_data(fewer, saved=saved)
    left = {r["user_id"] for r in data.train.select("user_id").distinct().collect()}
    after = {r["user_id"]: r["features"]
             for r in user_vectors(saved.model, data.indexed.user_map).collect()}
    assert left and all(after[u] == before[u] for u in left & before.keys())


def test_rating_tables_are_taken_as_they_are(spark):
    folder = tempfile.mkdtemp(prefix="ratewise-shape-")
    rows = spark.createDataFrame([("u", "i", 4.0)], "user_id string, item_id string, rating double")
    rows.write.parquet(f"{folder}/a/reviews.parquet")
    assert business_ratings_extract(spark, f"{folder}/a").collect() == rows.collect()
    rows.drop("rating").write.parquet(f"{folder}/b/reviews.parquet")
    with pytest.raises(ValueError, match="item_id"):
        business_ratings_extract(spark, f"{folder}/b")


def test_times_out_of_range_are_null(spark):
    rows = spark.createDataFrame([("99999999999999",), ("86400",), ("1e3",)], "t string")
    assert [r[0] for r in rows.select(F.unix_micros(parse_event_time("t"))).collect()] == [
        None, 86_400_000_000, None]


def test_csv_values_come_back_as_written(spark):
    path = tempfile.mkdtemp(prefix="ratewise-csv-") + "/out"
    rows = spark.createDataFrame([(1, "two\nlines"), (2, ""), (3, None), (4, 'a "b", c'), (5, " x ")],
                                 "n int, name string")
    sinks.write_csv(rows, path)
    assert sorted(sinks.read_csv(spark, path, rows.schema).collect()) == sorted(rows.collect())


def test_tabs_around_labels_are_stripped(spark):
    row = spark.createDataFrame([("Pizza\t,\t Thai",)], "c string").select(categories_array("c")).first()
    assert row[0] == ["pizza", "thai"]
