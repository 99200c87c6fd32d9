"""Edge cases: empty inputs, ties between numeric-looking ids, limits and missing metadata."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from ratewise.operators.cleaning import min_activity
from ratewise.operators.metrics import mean_metrics, per_user_metrics
from ratewise.operators.popularity import popular_unseen
from ratewise.operators.scoring import top_k_by_dot_product
from ratewise.plans import serving
from ratewise.sources.bundle import load_bundle


def test_empty_inputs_give_empty_results(spark):
    users = spark.createDataFrame([], "user_id string, features array<float>")
    items = spark.createDataFrame([("i1", [1.0])], "item_id string, features array<float>")
    assert top_k_by_dot_product(users, items, 10).count() == 0
    assert top_k_by_dot_product(users, items, 10, few_users=True).count() == 0
    nobody = spark.createDataFrame([("u1", [1.0])], "user_id string, features array<float>")
    no_items = spark.createDataFrame([], "item_id string, features array<float>")
    assert top_k_by_dot_product(nobody, no_items, 10).count() == 0
    pop = spark.createDataFrame([], "item_id string, cnt long")
    seen = spark.createDataFrame([], "user_id string, item_id string")
    assert popular_unseen(spark.createDataFrame([("u1",)], "user_id string"), pop, seen).count() == 0
    recs = spark.createDataFrame([], "user_id string, rank int, item_id string")
    m = mean_metrics(per_user_metrics(recs, seen, 10)).first()
    assert m["users"] == 0 and m["map_at_k"] == 0.0


def test_ties_order_ids_as_strings(spark):
    # Equal scores: "9" sorts after "10" as a string, so it ranks first (ids descending).
    users = spark.createDataFrame([("u", [1.0])], "user_id string, features array<float>")
    items = spark.createDataFrame([("10", [2.0]), ("9", [2.0]), ("100", [2.0]), ("8", [1.0])],
                                  "item_id string, features array<float>")
    got = [r["item_id"] for r in top_k_by_dot_product(users, items, 3).orderBy("rank").collect()]
    assert got == ["9", "100", "10"]
    pop = spark.createDataFrame([("10", 5), ("9", 5), ("100", 5)], "item_id string, cnt long")
    seen = spark.createDataFrame([], "user_id string, item_id string")
    got = [r["item_id"] for r in popular_unseen(spark.createDataFrame([("u",)], "user_id string"),
                                                pop, seen, 2).orderBy("rank").collect()]
    assert got == ["9", "100"]


def test_activity_limit_is_inclusive(spark):
    rows = [("at", f"i{i}", 4.0) for i in range(5)] + [("below", f"i{i}", 4.0) for i in range(4)]
    df = spark.createDataFrame(rows, "user_id string, item_id string, rating double")
    kept = {r["user_id"] for r in min_activity(df, 5).collect()}
    assert kept == {"at"}


def test_city_filter_needs_a_city_column(spark, tiny):
    bundle = load_bundle(spark, tiny)
    reviews = spark.read.parquet(os.path.join(tiny, "reviews.parquet"))
    meta = spark.read.parquet(os.path.join(tiny, "businesses.parquet")).drop("city") \
        .withColumnRenamed("business_id", "item_id")
    with pytest.raises(ValueError, match="city"):
        serving.filtered_recommendations(bundle, reviews, meta, city="Port Alder")


def test_export_without_business_metadata(spark, tiny):
    # A copy of the small tables without the businesses table.
    copy = tempfile.mkdtemp(prefix="ratewise-nometa-")
    for name in ("reviews", "bundle_user_map", "bundle_item_map", "user_factors", "item_factors"):
        source = os.path.join(tiny, f"{name}.parquet")
        target = os.path.join(copy, f"{name}.parquet")
        if os.path.isdir(source):
            shutil.copytree(source, target)
        else:
            shutil.copy(source, target)
    with pytest.warns(UserWarning):
        out = serving.enriched_batch_export(spark, copy)
    assert out.columns == ["user_id", "business_id", "pred", "rank"]
    assert out.count() == serving.batch_score_all_users(spark, tiny).count()
    assert out.where(F.col("rank") > 10).count() == 0


def test_table_profile_follows_the_schema(spark):
    from ratewise.operators.cleaning import table_profile
    df = spark.createDataFrame([("u1", "i1", 4.0), ("u1", "i2", 3.0), ("u2", "i1", None)],
                               "userId string, movieId string, rating double")
    summary, sample = table_profile(df, user_col="userId", item_col="movieId", sample_rows=2)
    row = summary.first()
    assert (row["rows"], row["users"], row["items"]) == (3, 2, 2)
    assert row["columns"] == ["userId", "movieId", "rating"]
    assert sample.count() == 2
    bare, _ = table_profile(df, user_col="user_id")
    assert bare.columns == ["rows", "columns"]
