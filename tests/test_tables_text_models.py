"""Upsert laws of the current-review table, text jobs, models and approximate counts."""

import os
import tempfile

from pyspark.sql import functions as F

from ratewise.operators.als import AlsParams, fit_als, index_ratings, predict
from ratewise.plans import ratings as rating_jobs
from ratewise.plans.training import als_fit_factors


def test_als_fits_a_planted_low_rank_matrix(spark):
    # Made-up ratings from a rank-2 matrix: the model must beat the global mean.
    users, items = 40, 30
    rows = [(f"u{u}", f"i{i}", float(1 + ((u % 5) * (i % 3) + (u % 2) * (i % 4)) % 5))
            for u in range(users) for i in range(items) if (u * 7 + i * 3) % 4 != 0]
    df = spark.createDataFrame(rows, "user_id string, item_id string, rating double")
    indexed = index_ratings(df)
    model = fit_als(indexed.ratings, AlsParams(rank=4, regParam=0.05, maxIter=15))
    pred = predict(model, indexed.ratings)
    rmse, base = pred.agg(
        F.sqrt(F.avg((F.col("rating") - F.col("score")) ** 2)),
        F.stddev_pop("rating")).first()
    assert rmse < 0.5 * base


def test_factor_fit_is_repeatable_and_beats_the_mean(spark, tiny):
    a = {(r["kind"], r["id"]): r["features"] for r in als_fit_factors(spark, tiny).collect()}
    b = {(r["kind"], r["id"]): r["features"] for r in als_fit_factors(spark, tiny).collect()}
    assert a == b
    users = {k[1]: v for k, v in a.items() if k[0] == "user"}
    items = {k[1]: v for k, v in a.items() if k[0] == "item"}
    rows = rating_jobs.min_activity_filter(spark, tiny).collect()
    mean = sum(r["rating"] for r in rows) / len(rows)
    model_err = sum((r["rating"] - sum(x * y for x, y in zip(users[r["user_id"]],
                                                             items[r["item_id"]]))) ** 2
                    for r in rows)
    mean_err = sum((r["rating"] - mean) ** 2 for r in rows)
    assert model_err < mean_err


def test_approximate_distinct_counts_are_within_ten_percent(spark, sf001):
    got = rating_jobs.approx_distinct_counts(spark, sf001).first()
    reviews = spark.read.parquet(os.path.join(sf001, "reviews.parquet"))
    exact = reviews.agg(F.countDistinct("user_id"), F.countDistinct("business_id"),
                        F.countDistinct("review_id")).first()
    for est, true in zip(got, exact):
        assert abs(est - true) <= 0.1 * true


def test_heavy_hitters_cover_every_frequent_business(spark, sf001):
    got = {r["business_id"]: r["est_cnt"] for r in
           rating_jobs.approx_heavy_hitter_items(spark, sf001).collect()}
    reviews = spark.read.parquet(os.path.join(sf001, "reviews.parquet")).where(
        F.col("business_id").isNotNull())
    n = reviews.count()
    exact = {r[0]: r[1] for r in reviews.groupBy("business_id").count().collect()}
    for b, c in exact.items():
        if c >= 0.01 * n:
            assert b in got
    for b, est in got.items():
        assert exact[b] >= 0.005 * n
        assert exact[b] <= est <= exact[b] + 0.001 * n


def test_training_runs_account_for_every_filtered_row(spark, tiny):
    from ratewise.plans.training import train_als_movie_ratings, train_als_run
    for job in (train_als_movie_ratings, train_als_run):
        row = job(spark, tiny).first()
        assert row["train_rows"] + row["test_rows"] == row["rows"]
        assert abs(row["train_rows"] / row["rows"] - 0.8) <= 0.01
        assert row["rmse"] is not None and row["baseline_rmse"] is not None


def test_sweep_ranks_its_grid(spark, tiny):
    from ratewise.plans.training import als_hyperparameter_sweep
    rows = als_hyperparameter_sweep(spark, tiny).collect()
    assert sorted((r["rank"], r["regParam"]) for r in rows) == sorted(
        (r, g) for r in (8, 12, 16) for g in (0.05, 0.1))
    assert sum(r["best"] for r in rows) == 1
    best = next(r for r in rows if r["best"])
    assert all((best["ndcg_at_k"], best["precision_at_k"]) >= (r["ndcg_at_k"], r["precision_at_k"])
               for r in rows)
    for r in rows:
        for m in ("precision_at_k", "recall_at_k", "ndcg_at_k"):
            assert 0.0 <= r[m] <= 1.0
