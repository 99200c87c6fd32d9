"""Varied lists, intervals for the difference of two lists, and distinct counts from summaries."""

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.operators.distinct_counts import daily_summaries, distinct_members
from ratewise.operators.resampling import mean_differences
from ratewise.plans import evaluation, reports, serving


def slow_picks(vector, items, seen, k):
    left = {i: sum(a * b for a, b in zip(vector, v)) for i, (v, _) in items.items() if i not in seen}
    picks = []
    while left and len(picks) < k:
        def value(item):
            words = set(items[item][1] or [])
            alike = [len(words & set(items[p][1] or [])) / len(words | set(items[p][1] or []))
                     for p, _ in picks if words and items[p][1]]
            return left[item] - max(alike, default=0), item
        best = max(left, key=value)
        picks.append((best, left.pop(best)))
    return picks


def test_varied_lists_open_with_the_best_business(spark, tiny):
    varied = serving.varied_recommendations(spark, tiny)
    best = serving.batch_score_all_users(spark, tiny)
    assert varied.where("rank = 1").exceptAll(best.where("rank = 1")).count() == 0
    assert varied.count() == best.count()


def test_intervals_repeat_and_match_the_normal_one(spark):
    rng = np.random.default_rng(1)
    values = [(str(i), float(a), float(b)) for i, (a, b) in enumerate(rng.gamma(2.0, 1.0, (3000, 2)))]
    df = spark.createDataFrame(values, "id string, a double, b double")
    row = mean_differences(df, "id", {"x": ("a", "b")})[0]
    difference = np.array([a - b for _, a, b in values])
    error = difference.std() / 3000 ** 0.5
    assert row[3] == pytest.approx(difference.mean(), abs=1e-9) and row[6] == 3000
    assert row[4] == pytest.approx(difference.mean() - 1.96 * error, abs=0.15 * error)
    assert row[5] == pytest.approx(difference.mean() + 1.96 * error, abs=0.15 * error)
    assert mean_differences(df.repartition(7), "id", {"x": ("a", "b")})[0] == row
    assert mean_differences(df.limit(0), "id", {"x": ("a", "b")}) == [("x", None, None, None, None, None, 0)]


def test_the_model_has_its_plain_metrics(spark, sf001):
    rows = {r["metric"]: r for r in evaluation.model_versus_popularity(spark, sf001).collect()}
    plain = evaluation.bundle_ranking_evaluation(spark, sf001).first()
    assert set(rows) == {"precision", "recall", "ndcg", "map", "rare_recall"}
    for metric, column in (("precision", "precision_at_k"), ("recall", "recall_at_k"), ("ndcg", "ndcg_at_k"),
                           ("map", "map_at_k")):
        assert rows[metric]["model"] == pytest.approx(plain[column], abs=1e-9)
        assert rows[metric]["low"] <= rows[metric]["difference"] <= rows[metric]["high"]
        assert rows[metric]["users"] == plain["users"]


def test_recall_weighted_by_rarity(spark):
    recs = spark.createDataFrame([("u", 1, "a"), ("u", 2, "c")], "user_id string, rank int, item_id string")
    truth = spark.createDataFrame([("u", "a", 0.1), ("u", "b", 0.3), ("v", "a", 0.1)],
                                  "user_id string, item_id string, weight double")
    assert {r[0]: r[1] for r in evaluation.weighted_recall(recs, truth).collect()} == {
        "u": pytest.approx(0.25), "v": 0.0}


def test_active_reviewers_are_close_to_the_exact_number(spark, sf001, tmp_path):
    got = {(r[0], r[1]): r[2] for r in reports.active_reviewers_by_city(
        spark, sf001, out_dir=f"{tmp_path}/daily").collect()}
    reviews, shops = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("reviews", "businesses"))
    rows = (reviews.join(shops, "business_id").where("user_id is not null and city is not null")
            .select(F.lower(F.trim("city")), F.to_date("review_date"), "user_id").collect())
    last = reviews.agg(F.to_date(F.max("review_date"))).first()[0]
    exact = defaultdict(set)
    for city, day, user in rows:
        for ahead in range(12):
            month = day.year * 12 + day.month - 1 + ahead
            if month <= last.year * 12 + last.month - 1:
                exact[city, dt.date(month // 12, month % 12 + 1, 1)].add(user)
    assert set(got) == set(exact)
    assert all(abs(got[key] - len(users)) <= max(1, 0.05 * len(users)) for key, users in exact.items())


def test_large_sketches_do_not_depend_on_the_order_of_rows(spark):
    events = spark.range(200_000).select(F.lit("c").alias("city"), F.concat(F.lit("u"), F.col("id") % 60_000)
                                         .alias("who"), (F.col("id") % 5).cast("int").alias("day"))
    counts = []
    for parts in (1, 7):
        days = daily_summaries(events.repartition(parts, "who"), "city", "who", "day")
        counts.append(distinct_members(days, ["city"]).first()[1])
    assert counts[0] == counts[1] == pytest.approx(60_000, rel=0.05)
