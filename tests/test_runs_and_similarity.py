"""Serving from the folder of a training run, run options, and similar businesses."""

import numpy as np
import pytest

from ratewise.operators.als import AlsParams, item_vectors, user_vectors
from ratewise.plans import saved_runs
from ratewise.plans.serving import similar_businesses
from ratewise.plans.training import load_run, prepare_training_data, run_training
from ratewise.sources.bundle import load_bundle
from ratewise.sources.reviews import current_ratings

SMALL = AlsParams(rank=4, maxIter=2, regParam=0.3)


@pytest.fixture(scope="module")
def run_dir(spark, tiny):
    ratings = current_ratings(spark.read.parquet(f"{tiny}/reviews.parquet"))
    return run_training(spark, ratings, "reviews", SMALL, write_recs=False)["run_dir"]


def test_a_run_serves_its_predicted_ratings(spark, run_dir):
    run = load_run(spark, run_dir)
    seen = {tuple(r) for r in run.seen.collect()}
    users = {r["user_id"]: r["features"] for r in user_vectors(run.model, run.user_map).collect()}
    items = {r["item_id"]: r["features"] for r in item_vectors(run.model, run.item_map).collect()}
    user = min(users)
    scores = {i: sum(a * b for a, b in zip(users[user], v)) + run.mean for i, v in items.items()
              if (user, i) not in seen}
    best = sorted(scores, key=lambda i: (scores[i], i), reverse=True)[:10]
    # Ids made up for the test: one padded as users type them, one that no run knows.
    cohort = spark.createDataFrame([(f" {user} ",), ("nobody",), ("",), (None,)], "user_id string")
    got = saved_runs.serve_users(spark, run_dir, cohort).orderBy("user_id", "rank").collect()
    served = [r for r in got if r["status"] == "ok"]
    assert [r["item_id"] for r in served] == best
    assert [r["score"] for r in served] == pytest.approx([scores[i] for i in best])
    assert [(r["user_id"], r["status"]) for r in got if r["status"] != "ok"] == [
        ("nobody", "unknown_user")]
    alone = saved_runs.serve_user(spark, run_dir, user).orderBy("rank").collect()
    assert [(r["item_id"], r["score"]) for r in alone] == [(r["item_id"], r["score"]) for r in served]


def test_a_missing_run_is_named(spark, tmp_path):
    with pytest.raises(Exception, match="no-such-run"):
        saved_runs.serve_user(spark, f"{tmp_path}/no-such-run", "u")


def test_a_frozen_run_replaces_the_bundle(spark, run_dir, tmp_path):
    first = saved_runs.freeze_run(spark, run_dir, f"{tmp_path}/bundle")
    second = saved_runs.freeze_run(spark, run_dir, f"{tmp_path}/bundle")
    assert first != second == saved_runs.sinks.latest_version(spark, f"{tmp_path}/bundle")
    run = load_run(spark, run_dir)
    assert load_bundle(spark, second).users().count() == run.model.userFactors.count()


def test_blending_changes_only_the_order(spark, tiny):
    ratings = current_ratings(spark.read.parquet(f"{tiny}/reviews.parquet"), ["review_id"])
    data = prepare_training_data(ratings, row_id="review_id")
    record = run_training(spark, ratings, "reviews", SMALL, write_recs=False, data=data,
                          pop_alphas=(0.0, 5.0))
    data.release()
    plain, blended = record["blends"]
    assert record["split"] == "per_user"
    assert record["counts"]["train_rows"] >= record["counts"]["users"]
    assert plain["ndcg_at_k"] == pytest.approx(record["metrics"]["ndcg_at_k"])
    for metric in ("precision_at_k", "recall_at_k"):
        assert plain[metric] == pytest.approx(blended[metric])


def test_similar_businesses_match_brute_force(spark, tiny):
    rows = [r for r in load_bundle(spark, tiny).items().collect() if any(r["features"])]
    ids = [r["item_id"] for r in rows]
    vectors = np.array([r["features"] for r in rows], dtype=np.float64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = vectors @ vectors.T
    got = {(r["business_id"], r["rank"]): (r["similar_id"], r["similarity"])
           for r in similar_businesses(spark, tiny).collect()}
    assert len(got) == len(ids) * min(10, len(ids) - 1)
    for i, business in enumerate(ids):
        near = sorted(((round(float(cosines[i, j]), 6), other) for j, other in enumerate(ids)
                       if j != i), reverse=True)[:10]
        for rank, (cosine, other) in enumerate(near, 1):
            assert got[business, rank] == (other, pytest.approx(cosine, abs=1e-9))
