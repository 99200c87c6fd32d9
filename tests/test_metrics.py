"""Ranking metrics on a hand-computed fixture (k = 3)."""

import pytest

from ratewise.operators.metrics import mean_metrics, per_user_metrics

RECS = [("A", 1, "i1"), ("A", 2, "i2"), ("A", 3, "i3"), ("B", 1, "i2"), ("C", 1, "i9"),
        ("E", 1, "i1")]
TRUTH = [("A", "i1"), ("A", "i3"), ("B", "i9"), ("C", "i8"), ("C", "i9"), ("D", "i1"),
         ("A", "i1")]


def frames(spark):
    return (spark.createDataFrame(RECS, "user_id string, rank int, item_id string"),
            spark.createDataFrame(TRUTH, "user_id string, item_id string"))


def test_per_user_values(spark):
    recs, truth = frames(spark)
    rows = {r["user_id"]: r for r in per_user_metrics(recs, truth, 3).collect()}
    assert set(rows) == {"A", "B", "C"}
    a, c = rows["A"], rows["C"]
    assert (a["hits"], a["n_recs"], a["n_truth"]) == (2, 3, 2)
    assert a["precision"] == pytest.approx(2 / 3)
    assert a["recall"] == pytest.approx(1.0)
    assert a["ndcg"] == pytest.approx(0.919721, abs=1e-6)
    assert a["ap"] == pytest.approx(0.833333, abs=1e-6)
    assert c["precision"] == pytest.approx(1.0)
    assert c["precision_k"] == pytest.approx(1 / 3)
    assert c["ndcg"] == pytest.approx(0.613147, abs=1e-6)
    assert c["ap"] == pytest.approx(0.5)
    assert rows["B"]["ndcg"] == 0.0


def test_means_over_users_with_both(spark):
    recs, truth = frames(spark)
    m = mean_metrics(per_user_metrics(recs, truth, 3)).first()
    assert m["users"] == 3
    assert m["precision_at_k"] == pytest.approx(0.555556, abs=1e-6)
    assert m["precision_sweep"] == pytest.approx(0.333333, abs=1e-6)
    assert m["recall_at_k"] == pytest.approx(0.5)
    assert m["ndcg_at_k"] == pytest.approx(0.510956, abs=1e-6)
    assert m["map_at_k"] == pytest.approx(0.444444, abs=1e-6)


def test_means_over_users_with_truth(spark):
    recs, truth = frames(spark)
    m = mean_metrics(per_user_metrics(recs, truth, 3, eligible="truth")).first()
    assert m["users"] == 4
    assert m["precision_at_k"] == pytest.approx(0.416667, abs=1e-6)
    assert m["precision_sweep"] == pytest.approx(0.25)
    assert m["recall_at_k"] == pytest.approx(0.375)
    assert m["ndcg_at_k"] == pytest.approx(0.383217, abs=1e-6)
    assert m["map_at_k"] == pytest.approx(0.333333, abs=1e-6)


def test_no_users_gives_zero_means(spark):
    recs, truth = frames(spark)
    m = mean_metrics(per_user_metrics(recs.limit(0), truth, 3)).first()
    assert m["users"] == 0 and m["ndcg_at_k"] == 0.0 and m["precision_at_k"] == 0.0
