"""Readers of uploaded and legacy files: CSV fallbacks, uploads and tolerant JSON records."""

import json
import os
import tempfile

import pytest

from ratewise.plans.registry import flatten_records, read_metrics_json
from ratewise.sources.bundle import read_map_dir
from ratewise.sources.tables import read_optional_table, read_seen_upload


def scratch() -> str:
    return tempfile.mkdtemp(prefix="ratewise-readers-")


def write(path: str, text: str, encoding: str = "utf-8") -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding=encoding) as f:
        f.write(text)
    return path


def test_map_folder_falls_back_to_csv(spark):
    root = scratch()
    write(f"{root}/items/map_item.csv", "business_id,itemIndex\nb1,0\nb2,1\nb1,0\n")
    got = sorted(tuple(r) for r in read_map_dir(spark, f"{root}/items", "item").collect())
    assert got == [("b1", 0), ("b2", 1)]
    with pytest.raises(FileNotFoundError):
        read_map_dir(spark, f"{root}/nothing", "user")


def test_seen_upload_requires_its_columns(spark):
    root = scratch()
    write(f"{root}/seen.csv", "user_id, item_id\nu1,i1\nu1,i1\nu2,i9\n")
    assert read_seen_upload(spark, f"{root}/seen.csv").count() == 2
    write(f"{root}/bad.csv", "user,item\nu1,i1\n")
    with pytest.raises(ValueError, match="item_id"):
        read_seen_upload(spark, f"{root}/bad.csv")


def test_missing_optional_table_is_skipped(spark):
    with pytest.warns(UserWarning):
        assert read_optional_table(spark, scratch(), "businesses") is None


def test_metrics_records_with_bom_and_missing_keys(spark):
    root = scratch()
    full = {"ts": "20240101_000000", "run_dir": "runs/a", "k": 10, "pos_thresh": 3.5,
            "metrics": {"precision_at_k": 0.2, "recall_at_k": 0.1, "ndcg_at_k": 0.3},
            "als_hparams": {"rank": 8, "regParam": 0.1, "maxIter": 10},
            "counts": {"users": 5}}
    write(f"{root}/runs/a/metrics.json", "﻿" + json.dumps(full, indent=2))
    write(f"{root}/runs/b/metrics.json", json.dumps({"run_dir": "runs/b", "rmse": 0.41}, indent=2))
    reg = flatten_records(read_metrics_json(spark, f"{root}/runs/*/metrics.json"))
    rows = {r["run_dir"]: r for r in reg.collect()}
    assert rows["runs/a"]["ndcg_at_k"] == 0.3 and rows["runs/a"]["rank"] == 8
    assert rows["runs/a"]["has_ranking"] and not rows["runs/b"]["has_ranking"]
    assert rows["runs/b"]["rmse"] == 0.41 and rows["runs/b"]["precision_at_k"] is None
    assert rows["runs/a"]["source_file"].endswith("runs/a/metrics.json")


def test_one_user_documents(spark, tiny):
    from ratewise.plans import serving
    bundle, reviews = serving._inputs(spark, tiny)
    user = serving.default_user(bundle)
    recs = serving.recommend_for_user(bundle, reviews, user, 5)
    root = scratch()
    serving.write_user_document(recs, user, 5, f"{root}/doc", "json")
    doc = json.loads(spark.read.text(f"{root}/doc").first()[0])
    assert doc["user_id"] == user and doc["k"] == 5
    assert [i["item_id"] for i in doc["items"]] == [r["item_id"] for r in recs.orderBy("rank").collect()]
    serving.write_user_document(recs, user, 5, f"{root}/csv", "csv")
    lines = spark.read.option("header", True).csv(f"{root}/csv").collect()
    assert len(lines) == len(doc["items"]) and all(len(r["score"].split(".")[1]) == 6 for r in lines)
    serving.write_user_document(recs, user, 5, f"{root}/text", "text")
    text_lines = [r[0] for r in spark.read.text(f"{root}/text").collect()]
    assert text_lines == [r["line"] for r in recs.orderBy("rank").collect()]
    # A made-up unknown user id with a quote in it still gives valid JSON.
    nobody = serving.recommend_for_user(bundle, reviews, 'no "such" user', 5)
    serving.write_user_document(nobody, 'no "such" user', 5, f"{root}/none", "json")
    msg = json.loads(spark.read.text(f"{root}/none").first()[0])
    assert msg["items"] == [] and "msg" in msg


def test_versions_replace_without_deleting(spark):
    from ratewise.operators import sinks
    root = scratch()
    assert sinks.latest_version(spark, f"{root}/t") is None
    first = sinks.write_version(spark.range(3), f"{root}/t")
    second = sinks.write_version(spark.range(5), f"{root}/t")
    assert sinks.latest_version(spark, f"{root}/t") == second
    assert spark.read.parquet(first).count() == 3
    assert spark.read.parquet(second).count() == 5
    with pytest.raises(Exception):
        sinks.write_parquet(spark.range(1), first)
    assert spark.read.parquet(first).count() == 3
