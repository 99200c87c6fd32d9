"""Every stage returns the columns it was given, whatever their names."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import documents, prose

NAMES = ["n_words", "_key", "_at", "_group", "_doc", "_text", "_range", "leak_spans", "copies", "_kept"]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_columns_pass_through_unchanged(spark, tiny, name, stage):
    rows = [(i, prose(i % 25, 80) if i % 7 else None, "en", f"s{i % 3}", 1, "", "", "") for i in range(40)]
    docs = documents(spark, rows).select("doc_id", "text", "lang", "source", "n_chars")
    for i, column in enumerate(NAMES):
        docs = docs.withColumn(column, F.concat(F.col("doc_id"), F.lit(f"-{i}")))
    kept = stage(spark, docs, tiny)
    added = ["shard", "slot"] if name == "shards" else []
    assert kept.columns == docs.columns + added
    rows = kept.collect()
    assert rows and all(r[c] == f"{r['doc_id']}-{i}" for r in rows for i, c in enumerate(NAMES))
