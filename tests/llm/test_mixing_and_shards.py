import pytest
from pyspark.sql import functions as F

from ratewise.llm.mixing import mix, mixed_documents, source_targets
from ratewise.llm.sharding import interleave
from tests.llm.rows import documents, odd_documents, prose


def slow_targets(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    target, open_ = {}, set(order)
    while True:
        left = sum(sizes.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = [s for s in open_ if share[s] > most * sizes[s]]
        if not over:
            return target | share
        for s in over:
            target[s] = most * sizes[s]
            open_.discard(s)


def test_targets_stop_at_the_limit_and_share_the_rest(spark):
    sizes = {"a": 10, "b": 4000, "c": 3000, "d": 50, None: 200}
    got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
    for row in got:
        assert row["target"] == pytest.approx(slow_targets(sizes)[row["source"]])


def test_mix_comes_near_its_targets_and_repeats_exactly(spark):
    rows = [(i, prose(i, 5 + i * 7 % 90), None, f"s{i * i % 5}", 0, "", "", "") for i in range(400)]
    docs = documents(spark, rows)
    plan = mix(docs)
    per_source = (plan.groupBy("source_size", "target")
                  .agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("copies").alias("most")))
    for row in per_source.collect():
        assert row["taken"] == pytest.approx(row["target"], rel=0.02) and row["most"] <= 3
    again = mix(docs.repartition(7))
    assert sorted(plan.collect(), key=str) == sorted(again.collect(), key=str)


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_one_long_document_does_not_shut_out_the_others(spark, seed):
    rows = [(i, prose(i, 20), None, "b", 0, "", "", "") for i in range(200)]
    rows += [(1000, prose(7, 4000), None, "b", 0, "", "", ""), (1001, prose(8, 4000), None, "a", 0, "", "", "")]
    for row in (mix(documents(spark, rows), seed=seed).groupBy("source_size", "target")
                .agg(F.sum(F.col("copies") * F.col("size")).alias("taken")).collect()):
        # Source b has many short documents, a only one.
        if row["source_size"] == 8000:
            assert row["target"] - 20 < row["taken"] <= row["target"] + 0.5


def test_priors_tilt_the_choice_within_a_source(spark):
    rows = [(i, prose(i, 50), None, f"s{i % 2}", 0, "", "", "") for i in range(600)]
    docs = documents(spark, rows).withColumn("prior", F.when(F.col("doc_id") % 4 < 2, 4.0).otherwise(1.0))
    taken = {r["p"]: r["n"] for r in mix(docs, prior="prior").join(docs.select("doc_id", "prior"), "doc_id")
             .groupBy(F.col("prior").alias("p")).agg(F.sum("copies").alias("n")).collect()}
    assert taken[4.0] > 1.5 * taken[1.0]


def test_odd_rows_can_be_mixed(spark):
    docs = documents(spark)
    assert mix(docs).count() == len(odd_documents())
    assert mixed_documents(docs).columns == docs.columns
    assert mix(docs.limit(0)).count() == 0 and mixed_documents(docs.limit(0)).count() == 0


def test_shards_are_equal_and_hold_the_same_mixture(spark):
    rows = [(i, "t", None, "hot" if i % 3 else f"s{i % 4}", 0, "", "", "") for i in range(1003)]
    got = interleave(documents(spark, rows), 10).toPandas()
    sizes = got.groupby("shard").size()
    assert sizes.max() - sizes.min() <= 1 and len(sizes) == 10
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in got.groupby("shard"))
    table = got.groupby(["source", "shard"]).size().unstack(fill_value=0)
    spread = table.max(axis=1) - table.min(axis=1)
    assert spread.drop("hot").max() <= 1 and spread["hot"] <= len(table) - 1


def test_copies_and_nulls_get_slots_of_their_own(spark):
    docs = documents(spark)
    got = interleave(docs, 4).toPandas()
    assert len(got) == len(odd_documents()) and not got.duplicated(["shard", "slot"]).any()
    assert interleave(docs.limit(0), 4).count() == 0
