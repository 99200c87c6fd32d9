"""CSV round trips with awkward values, and replacing a bundle only by a better one."""

from pyspark.sql import functions as F

from ratewise.operators import sinks
from ratewise.plans.saved_runs import retrain_or_keep
from ratewise.sources.bundle import load_bundle


def test_csv_reads_back_whatever_the_values_hold(spark, tmp_path):
    values = ["\\N", "\\\\N", "\\", "N", None, "", " a ", 'say "hi"', "a,b", "two\nlines", "\\\"", "é\t"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "n int, `odd.name` string")
    sinks.write_csv(df, f"{tmp_path}/csv", sort_by=["n"])
    got = sinks.read_csv(spark, f"{tmp_path}/csv", df.schema).orderBy("n").collect()
    assert [r[1] for r in got] == values


def test_the_better_model_is_served(spark, sf001, tmp_path):
    rows = {r["model"]: r for r in retrain_or_keep(spark, sf001, out_dir=str(tmp_path)).collect()}
    old, new = rows["bundle"], rows["retrained"]
    assert old["test_rows"] == new["test_rows"] > 0 and old["users"] == new["users"] > 0
    assert new["serve"] == (new["ndcg_at_k"] > old["ndcg_at_k"]) != old["serve"]
    history = spark.read.parquet(f"{sf001}/reviews.parquet").where("stars > 0 and review_date < '2022-01-01'")
    later = spark.read.parquet(f"{sf001}/reviews.parquet").where("stars > 0 and review_date >= '2022-01-01'")
    mean = history.agg(F.avg("stars")).first()[0]
    assert new["rmse"] < later.agg(F.sqrt(F.avg((F.col("stars") - mean) ** 2))).first()[0]
    served = load_bundle(spark, sinks.latest_version(spark, f"{tmp_path}/serving"))
    length = served.items().select(F.size("features")).first()[0]
    assert length == (64 if new["serve"] else load_bundle(spark, sf001).items().select(F.size("features")).first()[0])
