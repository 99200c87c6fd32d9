"""Run registry: metrics records of earlier training runs, read tolerantly.

Records may lack keys or hold null structs; every field then reads as null. Records synced
twice are exact copies and count once (one record per ``run_dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import sinks
from ratewise.operators.indexing import global_index
from ratewise.session import run_folder
from ratewise.sources.tables import read_table

# Nested field -> registry column, for every key a metrics record may carry.
REGISTRY_FIELDS = [
    ("ts", "ts", "string"), ("k", "k", "int"), ("pos_thresh", "pos_thresh", "double"),
    ("als_hparams.rank", "rank", "int"), ("als_hparams.regParam", "regParam", "double"),
    ("als_hparams.maxIter", "maxIter", "int"),
    ("metrics.precision_at_k", "precision_at_k", "double"),
    ("metrics.recall_at_k", "recall_at_k", "double"),
    ("metrics.ndcg_at_k", "ndcg_at_k", "double"),
    ("rmse", "rmse", "double"), ("p_at_10", "p_at_10", "double"),
    ("map_at_10", "map_at_10", "double"), ("counts.users", "users", "bigint"),
    ("source_file", "source_file", "string"),
]


def _field(df: DataFrame, path: str, dtype: str):
    head, _, rest = path.partition(".")
    if head not in df.columns:
        return F.lit(None).cast(dtype)
    if not rest:
        return F.col(head).cast(dtype)
    names = [f.name for f in df.schema[head].dataType.fields] if hasattr(
        df.schema[head].dataType, "fields") else []
    return F.col(path).cast(dtype) if rest in names else F.lit(None).cast(dtype)


def flatten_records(records: DataFrame) -> DataFrame:
    """One flat row per ``run_dir`` with every known key (null where absent)."""
    runs = records.dropDuplicates(["run_dir"])
    cols = [F.col("run_dir")] + [_field(runs, p, t).alias(name) for p, name, t in REGISTRY_FIELDS]
    flat = runs.select(*cols, (F.col("metrics").isNotNull() if "metrics" in runs.columns
                               else F.lit(False)).alias("has_metrics"))
    return flat.withColumn("has_ranking", F.col("ndcg_at_k").isNotNull()
                           & F.col("precision_at_k").isNotNull())


def read_metrics_json(spark: SparkSession, pattern: str) -> DataFrame:
    """Read run metrics files (``runs/*/metrics.json``) with the file each record came from."""
    df = spark.read.option("multiLine", True).json(pattern)
    return df.withColumn("source_file", F.col("_metadata.file_path"))


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_records(read_table(spark, data_dir, "run_records"))


def run_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat registry: one row per run."""
    return _records(spark, data_dir).select(
        "run_dir", "ts", "k", "pos_thresh", "rank", "regParam", "maxIter", "precision_at_k",
        "recall_at_k", "ndcg_at_k", "rmse", "users", "source_file", "has_ranking")


def best_run(registry: DataFrame) -> DataFrame:
    """The run with the highest NDCG, then precision, then the smallest ``run_dir``."""
    return (registry.where(F.col("has_ranking"))
            .orderBy(F.col("ndcg_at_k").desc(), F.col("precision_at_k").desc(),
                     F.col("run_dir").asc())
            .limit(1))


def best_run_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best earlier run by NDCG at k then precision (no row without candidates)."""
    return best_run(_records(spark, data_dir)).select(
        "run_dir", "ndcg_at_k", "precision_at_k", "recall_at_k", "rank", "regParam", "maxIter")


def latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record with the greatest source path (run folders are named by start time)."""
    return (_records(spark, data_dir).orderBy(F.col("source_file").desc()).limit(1)
            .select("run_dir", "source_file", "ts", "rmse", "precision_at_k", "recall_at_k",
                    "ndcg_at_k"))


def leaderboard(registry: DataFrame) -> DataFrame:
    """Runs with metrics, best first, numbered 1..n (a distributed global numbering)."""
    runs = registry.where(F.col("has_metrics")).select(
        "run_dir", "rank", "regParam", "maxIter", "precision_at_k", "recall_at_k", "ndcg_at_k")
    order = [F.col("ndcg_at_k").desc_nulls_last(), F.col("precision_at_k").desc_nulls_last(),
             F.col("run_dir").asc()]
    ranked = global_index(runs, order, "position", start=1)
    return ranked.select(F.col("position").cast("int"), "run_dir", "rank", "regParam", "maxIter",
                         "precision_at_k", "recall_at_k", "ndcg_at_k")


def leaderboard_from_runs(spark: SparkSession, data_dir: str, out_dir: str | None = None
                          ) -> DataFrame:
    """Leaderboard of earlier runs, written as CSV with a header."""
    board = leaderboard(_records(spark, data_dir))
    path = sinks.write_version(board, out_dir or run_folder(spark, "leaderboard"), "csv",
                               sort_by=["position"])
    return sinks.read_csv(spark, path, board.schema)


def metrics_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline metrics of each run as fixed-point text with three decimals."""
    reg = _records(spark, data_dir)

    def fmt(c):
        return F.when(F.col(c).isNotNull(), F.format_string("%.3f", F.col(c)))

    return (reg.where(F.col("rmse").isNotNull() | F.col("p_at_10").isNotNull()
                      | F.col("map_at_10").isNotNull())
            .select("run_dir", fmt("rmse").alias("rmse_txt"), fmt("p_at_10").alias("p_at_10_txt"),
                    fmt("map_at_10").alias("map_at_10_txt")))
