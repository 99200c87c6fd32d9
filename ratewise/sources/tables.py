"""Table access by name inside a data folder (one Parquet dataset per table)."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def require_columns(df: DataFrame, required: list[str], what: str) -> None:
    """Fail with a message naming the missing columns and the columns found."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what}: missing required column(s) {missing}; found {df.columns}")


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """Read an optional table; ``None`` (with a warning) when it does not exist."""
    try:
        return read_table(spark, data_dir, name)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            warnings.warn(f"optional table {name} not found in {data_dir}; skipped")
            return None
        raise


def read_seen_upload(spark: SparkSession, path: str) -> DataFrame:
    """An uploaded seen-pairs CSV: requires ``user_id`` and ``item_id``, read as text, distinct."""
    df = spark.read.option("header", True).csv(path)
    df = df.toDF(*[c.strip() for c in df.columns])
    require_columns(df, ["user_id", "item_id"], "seen upload")
    return df.select(F.col("user_id").cast("string"), F.col("item_id").cast("string")).distinct()


def read_user_list_csv(spark: SparkSession, path: str) -> DataFrame:
    """An uploaded user list as text columns (clean it with ``clean_user_list``)."""
    return spark.read.option("header", True).csv(path)
