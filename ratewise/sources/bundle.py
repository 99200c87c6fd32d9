"""A frozen model bundle: id maps plus latent factors.

Bundles arrive with legacy column names (``userIndex``, ``itemIndex``, ``business_id``);
serving speaks ``user_id, user_idx, item_id, item_idx``. Maps are normalised by renaming only
when the canonical name is absent, indices become int, and exact repeats count once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.sources.tables import read_table, require_columns

# Legacy map column -> canonical name, applied only when the canonical name is absent.
MAP_RENAMES = {
    "user": {"userIndex": "user_idx", "userId": "user_id"},
    "item": {"itemIndex": "item_idx", "business_id": "item_id", "itemId": "item_id"},
}


def normalize_map(df: DataFrame, kind: str) -> DataFrame:
    """Canonical ``(<kind>_id string, <kind>_idx int)`` map without exact repeats."""
    return rename_map(df, kind).distinct()


def rename_map(df: DataFrame, kind: str) -> DataFrame:
    """Canonical column names and types for a map, rows unchanged (repeats kept)."""
    renames = {}
    for old, new in MAP_RENAMES[kind].items():
        if old in df.columns and new not in df.columns and new not in renames.values():
            renames[old] = new
    df = df.withColumnsRenamed(renames)
    id_col, idx_col = f"{kind}_id", f"{kind}_idx"
    require_columns(df, [id_col, idx_col], f"{kind} map")
    return df.select(F.col(id_col).cast("string").alias(id_col),
                     F.col(idx_col).cast("int").alias(idx_col))


def read_map_dir(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read a map folder: Parquet parts if present, else ``map_<kind>.csv`` (header, text).

    Raises ``FileNotFoundError`` when neither exists. The result is normalised.
    """
    try:
        df = spark.read.option("pathGlobFilter", "*.parquet").parquet(path)
    except Exception as exc:
        if "UNABLE_TO_INFER_SCHEMA" not in str(exc) and "PATH_NOT_FOUND" not in str(exc):
            raise
        try:
            df = spark.read.option("header", True).csv(f"{path.rstrip('/')}/map_{kind}.csv")
        except Exception as csv_exc:
            if "PATH_NOT_FOUND" in str(csv_exc):
                raise FileNotFoundError(f"no Parquet parts or map_{kind}.csv in {path}") from exc
            raise
    return normalize_map(df, kind)


def require_factor_columns(df: DataFrame, kind: str) -> DataFrame:
    require_columns(df, ["id", "features"], f"{kind} factors")
    return df.select(F.col("id").cast("int").alias("id"), F.col("features"))


@dataclass
class Bundle:
    """Maps and factors of one model; ``users()``/``items()`` give the scorable ids."""

    user_map: DataFrame
    item_map: DataFrame
    user_factors: DataFrame
    item_factors: DataFrame

    def users(self) -> DataFrame:
        """Scorable users ``(user_id, features)``: mapped to an index that has a factor row."""
        return (self.user_map.join(self.user_factors,
                                   self.user_map["user_idx"] == self.user_factors["id"])
                .select("user_id", "features"))

    def items(self) -> DataFrame:
        """Scorable items ``(item_id, features)``."""
        return (self.item_map.join(self.item_factors,
                                   self.item_map["item_idx"] == self.item_factors["id"])
                .select("item_id", "features"))


def bundle_from_frames(user_map: DataFrame, item_map: DataFrame,
                       user_factors: DataFrame, item_factors: DataFrame) -> Bundle:
    return Bundle(normalize_map(user_map, "user"), normalize_map(item_map, "item"),
                  require_factor_columns(user_factors, "user"),
                  require_factor_columns(item_factors, "item"))


def load_bundle(spark: SparkSession, data_dir: str, user_map: str = "bundle_user_map",
                item_map: str = "bundle_item_map", user_factors: str = "user_factors",
                item_factors: str = "item_factors") -> Bundle:
    """Read a bundle stored as four tables in ``data_dir``."""
    return bundle_from_frames(read_table(spark, data_dir, user_map),
                              read_table(spark, data_dir, item_map),
                              read_table(spark, data_dir, user_factors),
                              read_table(spark, data_dir, item_factors))
