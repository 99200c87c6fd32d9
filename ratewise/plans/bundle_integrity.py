"""Pre-serving checks of a frozen bundle: map hygiene, factor coverage and vector lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators.frames import count_part, part, tagged_union
from ratewise.sources.bundle import rename_map, require_factor_columns
from ratewise.sources.tables import read_table

# Expected latent vector length of the bundle.
FACTOR_LENGTH = 16


def map_integrity(raw_map: DataFrame, factors: DataFrame, kind: str,
                  length: int = FACTOR_LENGTH) -> DataFrame:
    """One row of map/factor statistics for ``kind`` ('user' or 'item')."""
    m = rename_map(raw_map, kind).toDF("id", "idx")
    f = require_factor_columns(factors, kind)
    distinct_rows = m.distinct()
    stacked = tagged_union({
        "m": m,
        "d": distinct_rows,
        "ci": distinct_rows.groupBy("id").agg(F.count(F.lit(1)).alias("_c")),
        "cx": distinct_rows.groupBy("idx").agg(F.count(F.lit(1)).alias("_c")),
        "nf": m.select("idx").distinct().join(f.select(F.col("id").alias("idx")), "idx",
                                              "left_anti"),
        "of": f.select(F.col("id").alias("fid")).join(
            m.select(F.col("idx").alias("fid")).distinct(), "fid", "left_anti"),
        "f": f.select((F.col("features").isNull()
                       | (F.size("features") != F.lit(length))).alias("_bad")),
    })
    return stacked.agg(
        F.lit(kind).alias("kind"),
        count_part("m").alias("map_rows"),
        F.countDistinct(part("m", "id")).alias("map_ids"),
        (count_part("m") - count_part("d")).alias("repeated_rows"),
        (count_part("ci", F.col("_c") > 1) + count_part("cx", F.col("_c") > 1)).alias("conflicts"),
        count_part("nf").alias("no_factor"),
        count_part("of").alias("orphan_factors"),
        count_part("f", F.col("_bad")).alias("bad_length"))


def bundle_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrity statistics of the user and item halves of the bundle."""
    users = map_integrity(read_table(spark, data_dir, "bundle_user_map"),
                          read_table(spark, data_dir, "user_factors"), "user")
    items = map_integrity(read_table(spark, data_dir, "bundle_item_map"),
                          read_table(spark, data_dir, "item_factors"), "item")
    return users.unionByName(items)


def normalize_bundle_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both maps under canonical names, one row per (kind, id), with factor coverage."""
    out = []
    for kind, map_table, factor_table in (("user", "bundle_user_map", "user_factors"),
                                          ("item", "bundle_item_map", "item_factors")):
        m = rename_map(read_table(spark, data_dir, map_table), kind).distinct().toDF("id", "idx")
        f = (require_factor_columns(read_table(spark, data_dir, factor_table), kind)
             .select(F.col("id").alias("idx")).distinct().withColumn("_f", F.lit(True)))
        out.append(m.join(f, "idx", "left").select(
            F.lit(kind).alias("kind"), "id", "idx",
            F.coalesce("_f", F.lit(False)).alias("has_factor")))
    return out[0].unionByName(out[1])
