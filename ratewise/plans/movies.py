"""Medallion jobs for a raw ratings export (``userId, movieId, rating, timestamp`` as text).

bronze: every raw line with typed columns (values that do not convert become null);
silver: explicit ratings of users with at least three bronze rows, ids as strings;
quarantine: every rejected line with the first failing reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions import strict_double, strict_int, trim_space
from ratewise.operators import sinks
from ratewise.operators.cleaning import min_activity
from ratewise.operators.frames import count_part, part, tagged_union
from ratewise.session import run_folder
from ratewise.sources.tables import read_table, require_columns

RAW_COLUMNS = ["userId", "movieId", "rating", "timestamp"]
RAW_SCHEMA = "userId string, movieId string, rating string, timestamp string"
BRONZE_SCHEMA = "userId int, movieId int, rating double"
# Epoch seconds, or a UTC date-time written as YYYY-MM-DD HH:MM:SS.
EPOCH_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?$"
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of ratings CSV files as text, each opening with a header.

    Values may hold quotes (doubled), backslashes, commas and line breaks. A file is therefore read by
    one task; split large exports into files.
    """
    return spark.read.schema(RAW_SCHEMA).options(**{**sinks.CSV_OPTIONS, "nullValue": ""}, multiLine=True).csv(path)


def to_bronze(raw: DataFrame) -> DataFrame:
    """Typed bronze rows, one per raw row; values that do not convert become null."""
    require_columns(raw, ["userId", "movieId", "rating"], "raw ratings")
    return raw.select(strict_int("userId").alias("userId"), strict_int("movieId").alias("movieId"),
                      strict_double("rating").alias("rating"))


def to_silver(bronze: DataFrame, min_rows: int = 3) -> DataFrame:
    """Users with >= ``min_rows`` bronze rows (any rating), their rows with a rating > 0."""
    active = min_activity(bronze, min_rows, user_col="userId")
    valid = active.where(F.col("rating").isNotNull() & ~F.isnan("rating")
                         & (F.col("rating") > F.lit(0.0)))
    return valid.select(F.col("userId").cast("string").alias("user_id"),
                        F.col("movieId").cast("string").alias("item_id"),
                        F.col("rating"))


def rejection_reason(raw: DataFrame) -> Column:
    """The first failing check of a raw line, or null when the line is valid."""
    rating = strict_double("rating")
    return (F.when(F.col("userId") == F.lit("userId"), F.lit("header"))
            .when(strict_int("userId").isNull(), F.lit("bad_user"))
            .when(strict_int("movieId").isNull(), F.lit("bad_item"))
            .when(rating.isNull(), F.lit("bad_rating"))
            .when(rating <= F.lit(0.0), F.lit("nonpositive_rating"))
            .when(rating > F.lit(5.0), F.lit("out_of_range")))


# Epoch seconds of the years 1 to 9999.
EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def parse_event_time(c: str | Column) -> Column:
    """Epoch seconds or ``YYYY-MM-DD HH:MM:SS`` (UTC) to a timestamp; anything else is null."""
    t = trim_space(c)
    seconds = t.try_cast("decimal(20,6)")
    return (F.when(t.rlike(EPOCH_PATTERN) & seconds.between(*EPOCH_RANGE),
                   F.timestamp_seconds(seconds))
            .when(t.rlike(DATETIME_PATTERN),
                  F.try_to_timestamp(F.concat(t, F.lit(" +0000")),
                                     F.lit("yyyy-MM-dd HH:mm:ss Z"))))


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_ratings_raw")


def ingest_raw_movie_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None
                             ) -> DataFrame:
    """Write the bronze table (replacing any previous one) and return it."""
    path = sinks.write_version(to_bronze(_raw(spark, data_dir)),
                               out_dir or run_folder(spark, "bronze_ratings"))
    return spark.read.schema(BRONZE_SCHEMA).parquet(path)


def prepare_explicit_silver(spark: SparkSession, data_dir: str, out_dir: str | None = None
                            ) -> DataFrame:
    """Build bronze, then write the silver table (replacing any previous one)."""
    root = out_dir or run_folder(spark, "medallion")
    bronze_path = sinks.write_version(to_bronze(_raw(spark, data_dir)), f"{root}/bronze")
    silver = to_silver(spark.read.schema(BRONZE_SCHEMA).parquet(bronze_path))
    silver_path = sinks.write_version(silver, f"{root}/silver")
    return spark.read.parquet(silver_path)


def load_rating_files(spark: SparkSession, csv_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load a folder of ratings CSV files into the bronze and silver tables under ``out_dir``.

    Both replace any earlier ones. Returns a row for each with its rows, distinct users and items,
    ratings and their mean.
    """
    root = out_dir or run_folder(spark, "rating_files")
    bronze_path = sinks.write_version(to_bronze(read_raw_csv(spark, csv_dir)), f"{root}/bronze")
    bronze = spark.read.schema(BRONZE_SCHEMA).parquet(bronze_path)
    silver = spark.read.parquet(sinks.write_version(to_silver(bronze), f"{root}/silver"))

    def summary(stage: str, table: DataFrame) -> DataFrame:
        user, item = table.columns[:2]
        return table.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(user).alias("users"),
                         F.countDistinct(item).alias("items"), F.count("rating").alias("ratings"),
                         F.avg("rating").alias("mean_rating")).select(F.lit(stage).alias("stage"), "*")

    return summary("bronze", bronze).unionByName(summary("silver", silver))


def silver_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver ratings computed from the raw export (no files written)."""
    return to_silver(to_bronze(_raw(spark, data_dir)))


def rating_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None
                      ) -> DataFrame:
    """Every rejected raw line, unchanged, with its first failing reason; written as a table."""
    raw = _raw(spark, data_dir)
    rejected = (raw.select(*RAW_COLUMNS, rejection_reason(raw).alias("reason"))
                .where(F.col("reason").isNotNull()))
    path = sinks.write_version(rejected, out_dir or run_folder(spark, "quarantine"))
    return spark.read.parquet(path)


def movie_latest_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest valid rating of each title, with the number of valid rows.

    Values are parsed once in a projection; validity is applied inside the aggregate
    (conditional max and count) rather than as a filter, which the optimizer would push below
    the projection and so parse every value twice.
    """
    raw = _raw(spark, data_dir)
    typed = raw.select(strict_int("userId").alias("userId"), strict_int("movieId").alias("movieId"),
                       strict_double("rating").alias("rating"),
                       parse_event_time("timestamp").alias("rated_at"))
    ok = ((F.col("rating") > F.lit(0.0)) & (F.col("rating") <= F.lit(5.0))
          & F.col("rated_at").isNotNull())
    latest = typed.groupBy("userId", "movieId").agg(
        F.max(F.when(ok, F.struct("rated_at", "rating"))).alias("_l"),
        F.count_if(ok).alias("n"))
    return (latest.where(F.col("userId").isNotNull() & F.col("movieId").isNotNull()
                         & (F.col("n") > 0))
            .select("userId", "movieId", F.col("_l.rating").alias("rating"),
                    F.col("_l.rated_at").alias("rated_at"), "n"))


def profile_movie_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct users and titles, rating range, repeated pairs and the column list."""
    silver = silver_ratings(spark, data_dir)
    pair_counts = silver.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("_c"))
    stacked = tagged_union({"s": silver, "p": pair_counts})
    stats = stacked.agg(
        count_part("s").alias("rows"),
        F.countDistinct(part("s", "user_id")).alias("users"),
        F.countDistinct(part("s", "item_id")).alias("items"),
        count_part("s", F.col("item_id").isNull()).alias("null_items"),
        F.min(part("s", "rating")).alias("min_rating"),
        F.max(part("s", "rating")).alias("max_rating"),
        F.avg(part("s", "rating")).alias("mean_rating"),
        count_part("p", F.col("_c") > 1).alias("repeated_pairs"))
    return stats.select("*", F.array(*[F.lit(c) for c in silver.columns]).alias("columns"))
