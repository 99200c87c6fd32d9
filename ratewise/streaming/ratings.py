"""Streaming ingest of a raw ratings export into the bronze table.

Raw files arrive in a folder; each micro-batch is typed exactly as the batch ingest does and
appended by Spark's file sink, whose commit log makes every input row land exactly once across
stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ratewise.plans.movies import BRONZE_SCHEMA, RAW_SCHEMA, to_bronze
from ratewise.streaming.reviews import file_limit


def ingest_rating_stream(spark: SparkSession, source_dir: str, bronze_dir: str,
                         checkpoint_dir: str, max_files_per_trigger: int | None = None
                         ) -> StreamingQuery:
    """Consume raw rating files (Parquet, text columns) into bronze until caught up."""
    raw = (spark.readStream.schema(RAW_SCHEMA).options(**file_limit(max_files_per_trigger))
           .parquet(source_dir))
    query = (to_bronze(raw).writeStream.format("parquet").option("path", bronze_dir)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def read_bronze(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return spark.read.schema(BRONZE_SCHEMA).parquet(bronze_dir)
