"""The current-review table, maintained by batch upserts keyed by ``review_id``.

The table is a Parquet folder of delivered versions, and the current version of a review is the one
loaded last. So an upsert only appends its rows: it costs as much as the batch, an older version never
replaces a newer one, and applying a batch again, or parts of it, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.session import run_folder
from ratewise.sources.reviews import current_reviews
from ratewise.sources.tables import read_table
from ratewise.streaming.reviews import REVIEW_COLUMNS, read_review_table


def upsert_reviews(table_dir: str, updates: DataFrame) -> None:
    """Merge ``updates``, reduced to the latest version of each review, into the table."""
    current_reviews(updates.select(*REVIEW_COLUMNS)).select(*REVIEW_COLUMNS).write.mode("append").parquet(table_dir)


def review_upsert_current(spark: SparkSession, data_dir: str, table_dir: str | None = None
                          ) -> DataFrame:
    """Apply every delivered review row as an upsert into the current-review table."""
    table_dir = table_dir or run_folder(spark, "current_reviews")
    upsert_reviews(table_dir, read_table(spark, data_dir, "reviews"))
    return read_review_table(spark, table_dir)
