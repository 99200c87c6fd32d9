"""Writers for the artifacts jobs produce.

Nothing is ever deleted: every write goes to a folder that does not exist yet and fails
otherwise. Outputs that *replace* an earlier one (a bronze table, an export written again to
the same place) are written as a new version folder ``<table>/version=<stamp>-<id>`` and
recorded in the append-only log ``<table>/_versions``; readers take the latest recorded
version, so an interrupted write never becomes current and older versions stay readable.

Large outputs stay distributed (one file per task); a single file is produced only for results
that are small by construction (a handful of topics, one record).
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Quotes are doubled inside quoted values, and null differs from an empty value.
CSV_OPTIONS = {"header": True, "escape": '"', "nullValue": "\\N",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

LOG_SCHEMA = "version string, path string, format string"


def _writer(df: DataFrame, sort_by: list | None, single_file: bool):
    out = df.orderBy(*sort_by) if sort_by else df
    if single_file:
        out = out.coalesce(1)
    return out.write.mode("errorifexists")


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    writer = _writer(df, None, False)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def _map_text(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    return df.select(*[change(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, StringType)
                       else F.col(f"`{f.name}`") for f in df.schema])


def write_csv(df: DataFrame, path: str, sort_by: list | None = None,
              single_file: bool = False) -> str:
    """CSV with a header; ``sort_by`` gives a globally sorted, range-partitioned output.

    Null is written as ``\\N``. Text that opens with a backslash gets another one in front, so that no
    value can be taken for null.
    """
    ordered = df.orderBy(*sort_by) if sort_by else df
    marked = _map_text(ordered, lambda c: F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c))
    _writer(marked, None, single_file).options(**CSV_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a CSV written by ``write_csv`` back as it was, line breaks inside values included."""
    written = spark.read.schema(schema).options(**CSV_OPTIONS, multiLine=True).csv(path)
    return _map_text(written, lambda c: F.when(c.startswith("\\"), F.substring(c, 2, 1 << 30)).otherwise(c))


def write_json(df: DataFrame, path: str, single_file: bool = False) -> str:
    """JSON lines, one object per row."""
    _writer(df, None, single_file).json(path)
    return path


def write_text(df: DataFrame, path: str) -> str:
    """A one-column string frame as one text file (for small records)."""
    _writer(df, None, True).text(path)
    return path


def write_version(df: DataFrame, table_dir: str, fmt: str = "parquet",
                  sort_by: list | None = None, single_file: bool = False,
                  partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the new current version of ``table_dir``; returns the version folder."""
    def write(path: str) -> None:
        if fmt == "csv":
            write_csv(df, path, sort_by, single_file)
        elif fmt == "json":
            write_json(df, path, single_file)
        else:
            write_parquet(df, path, partition_by)

    return add_version(df.sparkSession, table_dir, fmt, write)


def add_version(spark: SparkSession, table_dir: str, fmt: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder, then record it as the current version of ``table_dir``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    version = f"{stamp}-{uuid.uuid4().hex[:8]}"
    path = f"{table_dir.rstrip('/')}/version={version}"
    write(path)
    (spark.createDataFrame([(version, path, fmt)], LOG_SCHEMA).coalesce(1)
     .write.mode("append").json(f"{table_dir.rstrip('/')}/_versions"))
    return path


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """The folder of the latest recorded version of ``table_dir`` (None before the first)."""
    try:
        log = spark.read.schema(LOG_SCHEMA).json(f"{table_dir.rstrip('/')}/_versions")
        row = log.orderBy(F.col("version").desc()).select("path").first()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise
    return None if row is None else row["path"]
