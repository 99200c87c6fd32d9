"""Value comparison of Spark results with DuckDB results of the same SQL statement."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import Row

TABLES = ["reviews", "businesses", "movie_ratings_raw", "bundle_user_map", "bundle_item_map",
          "user_factors", "item_factors", "user_cohort", "run_records"]


def normalize(v):
    if isinstance(v, Row):
        return tuple(normalize(x) for x in v)
    if isinstance(v, dict):
        return tuple(normalize(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def _key(v):
    if isinstance(v, tuple):
        return tuple(_key(x) for x in v)
    if isinstance(v, float):
        return (1, round(v, 6))
    if v is None:
        return (0, "")
    return (1, str(v))


def close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, (float, int)):
        return math.isclose(a, float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(b, float) and isinstance(a, int):
        return math.isclose(float(a), b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [normalize(r) for r in con.sql(sql).fetchall()]


def assert_same_rows(spark_rows, expected_rows, name: str) -> None:
    got = sorted((normalize(r) for r in spark_rows), key=_key)
    exp = sorted(expected_rows, key=_key)
    assert len(got) == len(exp), f"{name}: {len(got)} rows, expected {len(exp)}"
    bad = [(g, e) for g, e in zip(got, exp) if not close(g, e)]
    assert not bad, f"{name}: {len(bad)} differing rows, first {bad[:3]}"
