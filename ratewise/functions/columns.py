"""Built-in column expressions used across the library.

Everything here is a ``pyspark.sql.Column`` built from Spark SQL functions, so it stays inside
whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a bare fraction).
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# An optionally signed integer.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Word separator: every run of characters other than ASCII letters, digits and underscore.
NON_WORD_RUN = r"[^A-Za-z0-9_]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space stripped from both ends of raw values: space, tab, line feed, vertical tab,
# form feed, carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def trim_space(c: str | Column) -> Column:
    """Strip leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def strict_int(c: str | Column) -> Column:
    """Text to int: a trimmed, optionally signed integer within 32-bit range, else null."""
    t = trim_space(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def strict_double(c: str | Column) -> Column:
    """Text to double: a trimmed plain decimal number, else null (NaN, '4,5', words, empty)."""
    t = trim_space(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def categories_array(c: str | Column) -> Column:
    """Comma list to keywords: split at commas, strip white space, lower-case, drop empties.

    Order and repeats are kept; null or empty input gives an empty array.
    """
    pieces = F.split(F.lower(F.ifnull(_col(c), F.lit(""))), ",")
    return F.array_remove(F.transform(pieces, trim_space), "")


def word_tokens(c: str | Column, min_length: int = 2) -> Column:
    """Lower-case word tokens of at least ``min_length`` characters, in order with repeats.

    Words are split at every run of characters other than ASCII letters, digits and underscore,
    so accented letters split words. Null text gives an empty array.
    """
    pieces = F.split(F.lower(F.coalesce(_col(c), F.lit(""))), NON_WORD_RUN)
    return F.filter(pieces, lambda t: F.length(t) >= F.lit(min_length))


def hash_fraction(seed: int, *cols: str | Column) -> Column:
    """A uniform number in [0, 1) that is a pure function of the row's key and ``seed``.

    The first 13 hex digits of ``md5(key_1:key_2:...:seed)`` read as a 52-bit integer. Unlike
    ``rand(seed)`` it does not depend on partitioning or on how often the plan is re-run.
    """
    key = F.concat_ws(":", *[_col(c).cast("string") for c in cols], F.lit(str(seed)))
    digits = F.substring(F.md5(key), 1, 13)
    return F.conv(digits, 16, 10).cast("double") / F.lit(float(2 ** 52))


def dot_product(a: str | Column, b: str | Column) -> Column:
    """Double-precision dot product of two numeric arrays, summed left to right."""
    products = F.zip_with(_col(a), _col(b), lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC calendar month of a timestamp, whatever the session time zone."""
    utc_wall_clock = F.to_utc_timestamp(_col(ts), F.current_timezone())
    return F.trunc(F.to_date(utc_wall_clock), "month")
