"""Column expressions shared by the operators. All of them compile to JVM-side Spark SQL."""

from ratewise.functions.columns import (
    categories_array,
    dot_product,
    hash_fraction,
    strict_double,
    strict_int,
    trim_space,
    utc_month,
    word_tokens,
)

__all__ = [
    "categories_array",
    "dot_product",
    "hash_fraction",
    "strict_double",
    "strict_int",
    "trim_space",
    "utc_month",
    "word_tokens",
]
