"""Run a function over whole texts in Arrow batches, next to the columns that travel along."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
# ``bytes.split()`` and ``bytes.strip()`` use exactly this set.
SPACE = r"[\x20\x09-\x0D]+"

# Texts handed to a function at a time.
SLICE = 500

TextFunction = Callable[[list[bytes]], dict[str, list]]


def add_text_fields(df: DataFrame, text: str, fields: str | StructType,
                    make: Callable[[], TextFunction], keep: list[str] | None = None) -> DataFrame:
    """``df`` with new columns computed from the whole UTF-8 bytes of column ``text``.

    ``make()`` runs once per task and returns the function that maps a list of texts to one list
    per new column. Null texts arrive as empty. ``keep`` names the input columns that stay (all by
    default); a new column replaces an input column of the same name.
    """
    new = StructType.fromDDL(fields) if isinstance(fields, str) else fields
    taken = {f.name.lower() for f in new}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in taken]
    source = df.select(*[F.col(f"`{c}`") for c in kept],
                       F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_whole_text_"))
    schema = StructType([StructField(f.name, f.dataType, True) for f in source.schema[:-1]]
                        + list(new))
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = make()
        types = None
        for batch in (b.slice(at, SLICE) for b in batches for at in range(0, b.num_rows, SLICE)):
            if types is None:
                from pyspark.sql.pandas.types import to_arrow_type
                types = [to_arrow_type(f.dataType) for f in new]
            texts = batch.column(batch.num_columns - 1).cast(pa.binary()).to_pylist()
            values = measure(texts)
            yield pa.RecordBatch.from_arrays(
                batch.columns[:-1] + [pa.array(values[f.name], t) for f, t in zip(new, types)],
                names=names)

    return source.mapInArrow(run, schema)
