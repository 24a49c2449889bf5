"""What the text operators share: word splitting, Arrow functions over texts, work tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_WORD_BYTES = {*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)}
_FOLD = bytes((b + 32 if 0x41 <= b <= 0x5A else b) if b in _WORD_BYTES else 0x20 for b in range(256))


def folded_words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case."""
    return text.translate(_FOLD).split()


def utf8(text: Column | str) -> Column:
    """The bytes of a text column; a null text is empty."""
    return F.coalesce((F.col(text) if isinstance(text, str) else text).cast("binary"), F.lit(b""))


def per_text(compute: Callable[..., tuple], fields: str):
    """An Arrow function of Spark columns: `compute` makes one tuple of `fields` per row.

    It is marked as non-deterministic so that the optimizer never evaluates it twice, once
    for a filter and once for the selected columns.
    """
    kinds = to_arrow_schema(StructType.fromDDL(fields))

    def run(*columns: pa.Array) -> pa.Array:
        # Row by row: the texts of a batch exist only once, in Arrow's memory.
        rows = [compute(*(value.as_py() for value in values)) for values in zip(*columns, strict=True)]
        made = list(zip(*rows, strict=True)) or [()] * len(kinds)
        arrays = [pa.array(values, kind.type) for values, kind in zip(made, kinds, strict=True)]
        return pa.StructArray.from_arrays(arrays, fields=list(kinds))

    run.__annotations__ = {"columns": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, fields).asNondeterministic()


def with_fields(df: DataFrame, made: Column) -> DataFrame:
    """Append the fields of the struct `made`; a column of the same name gives way to them."""
    nested = df.select(F.struct("*").alias("row"), made.alias("made"))
    new = {name.lower() for name in nested.schema["made"].dataType.names}
    old = [F.col("row").getField(c).alias(c) for c in df.columns if c.lower() not in new]
    return nested.select(*old, "made.*")


def add_per_text(docs: DataFrame, compute: Callable[[bytes], tuple], fields: str, text: str, step: int = 200) -> DataFrame:
    """Append `fields`, made by `compute` from the bytes of each text, for results as large as the texts.

    Rows leave the worker `step` at a time, so it never holds the results of a whole Arrow batch.
    A column of the same name gives way; a null text is empty.
    """
    made = StructType.fromDDL(fields)
    kinds = list(to_arrow_schema(made))
    new = {name.lower() for name in made.names}
    old = [c for c in docs.columns if c.lower() not in new]
    nested = docs.select(F.struct(*old, F.lit(0)).alias("row"), utf8(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                columns = zip(*[compute(value.as_py()) for value in part["text"]], strict=True)
                arrays = [pa.array(values, kind.type) for values, kind in zip(columns, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([part["row"], *arrays], ["row", *made.names])

    row_type = nested.schema["row"].dataType.simpleString()
    found = nested.mapInArrow(run, f"row {row_type}, {fields}")
    return found.select(*[F.col("row").getField(c).alias(c) for c in old], *made.names)
