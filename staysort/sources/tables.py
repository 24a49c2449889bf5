"""Reading the log tables with declared schemas.

Schemas are declared, not inferred: a listed column stored with another type is an
error, NaN becomes NULL, a leaked row-index column is dropped, and columns that are
not listed pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from staysort.functions.columns import nan_to_null
from staysort.schema import (
    HOLDOUT_SCHEMA,
    HOTEL_RATES_SCHEMA,
    IMPRESSIONS_SCHEMA,
    LEAKED_INDEX_COLUMNS,
    RANKER_SCORES_SCHEMA,
    RANKING_LINES_SCHEMA,
)


class SchemaMismatch(ValueError):
    """A listed column is stored with another type, or is missing."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(
    df: DataFrame,
    declared: T.StructType,
    *,
    require_all: bool = True,
    nan_as_null: bool = True,
) -> DataFrame:
    """Check `df` against `declared`, drop a leaked index and normalise NaN.

    Declared columns come first in declared order, followed by any unlisted columns in
    their stored order.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            if require_all:
                problems.append(f"{field.name}: missing")
            continue
        if stored[field.name] != field.dataType:
            problems.append(
                f"{field.name}: stored as {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch("; ".join(problems))
    listed = [f.name for f in declared.fields if f.name in stored]
    extra = [c for c in df.columns if c not in set(listed) and c not in LEAKED_INDEX_COLUMNS]
    out = df.select(*listed, *extra)
    if nan_as_null:
        floating = [
            f.name
            for f in out.schema.fields
            if isinstance(f.dataType, (T.DoubleType, T.FloatType))
        ]
        if floating:
            out = out.withColumns(
                {c: nan_to_null(c).cast(out.schema[c].dataType) for c in floating}
            )
    return out


def read_parquet_table(
    spark: SparkSession, path: str, declared: T.StructType, *, nan_as_null: bool = True
) -> DataFrame:
    """Read one Parquet table (file or folder) and conform it to `declared`."""
    return conform(spark.read.parquet(path), declared, nan_as_null=nan_as_null)


def read_impressions(spark: SparkSession, path: str, *, nan_as_null: bool = True) -> DataFrame:
    """The training log: one row per hotel shown in a search, with outcomes."""
    return read_parquet_table(spark, path, IMPRESSIONS_SCHEMA, nan_as_null=nan_as_null)


def read_holdout(spark: SparkSession, path: str, *, nan_as_null: bool = True) -> DataFrame:
    """A log to be ranked: the training columns without position and outcomes."""
    return read_parquet_table(spark, path, HOLDOUT_SCHEMA, nan_as_null=nan_as_null)


def read_hotel_rates(spark: SparkSession, path: str) -> DataFrame:
    """Stored per-hotel booking and click percentages."""
    return read_parquet_table(spark, path, HOTEL_RATES_SCHEMA)


def read_ranker_scores(spark: SparkSession, path: str) -> DataFrame:
    """An external model's score per (search, hotel); NaN scores become NULL."""
    return read_parquet_table(spark, path, RANKER_SCORES_SCHEMA)


def read_ranking_lines(spark: SparkSession, path: str) -> DataFrame:
    """A ranking dataset held as one text line per row in a Parquet column."""
    return read_parquet_table(spark, path, RANKING_LINES_SCHEMA)


def read_impressions_csv(
    spark: SparkSession,
    path: str,
    *,
    holdout: bool = False,
    null_value: str = "",
    nan_as_null: bool = True,
) -> DataFrame:
    """Read an impression log written as CSV with a header.

    The header decides which columns exist; declared columns are parsed with their
    declared types, a leaked index column is dropped and other columns are read as text.
    """
    declared = HOLDOUT_SCHEMA if holdout else IMPRESSIONS_SCHEMA
    header = spark.read.option("header", True).csv(path).columns
    types = {f.name: f.dataType for f in declared.fields}
    schema = T.StructType(
        [T.StructField(c, types.get(c, T.StringType()), True) for c in header]
    )
    raw = (
        spark.read.option("header", True)
        .option("nullValue", null_value)
        .option("nanValue", "NaN")
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )
    return conform(raw, declared, nan_as_null=nan_as_null)
