"""Idempotent table maintenance for streaming sinks.

`foreachBatch` may run a micro-batch again after a failure. Every write here replaces
rows by key with totals (never adds deltas), so running a batch twice leaves the same
table, and the Structured Streaming checkpoint guarantees no batch is skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from staysort.sources.sinks import current_table, replace_table


def read_current(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The current version of a table kept by `replace_table`, or an empty frame."""
    folder = current_table(spark, path)
    if folder is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(folder)


def upsert(
    spark: SparkSession, updates: DataFrame, path: str, keys: Sequence[str], schema: str
) -> None:
    """Replace the rows of `keys` in the table at `path` by `updates`; keep the rest.

    Each version has a folder of its own, so the write never touches the files it reads.
    """
    old = read_current(spark, path, schema)
    kept = old.join(updates.select(*keys), list(keys), "left_anti")
    replace_table(kept.unionByName(updates.select(*old.columns)), path)


def has_files(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(p))
