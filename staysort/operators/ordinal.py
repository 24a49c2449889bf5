"""Global row positions and exact quantiles without a single-task sort.

A window with no partition runs in one task, and Spark's exact `percentile` keeps every
distinct value of a group in one buffer. Both break on very large tables. Here a range
partitioning spreads the total order over many tasks; only one small row per partition
(its count) is combined, into offsets that are broadcast back. That table's size is
bounded by the number of partitions, which the caller controls.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staysort.session import checkpoint_root, materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return int(partitions)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_ordinal(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str = "ordinal",
    partitions: int | None = None,
) -> DataFrame:
    """Add `name`: the 0-based place of each row in the total order `order_by`.

    Rows equal in every sort key get consecutive places in an arbitrary order; a scan
    row id breaks the tie so that even a huge group of copies spreads over partitions.
    The numbered rows are checkpointed, so the places stay fixed if a task is rerun.
    """
    return ordinal_and_count(df, order_by, name, partitions)[0]


def ordinal_and_count(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str = "ordinal",
    partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """`with_ordinal` plus the row count, which comes free with the partition offsets."""
    spark = df.sparkSession
    keys = [F.col(c) if isinstance(c, str) else c for c in order_by]
    salted = df.withColumn("_tie", F.monotonically_increasing_id())
    ranged = (
        salted.repartitionByRange(_partitions(df, partitions), *keys, F.col("_tie"))
        .sortWithinPartitions(*keys, F.col("_tie"))
        .withColumn("_row_id", F.monotonically_increasing_id())
        .drop("_tie")
    )
    numbered = materialize(ranged)
    # One row per non-empty partition: a table bounded by the partition count.
    counts = (
        numbered.groupBy(F.shiftright("_row_id", _LOCAL_BITS).alias("_part")).count().collect()
    )
    offsets, total = [], 0
    for row in sorted(counts, key=lambda r: r["_part"]):
        offsets.append((int(row["_part"]), total))
        total += int(row["count"])
    offset_table = spark.createDataFrame(offsets, "_part long, _offset long")
    local = F.col("_row_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    out = (
        numbered.withColumn("_part", F.shiftright("_row_id", _LOCAL_BITS))
        .join(F.broadcast(offset_table), "_part")
        .withColumn(name, (F.col("_offset") + local).cast("long"))
        .drop("_part", "_offset", "_row_id")
    )
    return out, total


def value_positions(
    values: DataFrame,
    group_col: str,
    value_col: str,
    weight_col: str,
    partitions: int | None = None,
) -> DataFrame:
    """For distinct (group, value) rows with a weight, add `_start`: the total weight of
    the same group's rows with a smaller value. Rows must be unique in (group, value).
    """
    checkpoint_root(values.sparkSession)
    ranged = (
        values.repartitionByRange(_partitions(values, partitions), group_col, value_col)
        .sortWithinPartitions(group_col, value_col)
        .withColumn("_part", F.spark_partition_id())
    )
    earlier = (
        Window.partitionBy("_part", group_col)
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local = materialize(
        ranged.withColumn("_local", F.coalesce(F.sum(weight_col).over(earlier), F.lit(0)).cast("long"))
    )
    totals = local.groupBy("_part", group_col).agg(F.sum(weight_col).alias("_total"))
    before = (
        Window.partitionBy(group_col)
        .orderBy("_part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(
        "_part",
        group_col,
        F.coalesce(F.sum("_total").over(before), F.lit(0)).cast("long").alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), ["_part", group_col])
        .withColumn("_start", F.col("_offset") + F.col("_local"))
        .drop("_part", "_offset", "_local")
    )


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    partitions: int | None = None,
) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    For n present values and probability q the result is at h = q (n - 1): the value at
    rank floor(h) plus (h - floor(h)) times the gap to the next one. NULL and NaN are
    skipped; a column without present values gives NULL. Returns one row per
    (column_name, q) with `value` and the present count `n`.

    Values are first counted per distinct value (a map-side aggregate, so a column with
    few distinct values shuffles almost nothing and a value held by a third of all rows
    is a single row), then ranked by a range partitioning.
    """
    spark = df.sparkSession
    stacked = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(c).cast("double").alias("value"),
                    )
                    for c in columns
                ]
            )
        ).alias("cv")
    ).select("cv.column_name", "cv.value")
    present = stacked.where(F.col("value").isNotNull() & ~F.isnan("value"))
    distinct = present.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_w"))
    positions = value_positions(distinct, "column_name", "value", "_w", partitions)
    # Present counts: one row per column.
    sizes = {
        r["column_name"]: int(r["n"])
        for r in positions.groupBy("column_name").agg(F.sum("_w").alias("n")).collect()
    }
    targets = []
    for c in columns:
        n = sizes.get(c, 0)
        for q in probabilities:
            if n:
                h = float(q) * (n - 1)
                targets.append((c, float(q), n, h, math.floor(h), math.ceil(h)))
            else:
                targets.append((c, float(q), 0, None, None, None))
    wanted = sorted({(c, r) for c, _, n, _, lo, hi in targets if n for r in (lo, hi)})
    found: dict = {}
    if wanted:
        picks = spark.createDataFrame(wanted, "column_name string, rank long")
        # At most two order statistics per (column, probability) come back.
        hits = (
            positions.join(F.broadcast(picks), "column_name")
            .where((F.col("rank") >= F.col("_start")) & (F.col("rank") < F.col("_start") + F.col("_w")))
            .select("column_name", "rank", "value")
            .collect()
        )
        found = {(r["column_name"], r["rank"]): r["value"] for r in hits}
    rows = []
    for c, q, n, h, lo, hi in targets:
        if not n:
            rows.append((c, q, 0, None))
            continue
        lo_v, hi_v = found[(c, lo)], found[(c, hi)]
        value = lo_v if lo == hi else lo_v + (h - lo) * (hi_v - lo_v)
        rows.append((c, q, n, value))
    return spark.createDataFrame(rows, "column_name string, q double, n long, value double")


def quantile_row(quantiles: DataFrame, spec: Sequence[tuple[str, str, float]]) -> DataFrame:
    """Pivot `exact_quantiles` output into one row: (output name, column, q) per field."""
    q = quantiles
    return q.agg(
        *[
            F.max(F.when((F.col("column_name") == c) & (F.col("q") == p), F.col("value"))).alias(out)
            for out, c, p in spec
        ]
    )
