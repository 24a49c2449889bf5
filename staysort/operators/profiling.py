"""Profiles of an impression log: counts, distributions, column statistics, histograms,
box-plot numbers and correlations. Each returns the table behind a chart, not the chart.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staysort.functions.features import same_country, search_month
from staysort.operators.ordinal import exact_quantiles
from staysort.session import materialize


def value_counts(df: DataFrame, column: str = "prop_id") -> DataFrame:
    """Rows per value of `column`, missing counted as a value of its own."""
    return df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))


def search_totals(df: DataFrame, query: str = "srch_id") -> DataFrame:
    """Per search: rows shown, bookings and clicks."""
    return df.groupBy(query).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("booking_bool") == 1).alias("bookings"),
        F.count_if(F.col("click_bool") == 1).alias("clicks"),
    )


def search_total_distribution(df: DataFrame) -> DataFrame:
    """How many searches have each total of bookings, and of clicks."""
    per = search_totals(df)
    stacked = per.select(
        F.explode(
            F.array(
                F.struct(F.lit("bookings").alias("measure"), F.col("bookings").alias("total")),
                F.struct(F.lit("clicks").alias("measure"), F.col("clicks").alias("total")),
            )
        ).alias("m")
    ).select("m.measure", F.col("m.total").cast("long").alias("total"))
    return stacked.groupBy("measure", "total").agg(F.count(F.lit(1)).alias("searches"))


def position_counts(df: DataFrame) -> DataFrame:
    """Booked and clicked rows per display position (positions with any)."""
    booked = F.col("booking_bool") == 1
    clicked = F.col("click_bool") == 1
    return (
        df.where(F.col("position").isNotNull() & (booked | clicked))
        .groupBy("position")
        .agg(F.count_if(booked).alias("booked"), F.count_if(clicked).alias("clicked"))
    )


def list_length_distribution(df: DataFrame, query: str = "srch_id", item: str = "prop_id") -> DataFrame:
    """How many searches show each number of distinct hotels (a missing hotel id does
    not count; a search showing none has length 0)."""
    pairs = df.select(query, item).distinct()
    lengths = pairs.groupBy(query).agg(F.count(item).cast("long").alias("list_length"))
    return lengths.groupBy("list_length").agg(F.count(F.lit(1)).alias("searches"))


def monthly_search_profile(df: DataFrame) -> DataFrame:
    """Per calendar month of the search time: searches, rows, clicks and bookings."""
    return (
        df.withColumn("month", search_month("date_time"))
        .groupBy("month")
        .agg(
            F.count_distinct("srch_id").alias("searches"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("click_bool") == 1).alias("clicks"),
            F.count_if(F.col("booking_bool") == 1).alias("bookings"),
        )
        .where(F.col("month").isNotNull())
    )


def click_rate_by_position(df: DataFrame) -> DataFrame:
    """Per (random_bool, position): impressions, clicks, bookings and click-through rate."""
    return (
        df.where(F.col("position").isNotNull())
        .groupBy("random_bool", "position")
        .agg(
            F.count(F.lit(1)).alias("impressions"),
            F.count_if(F.col("click_bool") == 1).alias("clicks"),
            F.count_if(F.col("booking_bool") == 1).alias("bookings"),
        )
        .withColumn("ctr", F.col("clicks") / F.col("impressions"))
    )


def booking_rate_by_segment(df: DataFrame) -> DataFrame:
    """Booking and click rates per (star rating, same country)."""
    return (
        df.withColumn("same_country", same_country())
        .groupBy("prop_starrating", "same_country")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("booking_bool") == 1).alias("bookings"),
            F.count_if(F.col("click_bool") == 1).alias("clicks"),
        )
        .withColumns(
            {
                "booked_percentage": F.lit(100) * F.col("bookings") / F.col("n_rows"),
                "clicked_percentage": F.lit(100) * F.col("clicks") / F.col("n_rows"),
            }
        )
    )


def null_audit(df: DataFrame) -> DataFrame:
    """Columns with at least one missing value, and how many (one scan, then unpivot)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    long = counts.unpivot([], list(df.columns), "column_name", "n_missing")
    return long.where(F.col("n_missing") > 0).select(
        "column_name", F.col("n_missing").cast("long")
    )


def non_finite_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: n_bad = NULL, NaN or infinite cells over `columns`; all_finite."""
    bad = [
        F.when(
            F.col(c).isNull()
            | F.isnan(F.col(c).cast("double"))
            | (F.abs(F.col(c).cast("double")) == F.lit(float("inf"))),
            1,
        ).otherwise(0)
        for c in columns
    ]
    total = sum(bad[1:], bad[0])
    return df.agg(F.coalesce(F.sum(total), F.lit(0)).cast("long").alias("n_bad")).select(
        (F.col("n_bad") == 0).alias("all_finite"), "n_bad"
    )


def _stack(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                    for c in columns
                ]
            )
        ).alias("cv")
    ).select("cv.column_name", "cv.value")


def column_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: present count, min, max, exact 0.75 quantile and zero count."""
    agg = _stack(df, columns).groupBy("column_name").agg(
        F.count("value").alias("n_present"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.count_if(F.col("value") == 0).alias("n_zero"),
    )
    q = exact_quantiles(df, columns, [0.75]).select("column_name", F.col("value").alias("q75"))
    return agg.join(q, "column_name", "left").select(
        "column_name", "n_present", "min_value", "max_value", "q75", "n_zero"
    )


def box_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Box-plot numbers per column: quartiles, whiskers at the last values within
    1.5 IQR of the box, and counts of values beyond them.

    The quartiles come from the exact distributed quantiles (a few rows per column);
    then one pass over the values finds both whiskers and both outlier counts, since a
    value lies beyond a whisker exactly when it lies beyond the fence.
    """
    q = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    fences = q.groupBy("column_name").agg(
        F.max("n").alias("n_present"),
        F.max(F.when(F.col("q") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("q") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("q") == 0.75, F.col("value"))).alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    low_fence = F.col("q1") - F.lit(1.5) * F.col("iqr")
    high_fence = F.col("q3") + F.lit(1.5) * F.col("iqr")
    values = _stack(df, columns).where(F.col("value").isNotNull())
    # One row per column: the fence table is as small as the column list.
    beyond = (
        values.join(F.broadcast(fences), "column_name")
        .groupBy("column_name")
        .agg(
            F.min(F.when(F.col("value") >= low_fence, F.col("value"))).alias("lower_whisker"),
            F.max(F.when(F.col("value") <= high_fence, F.col("value"))).alias("upper_whisker"),
            F.count_if(F.col("value") < low_fence).alias("n_low"),
            F.count_if(F.col("value") > high_fence).alias("n_high"),
        )
    )
    return fences.join(beyond, "column_name", "left").select(
        "column_name",
        F.col("n_present").cast("long"),
        "q1",
        "median",
        "q3",
        "lower_whisker",
        "upper_whisker",
        F.coalesce("n_low", F.lit(0)).cast("long").alias("n_low"),
        F.coalesce("n_high", F.lit(0)).cast("long").alias("n_high"),
    )


def equal_width_histogram(
    df: DataFrame, column: str, low: float, high: float, bins: int
) -> DataFrame:
    """Counts in `bins` equal bins over [low, high]; the last bin is closed, values
    outside are ignored, empty bins are kept."""
    width = (high - low) / bins
    v = F.col(column).cast("double")
    inside = df.where(v.isNotNull() & (v >= low) & (v <= high))
    counts = inside.groupBy(
        F.least(F.floor((v - F.lit(low)) / F.lit(width)) + 1, F.lit(bins)).cast("int").alias("bin")
    ).agg(F.count(F.lit(1)).alias("n"))
    spark = df.sparkSession
    grid = spark.createDataFrame(
        [(k, low + width * (k - 1), low + width * k) for k in range(1, bins + 1)],
        "bin int, lower double, upper double",
    )
    return grid.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def edge_bin(value: Column, edges: Sequence[float]) -> Column:
    """1-based bin of `value` over explicit edges; half-open bins except the last, which
    is closed; NULL outside the edges. Comparisons, not arithmetic, so an edge value
    always lands in the bin it starts."""
    inner = [F.when(value >= F.lit(float(e)), 1).otherwise(0) for e in edges[1:-1]]
    idx = sum(inner[1:], inner[0]) + 1 if inner else F.lit(1)
    return F.when(
        value.isNotNull() & (value >= F.lit(float(edges[0]))) & (value <= F.lit(float(edges[-1]))),
        idx,
    ).cast("int")


def edge_histogram(
    df: DataFrame, value: Column, edges: Sequence[float], group: Column, group_values: Sequence[str]
) -> DataFrame:
    """Counts per (group, bin) on explicit edges, empty bins included."""
    counts = (
        df.select(group.alias("segment"), edge_bin(value, edges).alias("bin"))
        .where(F.col("bin").isNotNull() & F.col("segment").isNotNull())
        .groupBy("segment", "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    spark = df.sparkSession
    grid = spark.createDataFrame(
        [
            (g, k + 1, float(edges[k]), float(edges[k + 1]))
            for g in group_values
            for k in range(len(edges) - 1)
        ],
        "segment string, bin int, lower double, upper double",
    )
    return grid.join(counts, ["segment", "bin"], "left").select(
        "segment", "bin", "lower", "upper", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


_CORR_STATS = T.StructType(
    [
        T.StructField("a", T.IntegerType()),
        T.StructField("b", T.IntegerType()),
        T.StructField("n", T.LongType()),
        T.StructField("mean_a", T.DoubleType()),
        T.StructField("mean_b", T.DoubleType()),
        T.StructField("m2_a", T.DoubleType()),
        T.StructField("m2_b", T.DoubleType()),
        T.StructField("c_ab", T.DoubleType()),
        T.StructField("low_a", T.DoubleType()),
        T.StructField("high_a", T.DoubleType()),
        T.StructField("low_b", T.DoubleType()),
        T.StructField("high_b", T.DoubleType()),
    ]
)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every pair on pairwise-complete rows, strict lower triangle.

    Each task reduces its rows to centred co-moment matrices (NumPy on Arrow batches,
    merged with Chan et al.'s update), so a task emits k(k-1)/2 rows whatever its size.
    The partial moments are then combined across tasks with a Spark aggregate that uses
    the same update in closed form.
    """
    names = list(columns)
    k = len(names)
    pairs = [(a, b) for a in range(k) for b in range(a)]
    ia = np.array([p[0] for p in pairs], dtype=np.int32)
    ib = np.array([p[1] for p in pairs], dtype=np.int32)
    selected = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(names)])

    # One value near the middle of each column, taken off everywhere: the products stay accurate
    # even if a few rows hold absurd values.
    middles = selected.agg(*[F.percentile_approx(F.nanvl(c, F.lit(None)), 0.5, 100).alias(c) for c in selected.columns])
    shift = np.array([v or 0.0 for v in middles.first()])

    def _merge(acc, part):
        """Chan et al.'s pairwise update of counts, means and centred second moments; the
        smallest and largest values tell later whether a column is constant."""
        if acc is None:
            return part
        n1, ma1, mb1, qa1, qb1, c1, low1, high1 = acc
        n2, ma2, mb2, qa2, qb2, c2, low2, high2 = part
        n = n1 + n2
        w = n1 * n2 / np.maximum(n, 1)
        frac = n2 / np.maximum(n, 1)
        da, db = ma2 - ma1, mb2 - mb1
        return (
            n, ma1 + da * frac, mb1 + db * frac, qa1 + qa2 + da * da * w, qb1 + qb2 + db * db * w,
            c1 + c2 + da * db * w, np.minimum(low1, low2), np.maximum(high1, high2),
        )

    def _batch_moments(x: np.ndarray):
        """Pairwise-complete moments of one batch: entry [a, b] covers rows where a and b
        are both present; the mean, squares and range of column a are over those rows."""
        m = ~np.isnan(x)
        mf = m.astype(np.float64)
        x0 = np.where(m, x - shift, 0.0)
        n = mf.T @ mf
        safe = np.maximum(n, 1)
        mean = x0.T @ mf / safe
        raw = (x0 * x0).T @ mf
        squares = np.maximum(raw - n * mean * mean, 0.0)
        products = x0.T @ x0 - n * mean * mean.T
        # A clear variance says that a column varies. Only where rounding could feign or hide a small
        # one are the values themselves looked at.
        low, high = np.where(n > 0, -np.inf, np.inf), np.where(n > 0, np.inf, -np.inf)
        doubtful = (n > 0) & (squares <= 1e-8 * raw)
        for b in np.flatnonzero(doubtful.any(axis=0)):
            columns = np.flatnonzero(doubtful[:, b])
            values = x[np.ix_(m[:, b], columns)]
            low[columns, b], high[columns, b] = np.nanmin(values, axis=0), np.nanmax(values, axis=0)
        return n, mean, mean.T, squares, squares.T, products, low, high

    # The helpers are nested so that the task closure carries them by value.
    def moments(batches):
        acc = None
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = pdf.to_numpy(dtype=np.float64, na_value=np.nan)
            acc = _merge(acc, _batch_moments(x))
        if acc is None:
            return
        n, ma, mb, qa, qb, cab, low, high = acc
        yield pd.DataFrame(
            {
                "a": ia,
                "b": ib,
                "n": n[ia, ib].astype(np.int64),
                "mean_a": ma[ia, ib],
                "mean_b": mb[ia, ib],
                "m2_a": qa[ia, ib],
                "m2_b": qb[ia, ib],
                "c_ab": cab[ia, ib],
                "low_a": low[ia, ib],
                "high_a": high[ia, ib],
                "low_b": low[ib, ia],
                "high_b": high[ib, ia],
            }
        )

    # k(k-1)/2 rows per task; checkpointed so the two merges below read them, not the log.
    parts = materialize(selected.mapInPandas(moments, _CORR_STATS).where(F.col("n") > 0))
    totals = parts.groupBy("a", "b").agg(
        F.sum("n").alias("tn"),
        (F.sum(F.col("n") * F.col("mean_a")) / F.sum("n")).alias("tma"),
        (F.sum(F.col("n") * F.col("mean_b")) / F.sum("n")).alias("tmb"),
    )
    merged = (
        parts.join(F.broadcast(totals), ["a", "b"])  # one row per column pair
        .groupBy("a", "b")
        .agg(
            F.max("tn").alias("n"),
            ((F.min("low_a") < F.max("high_a")) & (F.min("low_b") < F.max("high_b"))).alias("varies"),
            F.sum(F.col("m2_a") + F.col("n") * F.pow(F.col("mean_a") - F.col("tma"), 2)).alias("saa"),
            F.sum(F.col("m2_b") + F.col("n") * F.pow(F.col("mean_b") - F.col("tmb"), 2)).alias("sbb"),
            F.sum(
                F.col("c_ab") + F.col("n") * (F.col("mean_a") - F.col("tma")) * (F.col("mean_b") - F.col("tmb"))
            ).alias("sab"),
        )
    )
    spark = df.sparkSession
    grid = spark.createDataFrame(
        [(int(a), int(b), names[a], names[b]) for a, b in pairs],
        "a int, b int, col_a string, col_b string",
    )
    raw = F.col("sab") / F.sqrt(F.col("saa") * F.col("sbb"))
    r = F.when(
        F.col("varies") & (F.col("saa") > 0) & (F.col("sbb") > 0),
        F.least(F.greatest(raw, F.lit(-1.0)), F.lit(1.0)),
    )
    return grid.join(merged, ["a", "b"], "left").select(
        "col_a",
        "col_b",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        r.alias("r"),
    )
