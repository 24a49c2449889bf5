"""Validation and de-duplication of raw impression rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Validation rules, checked in this order; a row is reported with the first it breaks.
RULES = (
    "missing_key",
    "bad_flag",
    "booked_not_clicked",
    "bad_position",
    "bad_price",
)


def _flag_ok(c: str):
    return F.col(c).isNotNull() & F.col(c).isin(0, 1)


def first_broken_rule(df: DataFrame) -> DataFrame:
    """Add `reason`: the first rule the row breaks, or NULL for a valid row.

    NaN must already be NULL (the table readers do that).
    """
    reason = (
        F.when(
            F.col("srch_id").isNull() | F.col("prop_id").isNull() | F.col("date_time").isNull(),
            F.lit("missing_key"),
        )
        .when(~(_flag_ok("click_bool") & _flag_ok("booking_bool")), F.lit("bad_flag"))
        .when((F.col("booking_bool") == 1) & (F.col("click_bool") == 0), F.lit("booked_not_clicked"))
        .when(F.col("position").isNull() | (F.col("position") < 1), F.lit("bad_position"))
        .when(F.col("price_usd").isNull() | (F.col("price_usd") < 0), F.lit("bad_price"))
    )
    return df.withColumn("reason", reason)


def split_valid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows that pass every rule, failing rows with all columns plus `reason`)."""
    checked = first_broken_rule(df)
    return (
        checked.where(F.col("reason").isNull()).drop("reason"),
        checked.where(F.col("reason").isNotNull()),
    )


def quarantine_report(df: DataFrame) -> DataFrame:
    """srch_id, prop_id and reason of every row that breaks a rule, repeats included."""
    return first_broken_rule(df).where(F.col("reason").isNotNull()).select(
        "srch_id", "prop_id", "reason"
    )


def duplicate_pairs(df: DataFrame) -> DataFrame:
    """(srch_id, prop_id) pairs with more than one row: rows and distinct full rows.

    Full rows are counted first (a map-side combined aggregate, so a pile of copies
    shrinks to one row before any pair-level work), then grouped by pair.
    """
    variants = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        variants.groupBy("srch_id", "prop_id")
        .agg(
            F.sum("_copies").cast("long").alias("n_rows"),
            F.count(F.lit(1)).cast("long").alias("n_variants"),
        )
        .where(F.col("n_rows") > 1)
    )


def dedupe(df: DataFrame) -> DataFrame:
    """One row per distinct full row; NULL equals NULL."""
    return df.dropDuplicates()
