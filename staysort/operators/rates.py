"""Per-hotel booking and click rates, and attaching them to impression rows.

A hotel's rates come from one `groupBy(prop_id)` whose counts combine map-side, so a
hotel shown in a third of all searches costs no more than any other. The rates table
grows with the number of hotels, not with the log, and the join to the rows is left
to Catalyst and adaptive execution (broadcast when the measured size allows it, a
skew-split sort-merge join otherwise).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staysort.session import stored

# Fills for a hotel without rates: the log-wide booking and click percentages.
BOOKED_FILL = 1.92
CLICKED_FILL = 2.74


def item_counts(df: DataFrame, key: str = "prop_id") -> DataFrame:
    """Per hotel: impressions, bookings and clicks (missing flags count as not 1)."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("impressions"),
        F.count_if(F.col("booking_bool") == 1).alias("bookings"),
        F.count_if(F.col("click_bool") == 1).alias("clicks"),
    )


def item_rates(df: DataFrame, key: str = "prop_id") -> DataFrame:
    """Per hotel: counts and percentages `bookings / impressions * 100` (0 when none)."""
    return item_counts(df, key).select(
        key,
        "impressions",
        "bookings",
        "clicks",
        (F.col("bookings") / F.col("impressions") * 100).alias("booked_percentage"),
        (F.col("clicks") / F.col("impressions") * 100).alias("clicked_percentage"),
    )


def hotel_rates(df: DataFrame, key: str = "prop_id") -> DataFrame:
    """The stored form: prop_id, booked_percentage, clicked_percentage (`100 * n / rows`)."""
    return item_counts(df, key).select(
        key,
        (F.lit(100) * F.col("bookings") / F.col("impressions")).alias("booked_percentage"),
        (F.lit(100) * F.col("clicks") / F.col("impressions")).alias("clicked_percentage"),
    )


def training_rates(df: DataFrame, key: str = "prop_id") -> DataFrame:
    """The percentages that `attach_rates_fitted` gives the rows of each hotel in `df`: those of
    `hotel_rates`, with the fills for a hotel never booked or never clicked."""
    return hotel_rates(df, key).select(
        key,
        F.coalesce(F.nullif("booked_percentage", F.lit(0.0)), F.lit(BOOKED_FILL)).alias("booked_percentage"),
        F.coalesce(F.nullif("clicked_percentage", F.lit(0.0)), F.lit(CLICKED_FILL)).alias("clicked_percentage"),
    )


def attach_rates_fitted(
    df: DataFrame,
    *,
    booked_fill: float = BOOKED_FILL,
    clicked_fill: float = CLICKED_FILL,
    zero_is_missing: bool = True,
    key: str = "prop_id",
) -> DataFrame:
    """Attach rates computed on `df` itself.

    With `zero_is_missing` (the training recipe), a hotel never booked gets
    `booked_fill` and one never clicked `clicked_fill`; otherwise zeros are kept.
    """
    # Read back from storage, small rates are broadcast and the log is not shuffled; with large
    # ones the rows of a hotel that is shown very often can be split over several tasks.
    rates = stored(hotel_rates(df, key), "fitted_rates")
    out = df.join(rates, key, "left")
    if zero_is_missing:
        return out.withColumns(
            {
                "booked_percentage": F.coalesce(
                    F.nullif(F.col("booked_percentage"), F.lit(0.0)), F.lit(booked_fill)
                ),
                "clicked_percentage": F.coalesce(
                    F.nullif(F.col("clicked_percentage"), F.lit(0.0)), F.lit(clicked_fill)
                ),
            }
        )
    return out.withColumns(
        {
            "booked_percentage": F.coalesce("booked_percentage", F.lit(0.0)),
            "clicked_percentage": F.coalesce("clicked_percentage", F.lit(0.0)),
        }
    )


def attach_rates_stored(
    df: DataFrame,
    rates: DataFrame,
    *,
    booked_fill: float = BOOKED_FILL,
    clicked_fill: float = CLICKED_FILL,
    key: str = "prop_id",
) -> DataFrame:
    """Attach stored rates; stored zeros stay 0, a hotel absent from `rates` gets the fills."""
    stored = rates.select(key, "booked_percentage", "clicked_percentage")
    return df.join(stored, key, "left").withColumns(
        {
            "booked_percentage": F.coalesce("booked_percentage", F.lit(booked_fill)),
            "clicked_percentage": F.coalesce("clicked_percentage", F.lit(clicked_fill)),
        }
    )


def rates_drift(stored: DataFrame, log: DataFrame, key: str = "prop_id") -> DataFrame:
    """Stored against current percentages for hotels in both tables."""
    current = hotel_rates(log, key).select(
        key,
        F.col("booked_percentage").alias("current_booked"),
        F.col("clicked_percentage").alias("current_clicked"),
    )
    old = stored.select(
        key,
        F.col("booked_percentage").alias("stored_booked"),
        F.col("clicked_percentage").alias("stored_clicked"),
    )
    return old.join(current, key, "inner").select(
        key,
        "stored_booked",
        "current_booked",
        (F.col("current_booked") - F.col("stored_booked")).alias("booked_diff"),
        "stored_clicked",
        "current_clicked",
        (F.col("current_clicked") - F.col("stored_clicked")).alias("clicked_diff"),
    )


def refresh_rates(stored: DataFrame, log: DataFrame, key: str = "prop_id") -> DataFrame:
    """Upsert: rates from `log` for its hotels (source 'log'), stored rows for the rest."""
    fresh = hotel_rates(log, key).withColumn("source", F.lit("log"))
    kept = (
        stored.select(key, "booked_percentage", "clicked_percentage")
        .join(fresh.select(key), key, "left_anti")
        .withColumn("source", F.lit("stored"))
    )
    return fresh.unionByName(kept)
