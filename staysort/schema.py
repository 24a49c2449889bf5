"""Column names, declared schemas and the model feature order of a hotel-search log.

One row of an impression log is one hotel shown in the result list of one search.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY_COLUMNS = ("srch_id", "prop_id")

# Columns that only the training log carries: they describe what the user did.
OUTCOME_COLUMNS = ("position", "click_bool", "gross_bookings_usd", "booking_bool")

# Competitor i's price comparison, availability and price gap, i = 1..8.
COMPETITOR_RATE_COLUMNS = tuple(f"comp{i}_rate" for i in range(1, 9))
COMPETITOR_COLUMNS = tuple(
    name
    for i in range(1, 9)
    for name in (f"comp{i}_rate", f"comp{i}_inv", f"comp{i}_rate_percent_diff")
)

_IMPRESSION_FIELDS = (
    [
        ("srch_id", T.LongType()),
        ("date_time", T.TimestampNTZType()),
        ("site_id", T.IntegerType()),
        ("visitor_location_country_id", T.IntegerType()),
        ("visitor_hist_starrating", T.DoubleType()),
        ("visitor_hist_adr_usd", T.DoubleType()),
        ("prop_country_id", T.IntegerType()),
        ("prop_id", T.LongType()),
        ("prop_starrating", T.IntegerType()),
        ("prop_review_score", T.DoubleType()),
        ("prop_brand_bool", T.IntegerType()),
        ("prop_location_score1", T.DoubleType()),
        ("prop_location_score2", T.DoubleType()),
        ("prop_log_historical_price", T.DoubleType()),
        ("position", T.IntegerType()),
        ("price_usd", T.DoubleType()),
        ("promotion_flag", T.IntegerType()),
        ("srch_destination_id", T.IntegerType()),
        ("srch_length_of_stay", T.IntegerType()),
        ("srch_booking_window", T.IntegerType()),
        ("srch_adults_count", T.IntegerType()),
        ("srch_children_count", T.IntegerType()),
        ("srch_room_count", T.IntegerType()),
        ("srch_saturday_night_bool", T.IntegerType()),
        ("srch_query_affinity_score", T.DoubleType()),
        ("orig_destination_distance", T.DoubleType()),
        ("random_bool", T.IntegerType()),
    ]
    + [
        (name, T.DoubleType() if name.endswith("percent_diff") else T.IntegerType())
        for name in COMPETITOR_COLUMNS
    ]
    + [
        ("click_bool", T.IntegerType()),
        ("gross_bookings_usd", T.DoubleType()),
        ("booking_bool", T.IntegerType()),
    ]
)

IMPRESSIONS_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in _IMPRESSION_FIELDS])
IMPRESSION_COLUMNS = tuple(f.name for f in IMPRESSIONS_SCHEMA.fields)

HOLDOUT_SCHEMA = T.StructType(
    [f for f in IMPRESSIONS_SCHEMA.fields if f.name not in OUTCOME_COLUMNS]
)
HOLDOUT_COLUMNS = tuple(f.name for f in HOLDOUT_SCHEMA.fields)

HOTEL_RATES_SCHEMA = T.StructType(
    [
        T.StructField("prop_id", T.LongType(), True),
        T.StructField("booked_percentage", T.DoubleType(), True),
        T.StructField("clicked_percentage", T.DoubleType(), True),
    ]
)

RANKER_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("srch_id", T.LongType(), True),
        T.StructField("prop_id", T.LongType(), True),
        T.StructField("score", T.DoubleType(), True),
    ]
)

RANKING_LINES_SCHEMA = T.StructType([T.StructField("line", T.StringType(), True)])

# Index columns that a pandas round trip leaks into CSV files.
LEAKED_INDEX_COLUMNS = ("_c0", "Unnamed: 0")

# The 21 model features, in the order the ranking dataset numbers them (1-based).
FEATURES = (
    "visitor_location_country_id",
    "visitor_hist_starrating",
    "prop_country_id",
    "prop_starrating",
    "prop_review_score",
    "prop_location_score1",
    "prop_location_score2",
    "prop_log_historical_price",
    "price_usd",
    "srch_booking_window",
    "srch_adults_count",
    "orig_destination_distance",
    "starrating_diff",
    "usd_diff",
    "ad_vs_real",
    "booked_percentage",
    "clicked_percentage",
    "avg_comp_rate",
    "roomcount_bookwindow",
    "adultcount_childrencount",
    "bool_same_country",
)

# Columns of the prepared tables: keys, features, then columns kept for reporting.
PASS_THROUGH = ("prop_brand_bool", "promotion_flag", "srch_destination_id", "srch_length_of_stay")
PREPARED_TRAIN_COLUMNS = ("srch_id", "prop_id", "position") + FEATURES + PASS_THROUGH + ("score",)
PREPARED_HOLDOUT_COLUMNS = ("srch_id", "prop_id") + FEATURES + PASS_THROUGH

# Columns that are identifiers rather than measures.
ID_COLUMNS = (
    "srch_id",
    "prop_id",
    "site_id",
    "visitor_location_country_id",
    "prop_country_id",
    "srch_destination_id",
)


def double_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def numeric_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.NumericType)]
