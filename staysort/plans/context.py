"""Features that look past the single row, and a comparison of the prepared tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysort.operators import context
from staysort.operators.ordinal import value_positions
from staysort.plans import tables
from staysort.plans.preparation import (
    PREPARE_HOLDOUT_TABLE_SQL,
    PREPARE_TRAIN_TABLE_SQL,
    prepare_holdout_table,
    prepare_train_table,
)
from staysort.plans.sql import HOLDOUT_NAN_FREE, IMPRESSIONS_NAN_FREE
from staysort.schema import FEATURES

#: Each place within the result list, and the column it is taken from.
LIST_FEATURES = {
    "price": "price_usd",
    "stars": "prop_starrating",
    "review": "prop_review_score",
    "location1": "prop_location_score1",
    "location2": "prop_location_score2",
    "past_price": "prop_log_historical_price",
    "distance": "orig_destination_distance",
}


def list_relative_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each hotel stands within its own result list, for every row of both logs."""

    def placed(log: DataFrame, name: str) -> DataFrame:
        places = [context.place_in_list(column).alias(feature) for feature, column in LIST_FEATURES.items()]
        lists = context.spread(log.select("srch_id", "prop_id", *LIST_FEATURES.values()), log.count(), "srch_id")
        return lists.select(F.lit(name).alias("log"), "srch_id", "prop_id", *places)

    return placed(tables.impressions(spark, data_dir), "train").unionByName(
        placed(tables.holdout(spark, data_dir), "holdout")
    )


def _places_sql(log: str, rows: str) -> str:
    places = ", ".join(
        f"""CASE WHEN {c} IS NOT NULL THEN (count({c}) OVER (PARTITION BY srch_id ORDER BY {c} RANGE BETWEEN
  UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) + count(*) OVER (PARTITION BY srch_id, {c}) / 2)
  / count({c}) OVER (PARTITION BY srch_id) END AS {name}"""
        for name, c in LIST_FEATURES.items()
    )
    return f"SELECT '{log}' AS log, srch_id, prop_id, {places} FROM ({rows})"


LIST_RELATIVE_FEATURES_SQL = (
    f"{_places_sql('train', IMPRESSIONS_NAN_FREE)} UNION ALL {_places_sql('holdout', HOLDOUT_NAN_FREE)}"
)


def hotel_rates_as_of_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking and click percentage of each shown hotel as known when the search ran."""
    return context.rates_before_search(tables.impressions(spark, data_dir))


HOTEL_RATES_AS_OF_SEARCH_SQL = """
WITH asked AS (SELECT DISTINCT srch_id, prop_id, start_time FROM
                 (SELECT srch_id, prop_id, min(date_time) OVER (PARTITION BY srch_id) AS start_time FROM search_impressions)),
n AS (SELECT a.srch_id, a.prop_id, count(h.prop_id) AS impressions,
             count(*) FILTER (WHERE h.booking_bool = 1) AS bookings, count(*) FILTER (WHERE h.click_bool = 1) AS clicks
      FROM asked a LEFT JOIN search_impressions h ON h.prop_id = a.prop_id AND h.date_time < a.start_time GROUP BY ALL)
SELECT *, CASE WHEN impressions > 0 THEN 100 * bookings / impressions ELSE 1.92 END::DOUBLE AS booked_percentage,
       CASE WHEN impressions > 0 THEN 100 * clicks / impressions ELSE 2.74 END::DOUBLE AS clicked_percentage
FROM n
"""


def position_adjusted_hotel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotel clicks and bookings against what their display positions alone would bring."""
    return context.position_adjusted_rates(tables.impressions(spark, data_dir))


POSITION_ADJUSTED_HOTEL_RATES_SQL = """
WITH usual AS (SELECT random_bool, position, avg((click_bool = 1)::INTEGER) AS c, avg((booking_bool = 1)::INTEGER) AS b
               FROM search_impressions GROUP BY ALL),
h AS (SELECT prop_id, count(*) AS impressions, count(*) FILTER (WHERE click_bool = 1) AS clicks,
             count(*) FILTER (WHERE booking_bool = 1) AS bookings, sum(c) AS expected_clicks, sum(b) AS expected_bookings
      FROM search_impressions JOIN usual USING (random_bool, position) GROUP BY prop_id)
SELECT *, CASE WHEN expected_clicks > 0 THEN clicks / expected_clicks END AS click_ratio,
       CASE WHEN expected_bookings > 0 THEN bookings / expected_bookings END AS booking_ratio
FROM h
"""


def feature_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means and the largest gap between the distributions of each model feature in the two
    prepared tables: a large gap is a feature that means something else when scoring."""

    def stacked(prepared: DataFrame, n_train: int) -> DataFrame:
        pairs = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in FEATURES]
        cells = prepared.select(F.inline(F.array(*pairs))).where("value is not null and not isnan(value)")
        return cells.select("*", F.lit(n_train).alias("train"), F.lit(1 - n_train).alias("holdout"))

    both = stacked(prepare_train_table(spark, data_dir), 1).unionByName(
        stacked(prepare_holdout_table(spark, data_dir), 0)
    )
    # One row per distinct value: the sums of the means come from the values before rounding.
    counted = both.groupBy("feature", F.round("value", 6).alias("rounded")).agg(
        F.sum("train").alias("train"),
        F.sum("holdout").alias("holdout"),
        F.sum(F.col("value") * F.col("train")).alias("train_sum"),
        F.sum(F.col("value") * F.col("holdout")).alias("holdout_sum"),
    )
    below = value_positions(counted, "feature", "rounded", "train").withColumnRenamed("_start", "train_below")
    below = value_positions(below, "feature", "rounded", "holdout").withColumnRenamed("_start", "holdout_below")
    totals = below.groupBy("feature").agg(
        F.sum("train").alias("n_train"),
        F.sum("holdout").alias("n_holdout"),
        F.try_divide(F.sum("train_sum"), F.sum("train")).alias("train_mean"),
        F.try_divide(F.sum("holdout_sum"), F.sum("holdout")).alias("holdout_mean"),
    )
    gap = F.abs(
        F.try_divide(F.col("train_below") + F.col("train"), F.col("n_train"))
        - F.try_divide(F.col("holdout_below") + F.col("holdout"), F.col("n_holdout"))
    )
    distances = below.join(F.broadcast(totals), "feature").groupBy("feature").agg(F.max(gap).alias("distance"))
    names = spark.createDataFrame([(c,) for c in FEATURES], "feature string")
    return names.join(totals, "feature", "left").join(distances, "feature", "left").select(
        "feature",
        F.coalesce("n_train", F.lit(0)).alias("n_train"),
        F.coalesce("n_holdout", F.lit(0)).alias("n_holdout"),
        "train_mean", "holdout_mean", "distance",
    )


_STACKED_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {c}::DOUBLE AS value, {side} AS train FROM {table}"
    for c in FEATURES
    for side, table in ((1, "train"), (0, "holdout"))
)

FEATURE_SKEW_SQL = f"""
WITH train AS MATERIALIZED ({PREPARE_TRAIN_TABLE_SQL}), holdout AS MATERIALIZED ({PREPARE_HOLDOUT_TABLE_SQL}),
cells AS (SELECT * FROM ({_STACKED_SQL}) WHERE value IS NOT NULL),
v AS (SELECT feature, round(value, 6) AS x, sum(train) AS t, sum(1 - train) AS h FROM cells GROUP BY ALL),
s AS (SELECT feature, sum(t) OVER w / sum(t) OVER (PARTITION BY feature) AS a,
             sum(h) OVER w / sum(h) OVER (PARTITION BY feature) AS b FROM v WINDOW w AS (PARTITION BY feature ORDER BY x)),
d AS (SELECT feature, max(abs(a - b)) AS distance FROM s GROUP BY feature)
SELECT feature, count(*) FILTER (WHERE train = 1) AS n_train, count(*) FILTER (WHERE train = 0) AS n_holdout,
       avg(value) FILTER (WHERE train = 1) AS train_mean, avg(value) FILTER (WHERE train = 0) AS holdout_mean,
       max(distance) AS distance
FROM cells JOIN d USING (feature) GROUP BY feature
"""
