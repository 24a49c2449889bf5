"""One report per building block, applied to the whole training or holdout log.

Each shows a single operator's output next to the row keys, so the operator can be
checked on real data in isolation (the SQL constants state the expected result).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysort.functions import features as feat
from staysort.functions.labels import blended_label, position_grade, relevance_label
from staysort.operators.cleaning import (
    AFFINITY_FILL,
    REVIEW_SCORE_FILL,
    drop_outliers as keep_prices,
    fit_cleaning,
    sanitize_nonfinite as to_finite,
)
from staysort.operators.ranking import rank_within_search as rank_rows
from staysort.operators.rates import attach_rates_fitted, attach_rates_stored
from staysort.operators.sampling import search_bookings
from staysort.plans import tables
from staysort.plans.preparation import PREPARE_TRAIN_TABLE_SQL, prepare_train_table
from staysort.plans.ranker import fit_ranker
from staysort.plans.sql import HOLDOUT_NAN_FREE, IMPRESSIONS_NAN_FREE

KEYS = ("srch_id", "prop_id")


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the keys and the model's raw columns, renaming the outcome flags."""
    df = tables.impressions(spark, data_dir)
    return df.select(
        *KEYS,
        "price_usd",
        "prop_starrating",
        F.col("booking_bool").alias("booked"),
        F.col("click_bool").alias("clicked"),
    )


PROJECT_COLUMNS_SQL = """
SELECT srch_id, prop_id, price_usd, prop_starrating, booking_bool AS booked, click_bool AS clicked
FROM search_impressions
"""


def drop_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows priced at most 50,000 or without a price."""
    return keep_prices(tables.impressions(spark, data_dir)).select(*KEYS, "price_usd")


DROP_OUTLIERS_SQL = f"""
SELECT srch_id, prop_id, price_usd FROM ({IMPRESSIONS_NAN_FREE})
WHERE price_usd IS NULL OR price_usd <= 50000
"""


def fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review score and query affinity with their constant fills."""
    df = tables.impressions(spark, data_dir)
    return df.select(
        *KEYS,
        F.coalesce("prop_review_score", F.lit(REVIEW_SCORE_FILL)).alias("prop_review_score"),
        F.coalesce("srch_query_affinity_score", F.lit(AFFINITY_FILL)).alias("srch_query_affinity_score"),
    )


FILL_CONSTANT_SQL = f"""
SELECT srch_id, prop_id, coalesce(prop_review_score, 0.0) AS prop_review_score,
       coalesce(srch_query_affinity_score, -326.5675) AS srch_query_affinity_score
FROM ({IMPRESSIONS_NAN_FREE})
"""


def fill_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location score 2 and visitor history with their medians over all rows."""
    df = tables.impressions(spark, data_dir)
    st = fit_cleaning(df)
    return df.select(
        *KEYS,
        F.coalesce("prop_location_score2", F.lit(st.location_score2_median).cast("double")).alias("prop_location_score2"),
        F.coalesce("visitor_hist_starrating", F.lit(st.hist_starrating_median).cast("double")).alias("visitor_hist_starrating"),
        F.coalesce("visitor_hist_adr_usd", F.lit(st.hist_adr_median).cast("double")).alias("visitor_hist_adr_usd"),
    )


FILL_MEDIAN_SQL = f"""
WITH t AS ({IMPRESSIONS_NAN_FREE}),
s AS (SELECT median(prop_location_score2) AS l2, median(visitor_hist_starrating) AS hs,
             median(visitor_hist_adr_usd) AS ha FROM t)
SELECT srch_id, prop_id, coalesce(prop_location_score2, s.l2) AS prop_location_score2,
       coalesce(visitor_hist_starrating, s.hs) AS visitor_hist_starrating,
       coalesce(visitor_hist_adr_usd, s.ha) AS visitor_hist_adr_usd
FROM t, s
"""


def fill_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance with its upper quartile over all rows."""
    df = tables.impressions(spark, data_dir)
    q = fit_cleaning(df).distance_q75
    return df.select(
        *KEYS,
        F.coalesce("orig_destination_distance", F.lit(q).cast("double")).alias("orig_destination_distance"),
    )


FILL_QUANTILE_SQL = f"""
WITH t AS ({IMPRESSIONS_NAN_FREE}),
s AS (SELECT quantile_cont(orig_destination_distance, 0.75) AS q FROM t)
SELECT srch_id, prop_id, coalesce(orig_destination_distance, s.q) AS orig_destination_distance FROM t, s
"""


def sanitize_nonfinite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earlier recipe's price gap (infinite when one price is 0) with non-finite
    values turned into missing and then refilled with 1.1."""
    df = tables.impressions(spark, data_dir).select(
        *KEYS, feat.usd_diff(one_zero=float("inf")).alias("usd_diff")
    )
    return to_finite(df, {"usd_diff": feat.USD_DIFF_MISSING})


_USD_DIFF = """CASE WHEN visitor_hist_adr_usd IS NULL OR price_usd IS NULL THEN 1.1
  WHEN visitor_hist_adr_usd > 0 AND price_usd > 0 THEN abs(log10(visitor_hist_adr_usd) - log10(price_usd))
  ELSE 1.1 END"""

SANITIZE_NONFINITE_SQL = f"""
SELECT srch_id, prop_id, {_USD_DIFF} AS usd_diff FROM ({IMPRESSIONS_NAN_FREE})
"""


def _features(spark: SparkSession, data_dir: str, name: str, expr) -> DataFrame:
    return tables.impressions(spark, data_dir).select(*KEYS, expr.alias(name))


def starrating_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """|visitor's past stars - hotel stars| per raw row, 6 when missing."""
    return _features(spark, data_dir, "starrating_diff", feat.starrating_diff())


STARRATING_DIFF_SQL = f"""
SELECT srch_id, prop_id, coalesce(abs(visitor_hist_starrating - prop_starrating), 6.0) AS starrating_diff
FROM ({IMPRESSIONS_NAN_FREE})
"""


def usd_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """|log10 past spend - log10 price| per raw row, 1.1 when missing or a price is 0."""
    return _features(spark, data_dir, "usd_diff", feat.usd_diff())


USD_DIFF_SQL = SANITIZE_NONFINITE_SQL


def ad_vs_real(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star rating minus review score per raw row."""
    return _features(spark, data_dir, "ad_vs_real", feat.ad_vs_real())


AD_VS_REAL_SQL = f"""
SELECT srch_id, prop_id, (prop_starrating - prop_review_score)::DOUBLE AS ad_vs_real FROM ({IMPRESSIONS_NAN_FREE})
"""


def avg_comp_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the present competitor rate flags per raw row, 0 when none."""
    return _features(spark, data_dir, "avg_comp_rate", feat.avg_comp_rate())


_N_COMP = " + ".join(f"(comp{i}_rate IS NOT NULL)::INTEGER" for i in range(1, 9))
_SUM_COMP = " + ".join(f"coalesce(comp{i}_rate, 0)::DOUBLE" for i in range(1, 9))
AVG_COMP_RATE_SQL = f"""
SELECT srch_id, prop_id, CASE WHEN ({_N_COMP}) > 0 THEN ({_SUM_COMP}) / ({_N_COMP}) ELSE 0.0 END AS avg_comp_rate
FROM search_impressions
"""


def search_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar month of each search."""
    return _features(spark, data_dir, "month", feat.search_month())


SEARCH_MONTH_SQL = """
SELECT srch_id, prop_id, month(date_time)::INTEGER AS month FROM search_impressions
"""


def composite_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Room count and booking window, and adults and children, packed with log-wide maxima."""
    df = tables.impressions(spark, data_dir)
    st = fit_cleaning(df)
    return df.select(
        *KEYS,
        feat.composite("srch_room_count", "srch_booking_window", F.lit(st.max_booking_window)).alias("roomcount_bookwindow"),
        feat.composite("srch_adults_count", "srch_children_count", F.lit(st.max_children_count)).alias("adultcount_childrencount"),
    )


COMPOSITE_FEATURES_SQL = f"""
WITH t AS ({IMPRESSIONS_NAN_FREE}),
m AS (SELECT max(srch_booking_window) FILTER (WHERE price_usd IS NULL OR price_usd <= 50000) AS mw,
             max(srch_children_count) FILTER (WHERE price_usd IS NULL OR price_usd <= 50000) AS mc FROM t)
SELECT srch_id, prop_id, (srch_room_count * m.mw + srch_booking_window)::INTEGER AS roomcount_bookwindow,
       (srch_adults_count * m.mc + srch_children_count)::INTEGER AS adultcount_childrencount
FROM t, m
"""


def same_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 when visitor and hotel share a country, else 0."""
    return _features(spark, data_dir, "bool_same_country", feat.same_country())


SAME_COUNTRY_SQL = """
SELECT srch_id, prop_id, CASE WHEN visitor_location_country_id = prop_country_id THEN 1 ELSE 0 END AS bool_same_country
FROM search_impressions
"""


def relevance_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graded label: 5 booked, 1 clicked, 0 otherwise."""
    return _features(spark, data_dir, "score", relevance_label())


RELEVANCE_LABEL_SQL = """
SELECT srch_id, prop_id, (CASE WHEN booking_bool = 1 THEN 5 WHEN click_bool = 1 THEN 1 ELSE 0 END)::INTEGER AS score
FROM search_impressions
"""


def position_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade of the display slot."""
    return _features(spark, data_dir, "score_position", position_grade())


POSITION_GRADE_SQL = """
SELECT srch_id, prop_id, (CASE WHEN position = 1 THEN 5 WHEN position = 2 THEN 4 WHEN position BETWEEN 3 AND 5 THEN 3
  WHEN position BETWEEN 6 AND 10 THEN 2 ELSE 1 END)::INTEGER AS score_position
FROM search_impressions
"""


def blended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relevance grade plus position grade."""
    return _features(spark, data_dir, "new_score", blended_label())


BLENDED_LABEL_SQL = """
SELECT srch_id, prop_id, ((CASE WHEN booking_bool = 1 THEN 5 WHEN click_bool = 1 THEN 1 ELSE 0 END)
  + (CASE WHEN position = 1 THEN 5 WHEN position = 2 THEN 4 WHEN position BETWEEN 3 AND 5 THEN 3
          WHEN position BETWEEN 6 AND 10 THEN 2 ELSE 1 END))::INTEGER AS new_score
FROM search_impressions
"""


def attach_rates_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training row with its hotel's rates from the same rows (1.92 / 2.74 for zero)."""
    df = tables.impressions(spark, data_dir)
    return attach_rates_fitted(df).select(*KEYS, "booked_percentage", "clicked_percentage")


ATTACH_RATES_TRAIN_SQL = """
WITH r AS (SELECT prop_id, 100 * count(*) FILTER (WHERE booking_bool = 1) / count(*) AS bp,
                  100 * count(*) FILTER (WHERE click_bool = 1) / count(*) AS cp
           FROM search_impressions GROUP BY prop_id)
SELECT srch_id, t.prop_id, coalesce(nullif(bp, 0), 1.92) AS booked_percentage,
       coalesce(nullif(cp, 0), 2.74) AS clicked_percentage
FROM search_impressions t LEFT JOIN r ON t.prop_id = r.prop_id
"""


def attach_rates_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each holdout row with the stored rates (stored zeros kept; 1.92 / 2.74 if absent)."""
    df = tables.holdout(spark, data_dir)
    return attach_rates_stored(df, tables.stored_rates(spark, data_dir)).select(
        *KEYS, "booked_percentage", "clicked_percentage"
    )


ATTACH_RATES_TEST_SQL = f"""
SELECT srch_id, t.prop_id, coalesce(r.booked_percentage, 1.92) AS booked_percentage,
       coalesce(r.clicked_percentage, 2.74) AS clicked_percentage
FROM ({HOLDOUT_NAN_FREE}) t LEFT JOIN hotel_rates r ON t.prop_id = r.prop_id
"""


def keep_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of the searches with exactly one booking (a semi-join on the ids)."""
    df = tables.impressions(spark, data_dir)
    ids = search_bookings(df).where(F.col("bookings") == 1).select("srch_id")
    return df.join(ids, "srch_id", "left_semi").select(*KEYS, "booking_bool")


KEEP_SEARCHES_SQL = """
SELECT srch_id, prop_id, booking_bool FROM search_impressions
WHERE srch_id IN (SELECT srch_id FROM search_impressions GROUP BY srch_id
                  HAVING count(*) FILTER (WHERE booking_bool = 1) = 1)
"""


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and holdout keys stacked, repeats kept, with the source of each row."""
    train = tables.impressions(spark, data_dir).select(*KEYS, F.lit("train").alias("source"))
    held = tables.holdout(spark, data_dir).select(*KEYS, F.lit("holdout").alias("source"))
    return train.unionByName(held)


UNION_ALL_SQL = """
SELECT srch_id, prop_id, 'train' AS source FROM search_impressions
UNION ALL SELECT srch_id, prop_id, 'holdout' FROM holdout_impressions
"""


def rank_within_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each search's hotels ranked by the external model's score (missing last, ties by hotel)."""
    return rank_rows(tables.ranker_scores(spark, data_dir), "score").select(*KEYS, "rank")


RANK_WITHIN_SEARCH_SQL = f"""
SELECT srch_id, prop_id, row_number() OVER (PARTITION BY srch_id
  ORDER BY score DESC NULLS LAST, prop_id ASC NULLS LAST)::INTEGER AS rank
FROM (SELECT srch_id, prop_id, CASE WHEN lower(score::VARCHAR) IN ('nan', '-nan') THEN NULL ELSE score END AS score
      FROM ranker_scores)
"""


def add_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The derived features of the prepared training table, with the keys."""
    return prepare_train_table(spark, data_dir).select(
        *KEYS,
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


def early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """The boosting history summarised: rounds fitted, best round and its NDCG@5."""
    state = fit_ranker(spark, data_dir)
    best = state.best_round()
    return spark.createDataFrame(
        [(len(state.history), best, float(state.history[best - 1]) if best else None)],
        "rounds_fitted int, best_round int, best_validation_ndcg double",
    )


ADD_FEATURES_SQL = f"""
SELECT srch_id, prop_id, starrating_diff, usd_diff, ad_vs_real, booked_percentage, clicked_percentage,
       avg_comp_rate, roomcount_bookwindow, adultcount_childrencount, bool_same_country
FROM ({PREPARE_TRAIN_TABLE_SQL})
"""
