"""Cleaning and preparation jobs over the training and holdout logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysort.operators.cleaning import (
    fill_values,
    fit_cleaning,
    clean_impressions as clean,
)
from staysort.operators.profiling import non_finite_cells
from staysort.operators.ranking import top_k_per_search
from staysort.operators.rates import BOOKED_FILL
from staysort.operators.sampling import NotEnoughRows, search_bookings
from staysort.plans import tables
from staysort.plans.prepare import (
    feature_matrix as to_feature_matrix,
    prepare_baseline,
    prepare_holdout,
    prepare_train,
    prepare_train_balanced,
)
from staysort.plans.sql import HOLDOUT_NAN_FREE, IMPRESSIONS_NAN_FREE
from staysort.schema import FEATURES, IMPRESSION_COLUMNS


def clean_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training log imputed (statistics over all rows) and without price outliers."""
    return clean(tables.impressions(spark, data_dir))


def _fill_cte(source: str) -> str:
    return f"""t AS ({source}),
s AS (SELECT quantile_cont(orig_destination_distance, 0.75) AS dq,
             quantile_cont(prop_location_score2, 0.5) AS l2,
             quantile_cont(visitor_hist_starrating, 0.5) AS hs,
             quantile_cont(visitor_hist_adr_usd, 0.5) AS ha FROM t),
c AS (SELECT t.* REPLACE (
        coalesce(orig_destination_distance, s.dq) AS orig_destination_distance,
        coalesce(prop_review_score, 0.0) AS prop_review_score,
        coalesce(prop_location_score2, s.l2) AS prop_location_score2,
        coalesce(srch_query_affinity_score, -326.5675) AS srch_query_affinity_score,
        coalesce(visitor_hist_starrating, s.hs) AS visitor_hist_starrating,
        coalesce(visitor_hist_adr_usd, s.ha) AS visitor_hist_adr_usd)
      FROM t, s WHERE price_usd IS NULL OR price_usd <= 50000),
m AS (SELECT max(srch_booking_window) AS mw, max(srch_children_count) AS mc FROM c)"""


CLEAN_IMPRESSIONS_SQL = f"""
WITH {_fill_cte(IMPRESSIONS_NAN_FREE)}
SELECT {", ".join(IMPRESSION_COLUMNS)} FROM c
"""


def cleaning_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted cleaning state of the training log as one row."""
    return fit_cleaning(tables.impressions(spark, data_dir)).to_frame(spark)


CLEANING_STATISTICS_SQL = f"""
WITH {_fill_cte(IMPRESSIONS_NAN_FREE)}
SELECT s.dq AS distance_q75, s.l2 AS location_score2_median, s.hs AS hist_starrating_median,
       s.ha AS hist_adr_median, m.mw::INTEGER AS max_booking_window, m.mc::INTEGER AS max_children_count
FROM s, m
"""


def approx_cleaning_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill values from `percentile_approx`: bounded memory, rank error at most n / 10000."""
    return fill_values(tables.impressions(spark, data_dir), approximate=True, accuracy=10000)


def filter_segment(
    spark: SparkSession, data_dir: str, segment: str = "clicked_not_booked", srch_id: int | None = None
) -> DataFrame:
    """Rows of one behavioural segment: booked, clicked, clicked_not_booked or one search."""
    df = tables.impressions(spark, data_dir)
    booked = F.col("booking_bool") == 1
    clicked = F.col("click_bool") == 1
    conditions = {
        "booked": booked,
        "clicked": clicked,
        "clicked_not_booked": clicked & (F.col("booking_bool") == 0),
    }
    if segment == "search":
        return df.where(F.col("srch_id") == F.lit(srch_id))
    return df.where(conditions[segment])


FILTER_SEGMENT_SQL = f"""
SELECT * FROM ({IMPRESSIONS_NAN_FREE}) WHERE click_bool = 1 AND booking_bool = 0
"""


def prepare_train_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared training table: features, graded label, no outliers."""
    return prepare_train(tables.impressions(spark, data_dir))


_USD_DIFF_TRAIN = """CASE WHEN visitor_hist_adr_usd IS NULL OR price_usd IS NULL THEN 1.1
  WHEN visitor_hist_adr_usd > 0 AND price_usd > 0 THEN abs(log10(visitor_hist_adr_usd) - log10(price_usd))
  ELSE 1.1 END"""

_AVG_COMP = (
    "CASE WHEN ("
    + " + ".join(f"(comp{i}_rate IS NOT NULL)::INTEGER" for i in range(1, 9))
    + ") > 0 THEN ("
    + " + ".join(f"coalesce(comp{i}_rate, 0)::DOUBLE" for i in range(1, 9))
    + ") / ("
    + " + ".join(f"(comp{i}_rate IS NOT NULL)::INTEGER" for i in range(1, 9))
    + ") ELSE 0.0 END"
)

_FEATURE_SELECT = f"""visitor_location_country_id, visitor_hist_starrating, prop_country_id,
  prop_starrating, prop_review_score, prop_location_score1, prop_location_score2, prop_log_historical_price,
  price_usd, srch_booking_window, srch_adults_count, orig_destination_distance,
  coalesce(abs(visitor_hist_starrating - prop_starrating), 6.0) AS starrating_diff,
  {_USD_DIFF_TRAIN} AS usd_diff,
  (prop_starrating - prop_review_score)::DOUBLE AS ad_vs_real,
  {{booked}} AS booked_percentage, {{clicked}} AS clicked_percentage,
  {_AVG_COMP} AS avg_comp_rate,
  (srch_room_count * m.mw + srch_booking_window)::INTEGER AS roomcount_bookwindow,
  (srch_adults_count * m.mc + srch_children_count)::INTEGER AS adultcount_childrencount,
  CASE WHEN visitor_location_country_id = prop_country_id THEN 1 ELSE 0 END AS bool_same_country,
  prop_brand_bool, promotion_flag, srch_destination_id, srch_length_of_stay"""

PREPARE_TRAIN_TABLE_SQL = f"""
WITH {_fill_cte(IMPRESSIONS_NAN_FREE)},
r AS (SELECT prop_id, 100 * count(*) FILTER (WHERE booking_bool = 1) / count(*) AS bp,
             100 * count(*) FILTER (WHERE click_bool = 1) / count(*) AS cp FROM c GROUP BY prop_id)
SELECT srch_id, prop_id, position,
  {_FEATURE_SELECT.format(booked="coalesce(nullif(r.bp, 0), 1.92)", clicked="coalesce(nullif(r.cp, 0), 2.74)")},
  (CASE WHEN booking_bool = 1 THEN 5 WHEN click_bool = 1 THEN 1 ELSE 0 END)::INTEGER AS score
FROM c LEFT JOIN r USING (prop_id), m
"""


def prepare_holdout_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared holdout table with stored hotel rates."""
    return prepare_holdout(tables.holdout(spark, data_dir), tables.stored_rates(spark, data_dir))


PREPARE_HOLDOUT_TABLE_SQL = f"""
WITH {_fill_cte(HOLDOUT_NAN_FREE)}
SELECT srch_id, prop_id,
  {_FEATURE_SELECT.format(booked="coalesce(r.booked_percentage, 1.92)", clicked="coalesce(r.clicked_percentage, 2.74)")}
FROM c LEFT JOIN hotel_rates r USING (prop_id), m
"""


def balance_size(df: DataFrame) -> int:
    """The size of the smaller class of searches: those with one booking, those with none."""
    counts = search_bookings(df).groupBy("bookings").count().where(F.col("bookings").isin(0, 1)).collect()
    sizes = {r["bookings"]: r["count"] for r in counts}
    if not (sizes.get(0) and sizes.get(1)):
        raise NotEnoughRows("a class of searches is empty")
    return min(sizes[0], sizes[1])


def prepare_train_balanced_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced searches (seeds 22 and 13), then the training preparation on them."""
    df = tables.impressions(spark, data_dir)
    return prepare_train_balanced(df, balance_size(df))


def prepare_baseline_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earlier recipe on balanced searches: constant fills and fewer features."""
    df = tables.impressions(spark, data_dir)
    return prepare_baseline(df, balance_size(df))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """qid, label and ordered feature array of the prepared training table."""
    return to_feature_matrix(prepare_train_table(spark, data_dir))


FEATURE_MATRIX_SQL = f"""
SELECT srch_id AS qid, score::DOUBLE AS label,
       [{", ".join(f"{c}::DOUBLE" for c in FEATURES)}] AS features
FROM ({PREPARE_TRAIN_TABLE_SQL})
"""


def finite_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the 21 features and the label of every prepared row are finite."""
    return non_finite_cells(prepare_train_table(spark, data_dir), list(FEATURES) + ["score"])


FINITE_CHECK_SQL = f"""
SELECT coalesce(sum(bad), 0) = 0 AS all_finite, coalesce(sum(bad), 0)::BIGINT AS n_bad FROM (
  SELECT {" + ".join(f"(CASE WHEN {c} IS NULL OR NOT isfinite({c}::DOUBLE) THEN 1 ELSE 0 END)" for c in list(FEATURES) + ["score"])} AS bad
  FROM ({PREPARE_TRAIN_TABLE_SQL}))
"""


def top_hotels_per_search(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each holdout search, the k hotels with the highest stored booking percentage.

    Distinct pairs first, then a left join to the stored rates (1.92 for an unknown
    hotel), then a per-search top-k that Spark limits before the shuffle.
    """
    pairs = tables.holdout(spark, data_dir).select("srch_id", "prop_id").distinct()
    rates = tables.stored_rates(spark, data_dir).select("prop_id", "booked_percentage")
    scored = pairs.join(rates, "prop_id", "left").withColumn(
        "booked_percentage", F.coalesce("booked_percentage", F.lit(BOOKED_FILL))
    )
    return top_k_per_search(scored, "booked_percentage", k).select(
        "srch_id", "prop_id", "booked_percentage", "rank"
    )


TOP_HOTELS_PER_SEARCH_SQL = """
SELECT srch_id, prop_id, booked_percentage, rank::INTEGER AS rank FROM (
  SELECT p.srch_id, p.prop_id, coalesce(r.booked_percentage, 1.92) AS booked_percentage,
         row_number() OVER (PARTITION BY p.srch_id
           ORDER BY coalesce(r.booked_percentage, 1.92) DESC NULLS LAST, p.prop_id ASC NULLS LAST) AS rank
  FROM (SELECT DISTINCT srch_id, prop_id FROM holdout_impressions) p
  LEFT JOIN hotel_rates r USING (prop_id))
WHERE rank <= 5
"""
