"""Profiling reports over the training and holdout logs.

Each function takes a session and the folder holding the tables and returns the
report as a DataFrame. The SQL constants state the same reports in DuckDB terms and
serve as their tests' expected results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysort.functions.features import starrating_diff, usd_diff
from staysort.operators import profiling, rates
from staysort.operators.ranking import rank_within_search
from staysort.operators.quality import dedupe, duplicate_pairs, first_broken_rule, quarantine_report
from staysort.plans import tables
from staysort.plans.sql import IMPRESSIONS_NAN_FREE
from staysort.schema import ID_COLUMNS, IMPRESSION_COLUMNS, numeric_columns, IMPRESSIONS_SCHEMA

# Columns of the box-plot report: hotel, search and price measures.
BOX_COLUMNS = (
    "prop_starrating",
    "prop_review_score",
    "prop_location_score1",
    "prop_location_score2",
    "srch_adults_count",
    "srch_children_count",
    "srch_room_count",
    "prop_log_historical_price",
    "price_usd",
    "orig_destination_distance",
)

# Numeric columns profiled by column_stats: every numeric column but the ids.
STAT_COLUMNS = tuple(c for c in numeric_columns(IMPRESSIONS_SCHEMA) if c not in ID_COLUMNS)

# Columns of the correlation matrix: all but the search id and the timestamp.
CORRELATION_COLUMNS = tuple(c for c in IMPRESSION_COLUMNS if c not in ("srch_id", "date_time"))

# Bin edges of the gap histograms: whole stars 0..6, and tenths 0..1.2 of a log10 price gap.
STARRATING_EDGES = tuple(float(k) for k in range(0, 7))
USD_EDGES = tuple(k / 10 for k in range(0, 13))


def load_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training log with its declared schema, NaN as NULL, leaked index dropped."""
    return tables.impressions(spark, data_dir)


def quarantine_bad_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that break a log rule, with the first rule broken."""
    return quarantine_report(tables.impressions(spark, data_dir))


QUARANTINE_SQL = f"""
WITH t AS ({IMPRESSIONS_NAN_FREE})
SELECT srch_id, prop_id, reason FROM (
  SELECT srch_id, prop_id, CASE
    WHEN srch_id IS NULL OR prop_id IS NULL OR date_time IS NULL THEN 'missing_key'
    WHEN click_bool IS NULL OR booking_bool IS NULL OR click_bool NOT IN (0, 1)
         OR booking_bool NOT IN (0, 1) THEN 'bad_flag'
    WHEN booking_bool = 1 AND click_bool = 0 THEN 'booked_not_clicked'
    WHEN position IS NULL OR position < 1 THEN 'bad_position'
    WHEN price_usd IS NULL OR price_usd < 0 THEN 'bad_price'
  END AS reason FROM t) WHERE reason IS NOT NULL
"""


def duplicate_impressions_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """(search, hotel) pairs logged more than once: rows and distinct versions."""
    return duplicate_pairs(tables.impressions(spark, data_dir))


DUPLICATE_AUDIT_SQL = f"""
WITH t AS ({IMPRESSIONS_NAN_FREE}),
v AS (SELECT srch_id, prop_id, count(*) AS c FROM (SELECT DISTINCT * FROM t) GROUP BY ALL),
r AS (SELECT srch_id, prop_id, count(*) AS n FROM t GROUP BY ALL)
SELECT r.srch_id, r.prop_id, r.n::BIGINT AS n_rows, v.c::BIGINT AS n_variants
FROM r JOIN v ON r.srch_id IS NOT DISTINCT FROM v.srch_id AND r.prop_id IS NOT DISTINCT FROM v.prop_id
WHERE r.n > 1
"""


def dedupe_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training log without exact repeated rows."""
    return dedupe(tables.impressions(spark, data_dir))


DEDUPE_SQL = f"SELECT DISTINCT * FROM ({IMPRESSIONS_NAN_FREE})"


def value_counts(spark: SparkSession, data_dir: str, column: str = "prop_id") -> DataFrame:
    """Impression rows per hotel (or per value of `column`)."""
    return profiling.value_counts(tables.impressions(spark, data_dir), column)


VALUE_COUNTS_SQL = """
SELECT prop_id AS value, count(*)::BIGINT AS n FROM search_impressions GROUP BY prop_id
"""


def search_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search: rows, bookings and clicks."""
    return profiling.search_totals(tables.impressions(spark, data_dir))


SEARCH_TOTALS_SQL = """
SELECT srch_id, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE booking_bool = 1)::BIGINT AS bookings,
       count(*) FILTER (WHERE click_bool = 1)::BIGINT AS clicks
FROM search_impressions GROUP BY srch_id
"""


def search_total_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many searches have each number of bookings, and of clicks."""
    return profiling.search_total_distribution(tables.impressions(spark, data_dir))


SEARCH_TOTAL_DISTRIBUTION_SQL = f"""
WITH s AS ({SEARCH_TOTALS_SQL})
SELECT 'bookings' AS measure, bookings AS total, count(*)::BIGINT AS searches FROM s GROUP BY bookings
UNION ALL
SELECT 'clicks', clicks, count(*)::BIGINT FROM s GROUP BY clicks
"""


def item_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel: impressions, bookings, clicks and their percentages."""
    return rates.item_rates(tables.impressions(spark, data_dir))


ITEM_RATES_SQL = """
SELECT prop_id, count(*)::BIGINT AS impressions,
       count(*) FILTER (WHERE booking_bool = 1)::BIGINT AS bookings,
       count(*) FILTER (WHERE click_bool = 1)::BIGINT AS clicks,
       count(*) FILTER (WHERE booking_bool = 1) / count(*) * 100 AS booked_percentage,
       count(*) FILTER (WHERE click_bool = 1) / count(*) * 100 AS clicked_percentage
FROM search_impressions GROUP BY prop_id
"""


def position_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booked and clicked rows per display position."""
    return profiling.position_counts(tables.impressions(spark, data_dir))


POSITION_COUNTS_SQL = """
SELECT position, count(*) FILTER (WHERE booking_bool = 1)::BIGINT AS booked,
       count(*) FILTER (WHERE click_bool = 1)::BIGINT AS clicked
FROM search_impressions
WHERE position IS NOT NULL AND (booking_bool = 1 OR click_bool = 1)
GROUP BY position
"""


def list_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many searches show each number of distinct hotels."""
    return profiling.list_length_distribution(tables.impressions(spark, data_dir))


LIST_LENGTH_DISTRIBUTION_SQL = """
SELECT list_length::BIGINT AS list_length, count(*)::BIGINT AS searches FROM (
  SELECT srch_id, count(DISTINCT prop_id) AS list_length FROM search_impressions GROUP BY srch_id)
GROUP BY list_length
"""


def monthly_search_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches, rows, clicks and bookings per calendar month."""
    return profiling.monthly_search_profile(tables.impressions(spark, data_dir))


MONTHLY_SEARCH_PROFILE_SQL = """
SELECT month(date_time)::INTEGER AS month, count(DISTINCT srch_id)::BIGINT AS searches,
       count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE click_bool = 1)::BIGINT AS clicks,
       count(*) FILTER (WHERE booking_bool = 1)::BIGINT AS bookings
FROM search_impressions WHERE date_time IS NOT NULL GROUP BY 1
"""


def click_rate_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions, clicks, bookings and click-through rate per (random_bool, position)."""
    return profiling.click_rate_by_position(tables.impressions(spark, data_dir))


CLICK_RATE_BY_POSITION_SQL = """
SELECT random_bool, position, count(*)::BIGINT AS impressions,
       count(*) FILTER (WHERE click_bool = 1)::BIGINT AS clicks,
       count(*) FILTER (WHERE booking_bool = 1)::BIGINT AS bookings,
       count(*) FILTER (WHERE click_bool = 1) / count(*) AS ctr
FROM search_impressions WHERE position IS NOT NULL GROUP BY random_bool, position
"""


def booking_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking and click rates by star rating and same-country flag."""
    return profiling.booking_rate_by_segment(tables.impressions(spark, data_dir))


BOOKING_RATE_BY_SEGMENT_SQL = """
SELECT prop_starrating, same_country, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE booking_bool = 1)::BIGINT AS bookings,
       count(*) FILTER (WHERE click_bool = 1)::BIGINT AS clicks,
       100 * count(*) FILTER (WHERE booking_bool = 1) / count(*) AS booked_percentage,
       100 * count(*) FILTER (WHERE click_bool = 1) / count(*) AS clicked_percentage
FROM (SELECT *, CASE WHEN visitor_location_country_id = prop_country_id THEN 1 ELSE 0 END AS same_country
      FROM search_impressions)
GROUP BY prop_starrating, same_country
"""


def hotel_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout hotels seen in the training log ('both') or not ('holdout_only')."""
    seen = tables.impressions(spark, data_dir).select("prop_id").distinct()
    held = tables.holdout(spark, data_dir).select("prop_id").where(F.col("prop_id").isNotNull()).distinct()
    known = seen.withColumn("_seen", F.lit(True))
    return held.join(known, "prop_id", "left").select(
        "prop_id",
        F.when(F.col("_seen"), F.lit("both")).otherwise(F.lit("holdout_only")).alias("status"),
    )


HOTEL_KEY_OVERLAP_SQL = """
SELECT h.prop_id, CASE WHEN s.prop_id IS NULL THEN 'holdout_only' ELSE 'both' END AS status
FROM (SELECT DISTINCT prop_id FROM holdout_impressions WHERE prop_id IS NOT NULL) h
LEFT JOIN (SELECT DISTINCT prop_id FROM search_impressions) s ON h.prop_id = s.prop_id
"""


def hotel_rates_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored against current booking and click percentages per hotel."""
    return rates.rates_drift(tables.stored_rates(spark, data_dir), tables.impressions(spark, data_dir))


HOTEL_RATES_DRIFT_SQL = """
WITH c AS (
  SELECT prop_id, 100 * count(*) FILTER (WHERE booking_bool = 1) / count(*) AS cb,
         100 * count(*) FILTER (WHERE click_bool = 1) / count(*) AS cc
  FROM search_impressions GROUP BY prop_id)
SELECT r.prop_id, r.booked_percentage AS stored_booked, c.cb AS current_booked,
       c.cb - r.booked_percentage AS booked_diff, r.clicked_percentage AS stored_clicked,
       c.cc AS current_clicked, c.cc - r.clicked_percentage AS clicked_diff
FROM hotel_rates r JOIN c ON r.prop_id = c.prop_id
"""


def store_hotel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-hotel percentages over the raw training log, in the stored layout."""
    return rates.hotel_rates(tables.impressions(spark, data_dir))


STORE_HOTEL_RATES_SQL = """
SELECT prop_id, 100 * count(*) FILTER (WHERE booking_bool = 1) / count(*) AS booked_percentage,
       100 * count(*) FILTER (WHERE click_bool = 1) / count(*) AS clicked_percentage
FROM search_impressions GROUP BY prop_id
"""


def refresh_hotel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rates upserted with the rates of the current training log."""
    return rates.refresh_rates(tables.stored_rates(spark, data_dir), tables.impressions(spark, data_dir))


REFRESH_HOTEL_RATES_SQL = f"""
WITH c AS ({STORE_HOTEL_RATES_SQL})
SELECT prop_id, booked_percentage, clicked_percentage, 'log' AS source FROM c
UNION ALL
SELECT prop_id, booked_percentage, clicked_percentage, 'stored' FROM hotel_rates
WHERE prop_id NOT IN (SELECT prop_id FROM c WHERE prop_id IS NOT NULL)
"""


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns with missing values and how many."""
    return profiling.null_audit(tables.impressions(spark, data_dir))


NULL_AUDIT_SQL = f"""
WITH t AS ({IMPRESSIONS_NAN_FREE})
SELECT column_name, n_missing::BIGINT AS n_missing FROM (
  UNPIVOT (SELECT {", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in IMPRESSION_COLUMNS)} FROM t)
  ON COLUMNS(*) INTO NAME column_name VALUE n_missing)
WHERE n_missing > 0
"""


def column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present count, min, max, upper quartile and zeros of each numeric column."""
    return profiling.column_stats(tables.impressions(spark, data_dir), STAT_COLUMNS)


COLUMN_STATS_SQL = f"""
WITH t AS ({IMPRESSIONS_NAN_FREE})
{" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c})::BIGINT AS n_present, min({c})::DOUBLE AS min_value, "
    f"max({c})::DOUBLE AS max_value, quantile_cont({c}::DOUBLE, 0.75) AS q75, "
    f"count(*) FILTER (WHERE {c} = 0)::BIGINT AS n_zero FROM t"
    for c in STAT_COLUMNS)}
"""


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of ten hotel, search and price columns."""
    return profiling.box_stats(tables.impressions(spark, data_dir), BOX_COLUMNS)


BOX_STATS_SQL = f"""
WITH t AS ({IMPRESSIONS_NAN_FREE}),
v AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c}::DOUBLE AS value FROM t WHERE {c} IS NOT NULL" for c in BOX_COLUMNS)}),
q AS (SELECT column_name, count(*) AS n_present, quantile_cont(value, 0.25) AS q1,
             quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
      FROM v GROUP BY column_name),
w AS (SELECT q.column_name, min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
             max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
      FROM v JOIN q USING (column_name) GROUP BY q.column_name)
SELECT q.column_name, n_present::BIGINT AS n_present, q1, median, q3, lower_whisker, upper_whisker,
       (SELECT count(*) FROM v WHERE v.column_name = q.column_name AND value < lower_whisker)::BIGINT AS n_low,
       (SELECT count(*) FROM v WHERE v.column_name = q.column_name AND value > upper_whisker)::BIGINT AS n_high
FROM q JOIN w USING (column_name)
"""


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of prices in ten bins of width 50 over [0, 500]."""
    return profiling.equal_width_histogram(tables.impressions(spark, data_dir), "price_usd", 0.0, 500.0, 10)


PRICE_HISTOGRAM_SQL = f"""
WITH t AS ({IMPRESSIONS_NAN_FREE}),
g AS (SELECT range::INTEGER AS bin, (range - 1) * 50.0 AS lower, range * 50.0 AS upper FROM range(1, 11)),
c AS (SELECT least(floor(price_usd / 50) + 1, 10)::INTEGER AS bin, count(*) AS n
      FROM t WHERE price_usd >= 0 AND price_usd <= 500 GROUP BY 1)
SELECT g.bin, g.lower, g.upper, coalesce(c.n, 0)::BIGINT AS n FROM g LEFT JOIN c USING (bin)
"""


def segment_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star-rating and price-gap histograms for booked and clicked-only rows."""
    df = tables.impressions(spark, data_dir)
    segment = (
        F.when(F.col("booking_bool") == 1, F.lit("booked"))
        .when((F.col("click_bool") == 1) & (F.col("booking_bool") == 0), F.lit("clicked_not_booked"))
    )
    segments = ["booked", "clicked_not_booked"]
    star = profiling.edge_histogram(df, starrating_diff(), STARRATING_EDGES, segment, segments)
    usd = profiling.edge_histogram(df, usd_diff(one_zero=float("inf")), USD_EDGES, segment, segments)
    return star.select(F.lit("starrating_diff").alias("feature"), "*").unionByName(
        usd.select(F.lit("usd_diff").alias("feature"), "*")
    )


SEGMENT_HISTOGRAMS_SQL = f"""
WITH t AS ({IMPRESSIONS_NAN_FREE}),
s AS (
  SELECT CASE WHEN booking_bool = 1 THEN 'booked'
              WHEN click_bool = 1 AND booking_bool = 0 THEN 'clicked_not_booked' END AS segment,
         coalesce(abs(visitor_hist_starrating - prop_starrating), 6.0) AS sd,
         CASE WHEN visitor_hist_adr_usd IS NULL OR price_usd IS NULL THEN 1.1
              WHEN visitor_hist_adr_usd = 0 AND price_usd = 0 THEN 1.1
              WHEN (visitor_hist_adr_usd = 0 AND price_usd > 0) OR (price_usd = 0 AND visitor_hist_adr_usd > 0) THEN 'Infinity'::DOUBLE
              WHEN visitor_hist_adr_usd > 0 AND price_usd > 0 THEN abs(log10(visitor_hist_adr_usd) - log10(price_usd))
              ELSE 1.1 END AS ud
  FROM t),
g AS (
  SELECT 'starrating_diff' AS feature, seg AS segment, k::INTEGER AS bin, (k - 1)::DOUBLE AS lower, k::DOUBLE AS upper
  FROM range(1, 7) r(k), (VALUES ('booked'), ('clicked_not_booked')) v(seg)
  UNION ALL
  SELECT 'usd_diff', seg, k::INTEGER, (k - 1) / 10, k / 10
  FROM range(1, 13) r(k), (VALUES ('booked'), ('clicked_not_booked')) v(seg)),
c AS (
  SELECT 'starrating_diff' AS feature, segment, least(floor(sd) + 1, 6)::INTEGER AS bin, count(*) AS n
  FROM s WHERE segment IS NOT NULL AND sd >= 0 AND sd <= 6 GROUP BY ALL
  UNION ALL
  SELECT 'usd_diff', segment,
         (1 + {" + ".join(f"(ud >= {k / 10})::INTEGER" for k in range(1, 12))})::INTEGER, count(*)
  FROM s WHERE segment IS NOT NULL AND ud >= 0 AND ud <= 1.2 GROUP BY ALL)
SELECT g.feature, g.segment, g.bin, g.lower, g.upper, coalesce(c.n, 0)::BIGINT AS n
FROM g LEFT JOIN c USING (feature, segment, bin)
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of all column pairs on pairwise-complete rows."""
    return profiling.correlation_matrix(tables.impressions(spark, data_dir), CORRELATION_COLUMNS)


def head_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first `n` rows in key order, then the other columns in table order."""
    df = tables.impressions(spark, data_dir)
    order = [F.col(c).asc_nulls_first() for c in ["srch_id", "prop_id"] + [c for c in df.columns if c not in ("srch_id", "prop_id")]]
    return df.orderBy(*order).limit(n)


HEAD_ROWS_SQL = f"""
SELECT * FROM ({IMPRESSIONS_NAN_FREE})
ORDER BY srch_id NULLS FIRST, prop_id NULLS FIRST,
  {", ".join(f"{c} NULLS FIRST" for c in IMPRESSION_COLUMNS if c not in ("srch_id", "prop_id"))}
LIMIT 5
"""


def alignment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the holdout log against the saved scores, and whether they align.

    Both sides are counted per (search, hotel) pair, joined once (full outer) and
    summed in a single aggregate.
    """
    keys = ["srch_id", "prop_id"]
    held = tables.holdout(spark, data_dir).groupBy(*keys).agg(F.count(F.lit(1)).alias("_h"))
    scores = tables.ranker_scores(spark, data_dir).groupBy(*keys).agg(F.count(F.lit(1)).alias("_s"))
    both = held.join(scores, keys, "full")
    counts = both.agg(
        F.coalesce(F.sum("_h"), F.lit(0)).cast("long").alias("holdout_rows"),
        F.count("_h").alias("holdout_pairs"),
        F.coalesce(F.sum("_s"), F.lit(0)).cast("long").alias("score_rows"),
        F.count_if(F.col("_h").isNotNull() & F.col("_s").isNotNull()).alias("matched_pairs"),
    )
    return counts.withColumn(
        "aligned",
        (F.col("holdout_pairs") == F.col("score_rows")) & (F.col("score_rows") == F.col("matched_pairs")),
    )


ALIGNMENT_CHECK_SQL = """
WITH p AS (SELECT DISTINCT srch_id, prop_id FROM holdout_impressions),
m AS (SELECT count(*) AS c FROM p JOIN (SELECT DISTINCT srch_id, prop_id FROM ranker_scores) s
      ON p.srch_id = s.srch_id AND p.prop_id = s.prop_id)
SELECT (SELECT count(*) FROM holdout_impressions)::BIGINT AS holdout_rows,
       (SELECT count(*) FROM p)::BIGINT AS holdout_pairs,
       (SELECT count(*) FROM ranker_scores)::BIGINT AS score_rows,
       (SELECT c FROM m)::BIGINT AS matched_pairs,
       (SELECT count(*) FROM p) = (SELECT count(*) FROM ranker_scores)
         AND (SELECT count(*) FROM ranker_scores) = (SELECT c FROM m) AS aligned
"""


def approx_price_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate price quartiles per destination (bounded memory per group)."""
    df = tables.impressions(spark, data_dir)
    q = F.percentile_approx("price_usd", [0.25, 0.5, 0.75], accuracy)
    return (
        df.groupBy("srch_destination_id")
        .agg(F.count("price_usd").alias("n_present"), q.alias("_q"))
        .select(
            "srch_destination_id",
            "n_present",
            F.col("_q")[0].alias("q25"),
            F.col("_q")[1].alias("median"),
            F.col("_q")[2].alias("q75"),
        )
    )


def approx_hotels_per_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and distinct hotels per destination.

    Rows are counted per (destination, hotel) before the shuffle, then the pairs per
    destination; both aggregates combine map-side, so a destination with very many rows or
    hotels needs no more memory than others, and the count is exact at every size.
    """
    pairs = tables.impressions(spark, data_dir).groupBy("srch_destination_id", "prop_id").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("srch_destination_id").agg(F.sum("n").alias("n_rows"), F.count("prop_id").alias("hotels"))


def _corr_entry(a: str, b: str) -> str:
    return (
        f"{{'col_a': '{a}', 'col_b': '{b}', 'n': regr_count({a}, {b})::BIGINT, "
        f"'r': CASE WHEN regr_count({a}, {b}) < 2 OR isnan(corr({a}, {b})) THEN NULL "
        f"ELSE corr({a}, {b}) END}}"
    )


CORRELATION_MATRIX_SQL = f"""
WITH t AS ({IMPRESSIONS_NAN_FREE})
SELECT unnest([{", ".join(_corr_entry(CORRELATION_COLUMNS[i], CORRELATION_COLUMNS[j])
                    for i in range(len(CORRELATION_COLUMNS)) for j in range(i))}], recursive := true)
FROM t
"""


def quarantine_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows break each log rule first, and how many pass them all."""
    checked = first_broken_rule(tables.impressions(spark, data_dir))
    return checked.groupBy(F.coalesce("reason", F.lit("valid")).alias("reason")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )


QUARANTINE_REASON_COUNTS_SQL = f"""
SELECT coalesce(reason, 'valid') AS reason, count(*)::BIGINT AS n_rows FROM (
  SELECT CASE
    WHEN srch_id IS NULL OR prop_id IS NULL OR date_time IS NULL THEN 'missing_key'
    WHEN click_bool IS NULL OR booking_bool IS NULL OR click_bool NOT IN (0, 1)
         OR booking_bool NOT IN (0, 1) THEN 'bad_flag'
    WHEN booking_bool = 1 AND click_bool = 0 THEN 'booked_not_clicked'
    WHEN position IS NULL OR position < 1 THEN 'bad_position'
    WHEN price_usd IS NULL OR price_usd < 0 THEN 'bad_price'
  END AS reason FROM ({IMPRESSIONS_NAN_FREE}))
GROUP BY 1
"""


def click_rate_by_price_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions, clicks, bookings and click-through rate by a hotel's price rank in
    its search (1 = cheapest, ties by hotel id; missing prices last).

    One window per search and a map-side combined count per rank.
    """
    ranked = rank_within_search(tables.impressions(spark, data_dir), "price_usd", ascending=True, name="price_rank")
    return (
        ranked.groupBy("price_rank")
        .agg(
            F.count(F.lit(1)).alias("impressions"),
            F.count_if(F.col("click_bool") == 1).alias("clicks"),
            F.count_if(F.col("booking_bool") == 1).alias("bookings"),
        )
        .withColumn("ctr", F.col("clicks") / F.col("impressions"))
    )


CLICK_RATE_BY_PRICE_RANK_SQL = f"""
SELECT price_rank::INTEGER AS price_rank, count(*)::BIGINT AS impressions,
       count(*) FILTER (WHERE click_bool = 1)::BIGINT AS clicks,
       count(*) FILTER (WHERE booking_bool = 1)::BIGINT AS bookings,
       count(*) FILTER (WHERE click_bool = 1) / count(*) AS ctr
FROM (SELECT *, row_number() OVER (PARTITION BY srch_id ORDER BY price_usd ASC NULLS LAST, prop_id ASC NULLS LAST) AS price_rank
      FROM ({IMPRESSIONS_NAN_FREE}))
GROUP BY 1
"""


def site_price_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per point of sale: mean displayed price for one-night and for longer stays, their
    ratio, and the price-to-nights correlation. Sites that show prices per stay rather
    than per night stand out with a ratio near the mean length of longer stays.

    Rows without a price are left out; one map-side combined aggregate by site.
    """
    df = tables.impressions(spark, data_dir).where(F.col("price_usd").isNotNull())
    one = F.col("srch_length_of_stay") == 1
    longer = F.col("srch_length_of_stay") > 1
    price = F.col("price_usd")
    stats = df.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.when(one, price)).alias("mean_price_one_night"),
        F.avg(F.when(longer, price)).alias("mean_price_longer"),
        F.avg(F.when(longer, F.col("srch_length_of_stay").cast("double"))).alias("mean_nights_longer"),
        F.regr_sxy(price, F.col("srch_length_of_stay").cast("double")).alias("_s_price_nights"),
        F.regr_syy(price, F.col("srch_length_of_stay").cast("double")).alias("_s_price"),
        F.regr_sxx(price, F.col("srch_length_of_stay").cast("double")).alias("_s_nights"),
    )
    return stats.select(
        "site_id",
        "n_rows",
        "mean_price_one_night",
        "mean_price_longer",
        "mean_nights_longer",
        F.try_divide(F.col("mean_price_longer"), F.col("mean_price_one_night")).alias("price_ratio"),
        F.when(
            (F.col("_s_price") > 0) & (F.col("_s_nights") > 0),
            F.col("_s_price_nights") / F.sqrt(F.col("_s_price") * F.col("_s_nights")),
        ).alias("price_nights_corr"),
    )


SITE_PRICE_BASIS_SQL = f"""
SELECT site_id, count(*)::BIGINT AS n_rows,
       avg(price_usd) FILTER (WHERE srch_length_of_stay = 1) AS mean_price_one_night,
       avg(price_usd) FILTER (WHERE srch_length_of_stay > 1) AS mean_price_longer,
       avg(srch_length_of_stay::DOUBLE) FILTER (WHERE srch_length_of_stay > 1) AS mean_nights_longer,
       CASE WHEN avg(price_usd) FILTER (WHERE srch_length_of_stay = 1) = 0 THEN NULL
            ELSE avg(price_usd) FILTER (WHERE srch_length_of_stay > 1)
                 / avg(price_usd) FILTER (WHERE srch_length_of_stay = 1) END AS price_ratio,
       CASE WHEN var_pop(price_usd) > 0 AND var_pop(srch_length_of_stay) > 0
            THEN corr(price_usd, srch_length_of_stay) END AS price_nights_corr
FROM ({IMPRESSIONS_NAN_FREE}) WHERE price_usd IS NOT NULL
GROUP BY site_id
"""
