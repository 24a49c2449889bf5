"""Running the streaming jobs over a data folder to completion and reading their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staysort.schema import IMPRESSIONS_SCHEMA
from staysort.session import work_dir
from staysort.sources.tables import table_path
from staysort.streaming import jobs


def _source(data_dir: str) -> str:
    return table_path(data_dir, "search_impressions")


def stream_hotel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-hotel rates maintained by the streaming job after all input is processed."""
    base = work_dir(spark, "stream_hotel_rates")
    q = jobs.start_hotel_rates(spark, _source(data_dir), f"{base}/table", f"{base}/checkpoint")
    q.awaitTermination()
    return jobs.hotel_rates_table(spark, f"{base}/table")


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day activity maintained by the streaming job after all input is processed."""
    base = work_dir(spark, "stream_daily_activity")
    q = jobs.start_daily_activity(spark, _source(data_dir), f"{base}/table", f"{base}/checkpoint")
    q.awaitTermination()
    return jobs.daily_activity_table(spark, f"{base}/table")


def stream_dedupe_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct rows written by the streaming de-duplication job."""
    base = work_dir(spark, "stream_dedupe")
    q = jobs.start_dedupe(spark, _source(data_dir), f"{base}/rows", f"{base}/checkpoint")
    q.awaitTermination()
    return spark.read.schema(IMPRESSIONS_SCHEMA).parquet(f"{base}/rows")


STREAM_HOTEL_RATES_SQL = """
SELECT prop_id, count(*)::BIGINT AS impressions,
       count(*) FILTER (WHERE booking_bool = 1)::BIGINT AS bookings,
       count(*) FILTER (WHERE click_bool = 1)::BIGINT AS clicks,
       100 * count(*) FILTER (WHERE booking_bool = 1) / count(*) AS booked_percentage,
       100 * count(*) FILTER (WHERE click_bool = 1) / count(*) AS clicked_percentage
FROM search_impressions GROUP BY prop_id
"""

STREAM_DAILY_ACTIVITY_SQL = """
SELECT date_time::DATE AS day, count(DISTINCT srch_id)::BIGINT AS searches, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE click_bool = 1)::BIGINT AS clicks,
       count(*) FILTER (WHERE booking_bool = 1)::BIGINT AS bookings
FROM search_impressions WHERE date_time IS NOT NULL GROUP BY 1
"""
