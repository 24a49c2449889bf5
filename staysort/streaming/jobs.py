"""Streaming jobs over an impression log that arrives as Parquet files.

Each job reads the folder as a file stream with the declared schema, keeps its state
in the Structured Streaming checkpoint (so a restart resumes exactly where the last
committed micro-batch ended) and maintains its results table idempotently.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staysort.functions.columns import nan_to_null
from staysort.schema import IMPRESSIONS_SCHEMA, double_columns
from staysort.streaming.tables import (
    has_files,
    read_current,
    upsert,
)

HOTEL_TABLE_SCHEMA = (
    "prop_id bigint, impressions bigint, bookings bigint, clicks bigint, "
    "booked_percentage double, clicked_percentage double"
)
DAY_SEARCH_SCHEMA = "srch_id bigint, n_rows bigint, clicks bigint, bookings bigint, batch bigint, day date"
DAY_TABLE_SCHEMA = "searches bigint, n_rows bigint, clicks bigint, bookings bigint, day date"

# Rows may arrive this long after rows with later search times and still count.
LATENESS = "21 days"


def event_time(ts: str = "date_time") -> Column:
    """A search time without zone as an instant, wall clock read as UTC.

    Watermarks need a zoned timestamp; reading the wall clock as UTC keeps day windows
    on calendar days whatever the session time zone.
    """
    epoch = F.lit(datetime.datetime(1970, 1, 1))
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, F.col(ts)))


def stream_source(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as it is, a single file as a glob
    that matches only that file."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        name = p.getName()
        return f"{p.getParent().toString()}/[{name[0]}]{name[1:]}"
    return path


def read_log_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The log folder (or file pattern) as a stream, with NaN read as NULL."""
    reader = spark.readStream.schema(IMPRESSIONS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = reader.parquet(stream_source(spark, source))
    return raw.withColumns({c: nan_to_null(c) for c in double_columns(IMPRESSIONS_SCHEMA)})


def _run(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_hotel_rates(
    spark: SparkSession, source: str, table: str, checkpoint: str, *, available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Per-hotel impressions, bookings, clicks and percentages, updated every micro-batch.

    The aggregation emits the hotels a batch touched with their running totals
    (update mode); the batch upserts them into the results table by prop_id.
    """
    log = read_log_stream(spark, source, files_per_batch)
    totals = log.groupBy("prop_id").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.count_if(F.col("booking_bool") == 1).alias("bookings"),
        F.count_if(F.col("click_bool") == 1).alias("clicks"),
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        updates = batch.select(
            "prop_id",
            "impressions",
            "bookings",
            "clicks",
            (F.lit(100) * F.col("bookings") / F.col("impressions")).alias("booked_percentage"),
            (F.lit(100) * F.col("clicks") / F.col("impressions")).alias("clicked_percentage"),
        )
        upsert(batch.sparkSession, updates, table, ["prop_id"], HOTEL_TABLE_SCHEMA)

    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
    )
    return _run(writer, available_now)


def hotel_rates_table(spark: SparkSession, table: str) -> DataFrame:
    return read_current(spark, table, HOTEL_TABLE_SCHEMA)


def start_daily_activity(
    spark: SparkSession, source: str, table: str, checkpoint: str, *, available_now: bool = True,
    files_per_batch: int | None = None, lateness: str = LATENESS,
) -> StreamingQuery:
    """Searches, rows, clicks and bookings per day of search time.

    Rows are counted per (day window, search) in event-time windows with a watermark
    of `lateness`, so state for a day is dropped only once no row can still arrive
    for it. Each batch appends its searches' new totals; readers take the newest total
    of each search. Nothing written before is touched, so a batch that stops half-way or
    is replayed loses and doubles nothing.
    """
    log = read_log_stream(spark, source, files_per_batch)
    per_search = (
        log.withColumn("_event", event_time())
        .withWatermark("_event", lateness)
        .groupBy(F.window("_event", "1 day").alias("w"), F.to_date("date_time").alias("day"), "srch_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("click_bool") == 1).alias("clicks"),
            F.count_if(F.col("booking_bool") == 1).alias("bookings"),
        )
    )
    lateness_days = int(lateness.split()[0]) if lateness.split()[-1].startswith("day") else 0

    def merge(batch: DataFrame, batch_id: int) -> None:
        updates = batch.select("srch_id", "n_rows", "clicks", "bookings", F.lit(batch_id).cast("long").alias("batch"), "day")
        updates.write.mode("append").partitionBy("day").parquet(f"{table}/by_search")
        if lateness_days:
            _append_finished_days(batch.sparkSession, table, lateness_days)

    writer = (
        per_search.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
    )
    return _run(writer, available_now)


def _searches_by_day(spark: SparkSession, table: str) -> DataFrame:
    """Every total that a batch has written, by day and search."""
    return spark.read.schema(DAY_SEARCH_SCHEMA).parquet(f"{table}/by_search")


def _day_totals(searches: DataFrame) -> DataFrame:
    """Totals per day over the newest row of each search."""
    newest = searches.groupBy("day", "srch_id").agg(
        F.max_by(F.struct("n_rows", "clicks", "bookings"), "batch").alias("last")
    )
    return newest.groupBy("day").agg(
        F.count(F.lit(1)).alias("searches"),
        *[F.sum(f"last.{c}").alias(c) for c in ("n_rows", "clicks", "bookings")],
    )


def _in_one_file(days: DataFrame) -> DataFrame:
    """The few rows of `days` in one partition; the work behind them stays with many tasks."""
    return days.repartition(1)


def _append_finished_days(spark: SparkSession, table: str, lateness_days: int) -> None:
    """Append days that can no longer change (a full lateness period after the newest
    day seen) to the finished-days table, each day once even if a batch is replayed.

    Days close in order, so only those after the last finished one are read."""
    searches = _searches_by_day(spark, table)
    newest = searches.agg(F.max("day")).first()[0]
    if newest is None:
        return
    closed = searches.where(F.col("day") <= newest - datetime.timedelta(days=lateness_days + 1))
    if has_files(spark, f"{table}/finished_days"):
        last = finished_days_table(spark, table).agg(F.max("day")).first()[0]
        if last is not None:
            closed = closed.where(F.col("day") > last)
    _in_one_file(_day_totals(closed)).write.mode("append").parquet(f"{table}/finished_days")


def finished_days_table(spark: SparkSession, table: str) -> DataFrame:
    """Days appended once they were closed for late rows."""
    return spark.read.schema(DAY_TABLE_SCHEMA).parquet(f"{table}/finished_days")


def daily_activity_table(spark: SparkSession, table: str) -> DataFrame:
    if has_files(spark, f"{table}/by_search"):
        days = _day_totals(_searches_by_day(spark, table))
    else:
        days = spark.createDataFrame([], DAY_TABLE_SCHEMA)
    return days.select("day", "searches", "n_rows", "clicks", "bookings")


def start_dedupe(
    spark: SparkSession, source: str, output: str, checkpoint: str, *, available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append each distinct full row once to a Parquet folder.

    The state holds every distinct row seen (copies may arrive arbitrarily far apart),
    spread over the state store's partitions by row hash; the file sink's commit log
    makes the output exactly-once across restarts.
    """
    log = read_log_stream(spark, source, files_per_batch)
    distinct = log.dropDuplicates()
    writer = (
        distinct.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .format("parquet")
        .option("path", output)
    )
    return _run(writer, available_now)
