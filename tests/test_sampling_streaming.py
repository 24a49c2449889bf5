"""Exact, partition-independent sampling and splits; streaming jobs that restart from
their checkpoints and end with the batch result."""

import math
import shutil

import pytest
from pyspark.sql import functions as F

from support import duck, normalise
from staysort.operators import sampling
from staysort.operators.ordinal import with_ordinal
from staysort.plans import profiles, streams, tables
from staysort.plans.preparation import balance_size
from staysort.streaming import jobs


def test_ordinal_is_a_permutation_even_with_many_copies(spark):
    rows = [(i % 5,) for i in range(300)] + [(99,)] * 200
    df = spark.createDataFrame(rows, "k long")
    got = with_ordinal(df, ["k"], partitions=7).collect()
    assert sorted(r.ordinal for r in got) == list(range(500))
    by_place = sorted(got, key=lambda r: r.ordinal)
    assert [r.k for r in by_place] == sorted(r[0] for r in rows)


def test_sample_searches_is_exact_and_partition_independent(spark, data_root):
    df = tables.impressions(spark, f"{data_root}/sf0.01")
    a = {r.srch_id for r in sampling.sample_searches(df.repartition(3), 40, 5).collect()}
    b = {r.srch_id for r in sampling.sample_searches(df.repartition(11, "prop_id"), 40, 5).collect()}
    assert len(a) == 40 and a == b
    assert a != {r.srch_id for r in sampling.sample_searches(df, 40, 6).collect()}
    with pytest.raises(sampling.NotEnoughRows):
        sampling.sample_searches(df, 10**6, 5)


def test_balance_rows_has_half_booked(spark, data_root):
    df = tables.impressions(spark, f"{data_root}/odd")
    out = sampling.balance_rows(df)
    booked = out.where("booking_bool = 1").count()
    assert out.count() == 2 * booked == 2 * df.where("booking_bool = 1").count()


def test_balanced_searches_are_whole(spark, data_root):
    df = tables.impressions(spark, f"{data_root}/odd")
    n = balance_size(df)
    out = sampling.balance_searches(df, n)
    per = out.groupBy("srch_id").agg(F.count_if(F.col("booking_bool") == 1).alias("b")).collect()
    assert sorted({r.b for r in per}) == [0, 1]
    assert sum(1 for r in per if r.b == 1) == n == sum(1 for r in per if r.b == 0)
    chosen = [r.srch_id for r in per]
    whole = df.where(F.col("srch_id").isin(chosen)).count()
    assert out.count() == whole


def test_row_split_sizes_and_disjointness(spark, data_root):
    df = tables.impressions(spark, f"{data_root}/odd").select("srch_id", "prop_id", "price_usd", "position")
    split = sampling.split_rows(df, 0.33, 13)
    n = df.count()
    assert split.count() == n
    assert split.where("side = 'test'").count() == math.ceil(0.33 * n)
    again = sampling.split_rows(df.repartition(5), 0.33, 13)
    assert normalise(split.where("side='test'").collect()) == normalise(again.where("side='test'").collect())


@pytest.mark.parametrize("fraction", [0.0, 0.33, 0.5, 1.0])
def test_row_split_is_exact_among_copies(spark, fraction):
    df = spark.range(300).select((F.greatest(F.col("id"), F.lit(200)) - 200).alias("value")).repartition(7)
    split = sampling.split_rows(df, fraction, 13)
    assert split.where("side = 'test'").count() == math.ceil(fraction * 300)
    assert split.count() == 300 and split.where("value = 0").count() == 201


def _copy_parts(spark, data_dir, folder, parts):
    """Write the log as several Parquet files in search-time order: file i holds the
    i-th stretch of time, so rows arrive at most a few days after later-dated ones."""
    df = tables.impressions(spark, data_dir)
    secs = F.unix_timestamp(F.col("date_time").cast("timestamp"))
    lo, hi = df.agg(F.min(secs), F.max(secs)).first()
    width = (hi - lo) / parts + 1
    df = df.withColumn("_slice", F.floor((secs - F.lit(lo)) / F.lit(width)))
    paths = []
    for i in range(parts):
        path = f"{folder}/staging/{i}"
        df.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _publish(spark, src, dest_folder, i):
    """Move a finished file into the watched folder in one rename, as producers do."""
    import glob
    import os

    for f in glob.glob(f"{src}/part-*.parquet"):
        os.makedirs(dest_folder, exist_ok=True)
        shutil.copy(f, f"{dest_folder}/.tmp-{i}")
        os.rename(f"{dest_folder}/.tmp-{i}", f"{dest_folder}/log-{i}.parquet")


@pytest.mark.parametrize("job", ["hotel_rates", "daily_activity", "dedupe"])
def test_stream_restarts_and_matches_batch(spark, data_root, scratch_dir, job):
    data_dir = f"{data_root}/odd"
    parts = _copy_parts(spark, data_dir, scratch_dir, 3)
    source = f"{scratch_dir}/incoming"
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    start = {
        "hotel_rates": jobs.start_hotel_rates,
        "daily_activity": jobs.start_daily_activity,
        "dedupe": jobs.start_dedupe,
    }[job]
    _publish(spark, parts[0], source, 0)
    start(spark, source, out, ckpt, files_per_batch=1).awaitTermination()
    for i in (1, 2):
        _publish(spark, parts[i], source, i)
    start(spark, source, out, ckpt, files_per_batch=1).awaitTermination()
    start(spark, source, out, ckpt, files_per_batch=1).awaitTermination()
    if job == "hotel_rates":
        got, sql = jobs.hotel_rates_table(spark, out), streams.STREAM_HOTEL_RATES_SQL
    elif job == "daily_activity":
        got, sql = jobs.daily_activity_table(spark, out), streams.STREAM_DAILY_ACTIVITY_SQL
    else:
        got, sql = spark.read.parquet(out), profiles.DEDUPE_SQL
    expected = duck(data_dir).sql(sql).fetchall()
    assert normalise(got.collect()) == normalise(expected)
    if job == "daily_activity":
        finished = jobs.finished_days_table(spark, out).collect()
        days = {r.day: r.asDict() for r in got.collect()}
        assert len({r.day for r in finished}) == len(finished) > 0
        assert all(r.asDict() == days[r.day] for r in finished)
        newest = max(days)
        assert all((newest - r.day).days >= 22 for r in finished)


def test_one_task_writes_finished_days_but_does_not_count_them(spark):
    from staysort.streaming import jobs

    rows = spark.range(100).selectExpr(
        "id AS srch_id", "2L AS n_rows", "1L AS clicks", "0L AS bookings", "0L AS batch", "date'2025-03-01' AS day"
    )
    days = jobs._in_one_file(jobs._day_totals(rows))
    assert days.rdd.getNumPartitions() == 1
    assert "Coalesce" not in days._jdf.queryExecution().executedPlan().toString()
    assert [(r["searches"], r["n_rows"]) for r in days.collect()] == [(100, 200)]
