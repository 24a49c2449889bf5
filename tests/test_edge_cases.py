"""Hand-made rows with known answers, including missing, infinite and tied values."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from staysort.functions.features import avg_comp_rate, composite, same_country, starrating_diff, usd_diff
from staysort.functions.labels import position_grade, relevance_label
from staysort.operators import cleaning, profiling, rates, sampling
from staysort.operators.ordinal import exact_quantiles
from staysort.schema import COMPETITOR_RATE_COLUMNS, IMPRESSIONS_SCHEMA


DAY = datetime.datetime(2025, 2, 1)


def impressions(spark, rows):
    """Rows given as dicts over a few columns; every other log column is NULL."""
    full = [tuple(r.get(f.name) for f in IMPRESSIONS_SCHEMA.fields) for r in rows]
    return spark.createDataFrame(full, IMPRESSIONS_SCHEMA)


def test_outlier_filter_keeps_limit_and_missing(spark):
    df = impressions(spark, [{"price_usd": 50000.0}, {"price_usd": 50000.01}, {"price_usd": None}])
    kept = [r.price_usd for r in cleaning.drop_outliers(df).collect()]
    assert sorted(kept, key=lambda v: (v is None, v)) == [50000.0, None]


def test_median_and_upper_quartile_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)], "x double")
    q = {r.q: (r.value, r.n) for r in exact_quantiles(df, ["x"], [0.5, 0.75]).collect()}
    assert q[0.5] == (2.5, 4)
    assert q[0.75] == (4.75, 4)


def test_quantiles_of_empty_and_single_columns(spark):
    df = spark.createDataFrame([(None, 7.0), (None, None)], "a double, b double")
    q = {(r.column_name, r.q): r.value for r in exact_quantiles(df, ["a", "b"], [0.5]).collect()}
    assert q[("a", 0.5)] is None
    assert q[("b", 0.5)] == 7.0


def test_quantiles_do_not_depend_on_partitioning(spark):
    values = [(float(v % 37) * 1.5,) for v in range(2000)] + [(5.0,)] * 700
    df = spark.createDataFrame(values, "x double")
    a = exact_quantiles(df.repartition(7), ["x"], [0.1, 0.5, 0.9], partitions=3).collect()
    b = exact_quantiles(df.coalesce(1), ["x"], [0.1, 0.5, 0.9], partitions=11).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_finite_check_counts_nan_and_infinities(spark):
    df = spark.createDataFrame([(1.0,), (float("inf"),), (float("-inf"),), (float("nan"),), (None,)], "x double")
    row = profiling.non_finite_cells(df, ["x"]).first()
    assert (row.all_finite, row.n_bad) == (False, 4)
    assert profiling.non_finite_cells(df.where("x = 1.0"), ["x"]).first().all_finite


def test_sanitize_nonfinite_refills_only_named_columns(spark):
    df = spark.createDataFrame(
        [(1.0, float("inf")), (float("-inf"), float("nan")), (None, 2.0)], "usd_diff double, other double"
    )
    got = [tuple(r) for r in cleaning.sanitize_nonfinite(df, {"usd_diff": 1.1}).collect()]
    assert got == [(1.0, None), (1.1, None), (1.1, 2.0)]


def test_starrating_diff(spark):
    df = spark.createDataFrame([(4.5, 3), (None, 3)], "v double, h int")
    got = [r[0] for r in df.select(starrating_diff("v", "h")).collect()]
    assert got == [1.5, 6.0]


def test_usd_diff_sentinels(spark):
    df = spark.createDataFrame([(100.0, 1000.0), (100.0, 0.0), (0.0, 0.0), (None, 100.0)], "a double, p double")
    train = [r[0] for r in df.select(usd_diff("a", "p")).collect()]
    assert train == [1.0, 1.1, 1.1, 1.1]
    earlier = [r[0] for r in df.select(usd_diff("a", "p", one_zero=float("inf"))).collect()]
    assert earlier == [1.0, float("inf"), 1.1, 1.1]


def test_avg_comp_rate(spark):
    cols = ", ".join(f"{c} int" for c in COMPETITOR_RATE_COLUMNS)
    df = spark.createDataFrame([(1, -1, 1, None, None, None, None, None), (None,) * 8], cols)
    got = [r[0] for r in df.select(avg_comp_rate()).collect()]
    assert got[0] == pytest.approx(1 / 3)
    assert got[1] == 0.0


def test_composite_collides_by_design(spark):
    df = spark.createDataFrame([(1, 10), (2, 0)], "room int, window int")
    got = [r[0] for r in df.select(composite("room", "window", F.lit(10))).collect()]
    assert got == [20, 20]


def test_same_country(spark):
    df = spark.createDataFrame([(5, 5), (5, 6), (None, None)], "a int, b int")
    assert [r[0] for r in df.select(same_country("a", "b")).collect()] == [1, 0, 0]


def test_relevance_and_position_grades(spark):
    df = spark.createDataFrame([(1, 1), (1, 0), (0, 1), (0, 0)], "b int, c int")
    assert [r[0] for r in df.select(relevance_label("b", "c")).collect()] == [5, 5, 1, 0]
    pos = spark.createDataFrame([(p,) for p in (1, 2, 3, 5, 6, 10, 11, None)], "position int")
    assert [r[0] for r in pos.select(position_grade()).collect()] == [5, 4, 3, 3, 2, 2, 1, 1]


def test_fitted_and_stored_rates(spark):
    # Hotel 1: 4 impressions, no booking, one click. Hotel 2 is unknown to the stored rates.
    rows = [{"prop_id": 1, "booking_bool": 0, "click_bool": c} for c in (1, 0, 0, 0)]
    df = impressions(spark, rows)
    fitted = rates.attach_rates_fitted(df).select("booked_percentage", "clicked_percentage").first()
    assert tuple(fitted) == (1.92, 25.0)
    stored = rates.hotel_rates(df)
    probe = impressions(spark, [{"prop_id": 1}, {"prop_id": 2}])
    got = {r.prop_id: (r.booked_percentage, r.clicked_percentage)
           for r in rates.attach_rates_stored(probe, stored).collect()}
    assert got == {1: (0.0, 25.0), 2: (1.92, 2.74)}


def test_correlation_pairwise_complete_and_constant(spark):
    df = spark.createDataFrame(
        [(1.0, 1.0, 4.0), (2.0, 3.0, 4.0), (3.0, 2.0, 4.0), (None, 9.0, 4.0)], "x double, y double, z double"
    )
    got = {(r.col_a, r.col_b): (r.n, r.r) for r in profiling.correlation_matrix(df, ["x", "y", "z"]).collect()}
    assert got[("y", "x")][0] == 3
    assert got[("y", "x")][1] == pytest.approx(0.5)
    assert got[("z", "x")][1] is None
    assert got[("z", "y")] == (4, None)


def test_price_histogram_closed_last_bin(spark):
    df = spark.createDataFrame([(0.0,), (50.0,), (500.0,), (500.01,)], "price_usd double")
    got = {r.bin: r.n for r in profiling.equal_width_histogram(df, "price_usd", 0.0, 500.0, 10).collect()}
    assert got == {1: 1, 2: 1, 3: 0, 4: 0, 5: 0, 6: 0, 7: 0, 8: 0, 9: 0, 10: 1}


def test_edge_bins_put_edges_in_their_own_bin(spark):
    edges = [k / 10 for k in range(13)]
    df = spark.createDataFrame([(0.3,), (0.7,), (1.1,), (1.2,), (1.21,), (float("inf"),)], "v double")
    got = [r[0] for r in df.select(profiling.edge_bin(F.col("v"), edges)).collect()]
    assert got == [4, 8, 12, 12, None, None]


def test_balance_searches_keeps_whole_searches(spark):
    rows = [{"srch_id": 1, "booking_bool": 0}, {"srch_id": 1, "booking_bool": 0},
            {"srch_id": 2, "booking_bool": 1}, {"srch_id": 2, "booking_bool": 0},
            {"srch_id": 3, "booking_bool": 1}, {"srch_id": 3, "booking_bool": 1}]
    df = impressions(spark, rows)
    out = sampling.balance_searches(df, 1)
    assert sorted(r.srch_id for r in out.collect()) == [1, 1, 2, 2]
    with pytest.raises(sampling.NotEnoughRows):
        sampling.balance_searches(df, 2)


def test_every_ninth_search_goes_to_validation(spark):
    df = spark.createDataFrame([(q,) for q in range(1, 21)], "srch_id long")
    sides = {r.srch_id: r.side for r in sampling.split_searches(df).collect()}
    assert sorted(q for q, s in sides.items() if s == "validation") == [10, 19]


def test_quarantine_first_rule_wins(spark):
    rows = [
        {"srch_id": None, "prop_id": 1, "click_bool": 3},
        {"srch_id": 1, "prop_id": 1, "date_time": DAY, "click_bool": 3, "booking_bool": 0},
        {"srch_id": 1, "prop_id": 2, "date_time": DAY, "click_bool": 0, "booking_bool": 1, "position": 0},
        {"srch_id": 1, "prop_id": 3, "date_time": DAY, "click_bool": 1, "booking_bool": 1, "position": 1, "price_usd": -1.0},
        {"srch_id": 1, "prop_id": 4, "date_time": DAY, "click_bool": 1, "booking_bool": 0, "position": 2, "price_usd": 10.0},
    ]
    from staysort.operators.quality import quarantine_report, split_valid
    got = [(r.prop_id, r.reason) for r in quarantine_report(impressions(spark, rows)).collect()]
    assert got == [(1, "missing_key"), (1, "bad_flag"), (2, "booked_not_clicked"), (3, "bad_price")]
    good, bad = split_valid(impressions(spark, rows))
    assert good.count() == 1 and bad.count() == 4


def test_box_stats_whiskers(spark):
    values = [1.0, 2.0, 3.0, 4.0, 100.0, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    r = profiling.box_stats(df, ["x"]).first()
    assert (r.q1, r.median, r.q3) == (2.0, 3.0, 4.0)
    assert (r.lower_whisker, r.upper_whisker, r.n_low, r.n_high, r.n_present) == (1.0, 4.0, 0, 1, 5)
    assert not math.isnan(r.q1)


def test_correlation_of_a_constant_column_is_missing_across_partitions(spark):
    rows = [(0.1 if i % 7 else None, (i * 7919 % 1000) + 0.3, 0.7 + (i % 3) * 0.1) for i in range(6000)]
    df = spark.createDataFrame(rows, "z double, y double, w double").repartition(5)
    got = {(r.col_a, r.col_b): r.r for r in profiling.correlation_matrix(df, ["z", "y", "w"]).collect()}
    assert got[("y", "z")] is None and got[("w", "z")] is None
    assert got[("w", "y")] is not None
