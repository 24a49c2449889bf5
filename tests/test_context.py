"""Hand-worked rows for features beyond the single row and for judging rankings."""

from datetime import datetime

import pytest

from staysort.operators import context
from staysort.plans import tables
from staysort.plans.context import list_relative_features
from support import normalise


def test_place_in_list(spark):
    rows = [(1, 80.0), (1, 100.0), (1, 100.0), (1, 300.0), (1, None), (2, 0.0), (3, None)]
    df = spark.createDataFrame(rows, "srch_id long, price double")
    got = df.select("srch_id", "price", context.place_in_list("price").alias("place")).collect()
    assert sorted((r.srch_id, r.price, r.place) for r in got if r.price is not None) == [
        (1, 80.0, 0.125), (1, 100.0, 0.5), (1, 100.0, 0.5), (1, 300.0, 0.875), (2, 0.0, 0.5),
    ]
    assert [r.place for r in got if r.price is None] == [None, None]


def test_rates_before_search_leave_out_the_search_itself(spark):
    def at(day, hour):
        return datetime(2025, 3, day, hour)

    log = spark.createDataFrame(
        [
            (1, 7, at(1, 9), 1, 1),
            (2, 7, at(1, 10), 0, 1),
            (3, 7, at(1, 10), 1, 1),  # the same instant as search 2
            (4, 7, at(2, 8), 0, 0),
            (4, 8, at(2, 9), 0, 0),  # logged an hour into search 4
            (5, 8, at(2, 8), 1, 1),
        ],
        "srch_id long, prop_id long, date_time timestamp_ntz, booking_bool int, click_bool int",
    )
    got = {(r.srch_id, r.prop_id): tuple(r)[2:] for r in context.rates_before_search(log).collect()}
    assert got == {
        (1, 7): (0, 0, 0, 1.92, 2.74),
        (2, 7): (1, 1, 1, 100.0, 100.0),
        (3, 7): (1, 1, 1, 100.0, 100.0),
        (4, 7): (3, 2, 3, pytest.approx(200 / 3), 100.0),
        (4, 8): (0, 0, 0, 1.92, 2.74),
        (5, 8): (0, 0, 0, 1.92, 2.74),
    }


def test_position_adjusted_rates(spark):
    # Position 1 is clicked 3 times in 10, position 2 once in 10.
    rows = [(1 if i == 0 else 2, 0, 1, int(i < 3), 0) for i in range(10)]
    rows += [(1 if i == 9 else 3, 0, 2, int(i == 0), 0) for i in range(10)]
    log = spark.createDataFrame(rows, "prop_id long, random_bool int, position int, click_bool int, booking_bool int")
    hotel = context.position_adjusted_rates(log).where("prop_id = 1").first()
    assert (hotel.impressions, hotel.clicks, hotel.bookings, hotel.booking_ratio) == (2, 1, 0, None)
    assert hotel.expected_clicks == pytest.approx(0.4) and hotel.click_ratio == pytest.approx(2.5)


def test_lists_are_dealt_out_by_their_number_of_rows(spark, data_root, monkeypatch):
    folder = f"{data_root}/sf0.001"
    whole = list_relative_features(spark, folder)
    monkeypatch.setattr(context, "TASK_ROWS", 100)
    dealt = list_relative_features(spark, folder)
    n = sum(1 + log(spark, folder).count() // 100 for log in (tables.impressions, tables.holdout))
    assert dealt.rdd.getNumPartitions() == n
    assert normalise(dealt.collect()) == normalise(whole.collect())


def test_hotel_histories_are_dealt_out_by_their_number_of_rows(spark, monkeypatch):
    rows = [(q, h, datetime(2025, 3, 1 + q % 20), int(h == 1), 0) for q in range(60) for h in range(5)]
    log = spark.createDataFrame(rows, "srch_id long, prop_id long, date_time timestamp_ntz, booking_bool int, click_bool int")
    whole = normalise(context.rates_before_search(log).collect())
    monkeypatch.setattr(context, "TASK_ROWS", 50)
    dealt = context.rates_before_search(log)
    plan = dealt._jdf.queryExecution().executedPlan().toString()
    assert "prop_id" in plan and "day" in plan and ", 13), REPARTITION_BY_NUM" in plan and ", 7), REPARTITION_BY_NUM" in plan
    assert normalise(dealt.collect()) == whole
