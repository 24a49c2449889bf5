"""What surrounds an impression: its result list, its hotel's past and its display position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staysort.operators.rates import BOOKED_FILL, CLICKED_FILL


#: A task that sorts so many rows in several ways fills a few hundred MB.
TASK_ROWS = 100_000


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """`df`, which has about `rows` rows, dealt out by `keys` at about TASK_ROWS rows a task.

    Left to itself, adaptive execution joins partitions up to a compressed size. A log compresses so
    well that such a partition can take gigabytes once its rows are sorted.
    """
    return df.repartition(1 + rows // TASK_ROWS, *keys)


def place_in_list(value: str, query: str = "srch_id") -> Column:
    """The share of the list's present values below this one, equal ones counting half.

    A missing value gets null and does not count for other rows. All such columns of one list
    share a shuffle by `query`; a result list is short, so one task can hold it.
    """
    whole = Window.partitionBy(query)
    # Missing values sort first, so the rank minus them counts the lower values.
    rising = whole.orderBy(F.col(value).asc_nulls_first())
    present = F.count(value).over(whole)
    lower = F.rank().over(rising) - 1 - (F.count(F.lit(1)).over(whole) - present)
    up_to = F.count(value).over(rising.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return F.when(F.col(value).isNotNull(), (lower + up_to) / (2 * present))


def rates_before_search(log: DataFrame) -> DataFrame:
    """Per (srch_id, prop_id): the hotel's impressions, bookings and clicks before the search.

    A search happens at its earliest row. Only rows logged with a strictly earlier time count, so
    neither the search itself nor one at the same instant does. Counts run within each day of a
    hotel and are added to those of its earlier days: a hotel shown very often is thus spread
    over as many groups as it has days. A hotel without history gets the usual percentages.
    """
    counts = ["impressions", "bookings", "clicks"]
    log = log.select("srch_id", "prop_id", "date_time", "booking_bool", "click_bool")
    rows = log.count()
    searches = spread(log.select("srch_id", "prop_id", "date_time"), rows, "srch_id")
    at_start = searches.withColumn("at", F.min("date_time").over(Window.partitionBy("srch_id")))
    asked = at_start.groupBy("srch_id", "prop_id").agg(F.min("at").alias("at"))
    dated = spread(log.where("date_time is not null"), rows, "prop_id", "date_time")
    shown = dated.groupBy("prop_id", F.col("date_time").alias("at")).agg(
        F.count(F.lit(1)).alias("impressions"),
        F.count_if(F.col("booking_bool") == 1).alias("bookings"),
        F.count_if(F.col("click_bool") == 1).alias("clicks"),
    )
    # At equal times a question comes before the rows shown, so that it does not count them.
    both = spread(
        asked.withColumn("is_shown", F.lit(False))
        .unionByName(shown.withColumn("is_shown", F.lit(True)), allowMissingColumns=True)
        .withColumn("day", F.to_date("at")),
        2 * rows, "prop_id", "day",
    )
    in_day = Window.partitionBy("prop_id", "day").orderBy("at", "is_shown").rowsBetween(Window.unboundedPreceding, 0)
    earlier_days = Window.partitionBy("prop_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = both.groupBy("prop_id", "day").agg(*[F.sum(c).alias(c) for c in counts])
    before = days.select("prop_id", "day", *[F.sum(c).over(earlier_days).alias(f"{c}_before") for c in counts])
    running = both.withColumns({c: F.sum(c).over(in_day) for c in counts}).where("not is_shown")
    known = running.join(before, ["prop_id", "day"], "left").select(
        "srch_id", "prop_id",
        *[(F.coalesce(c, F.lit(0)) + F.coalesce(f"{c}_before", F.lit(0))).alias(c) for c in counts],
    )

    def percentage(count: str, usual: float) -> Column:
        return F.when(F.col("impressions") > 0, 100 * F.col(count) / F.col("impressions")).otherwise(usual)

    return known.withColumns(
        {
            "booked_percentage": percentage("bookings", BOOKED_FILL),
            "clicked_percentage": percentage("clicks", CLICKED_FILL),
        }
    )


def position_adjusted_rates(log: DataFrame) -> DataFrame:
    """Per hotel: clicks and bookings, and what its display positions alone would have brought.

    The log is counted once per hotel, list kind and position; all else works on those counts.
    """
    cells = log.groupBy("prop_id", "random_bool", "position").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.count_if(F.col("click_bool") == 1).alias("clicks"),
        F.count_if(F.col("booking_bool") == 1).alias("bookings"),
    )
    usual = cells.groupBy(F.col("random_bool").alias("kind"), F.col("position").alias("place")).agg(
        (F.sum("clicks") / F.sum("impressions")).alias("click_rate"),
        (F.sum("bookings") / F.sum("impressions")).alias("booking_rate"),
    )
    same = F.col("random_bool").eqNullSafe(F.col("kind")) & F.col("position").eqNullSafe(F.col("place"))
    per_hotel = cells.join(usual, same).groupBy("prop_id").agg(
        *[F.sum(c).alias(c) for c in ("impressions", "clicks", "bookings")],
        F.sum(F.col("impressions") * F.col("click_rate")).alias("expected_clicks"),
        F.sum(F.col("impressions") * F.col("booking_rate")).alias("expected_bookings"),
    )
    return per_hotel.withColumns(
        {
            "click_ratio": F.try_divide("clicks", "expected_clicks"),
            "booking_ratio": F.try_divide("bookings", "expected_bookings"),
        }
    )
