"""Derived ranking features, as JVM-side column expressions (no Python UDF).

Every function returns a Column; the sentinels that stand in for a missing value are
parameters with the values the ranking models were trained with as defaults.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from staysort.schema import COMPETITOR_RATE_COLUMNS

# Sentinel values for a missing feature.
STARRATING_DIFF_MISSING = 6.0
USD_DIFF_MISSING = 1.1


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def starrating_diff(
    visitor_stars: Column | str = "visitor_hist_starrating",
    hotel_stars: Column | str = "prop_starrating",
    missing: float = STARRATING_DIFF_MISSING,
) -> Column:
    """|visitor's past mean stars - hotel stars|, or `missing` when either is absent."""
    return F.coalesce(
        F.abs(_c(visitor_stars).cast("double") - _c(hotel_stars).cast("double")),
        F.lit(float(missing)),
    )


def usd_diff(
    visitor_spend: Column | str = "visitor_hist_adr_usd",
    price: Column | str = "price_usd",
    missing: float = USD_DIFF_MISSING,
    one_zero: float | None = None,
) -> Column:
    """|log10 past spend - log10 price|.

    `missing` when either value is absent or when both are 0. When exactly one is 0 the
    log gap is infinite: the result is `one_zero`, which defaults to `missing` (the
    training recipe turns infinities into the sentinel); pass float("inf") to keep the
    infinite gap as the earlier recipe did. A negative value has no logarithm and
    counts as missing.
    """
    a = _c(visitor_spend).cast("double")
    b = _c(price).cast("double")
    gap = F.abs(F.log10(a) - F.log10(b))
    one_zero_value = F.lit(float(missing if one_zero is None else one_zero))
    return (
        F.when(a.isNull() | b.isNull(), F.lit(float(missing)))
        .when((a == 0) & (b == 0), F.lit(float(missing)))
        .when(((a == 0) & (b > 0)) | ((b == 0) & (a > 0)), one_zero_value)
        .when((a > 0) & (b > 0), gap)
        .otherwise(F.lit(float(missing)))
    )


def ad_vs_real(
    hotel_stars: Column | str = "prop_starrating",
    review_score: Column | str = "prop_review_score",
) -> Column:
    """Signed gap between the advertised star rating and the review score."""
    return _c(hotel_stars).cast("double") - _c(review_score).cast("double")


def avg_comp_rate(rates: Sequence[str] = COMPETITOR_RATE_COLUMNS, none: float = 0.0) -> Column:
    """Mean of the competitor rate flags that are present, or `none` when all are missing."""
    present = [F.when(F.col(c).isNotNull(), 1).otherwise(0) for c in rates]
    total = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in rates]
    n_present = sum(present[1:], present[0])
    s = sum(total[1:], total[0])
    return F.when(n_present > 0, s / n_present).otherwise(F.lit(float(none)))


def composite(major: Column | str, minor: Column | str, minor_max: Column) -> Column:
    """major * max(minor) + minor: packs two small counts into one feature.

    `minor_max` is the table-wide maximum of `minor` (a literal from a fitted state).
    Multiplying by the maximum rather than the maximum + 1 is deliberate: the models
    were trained on this encoding.
    """
    return _c(major) * minor_max + _c(minor)


def same_country(
    visitor_country: Column | str = "visitor_location_country_id",
    hotel_country: Column | str = "prop_country_id",
) -> Column:
    """1 when visitor and hotel share a country, else 0 (also when either is missing)."""
    return F.when(_c(visitor_country) == _c(hotel_country), 1).otherwise(0)


def search_month(ts: Column | str = "date_time") -> Column:
    """Calendar month 1..12 of the search time, read without time-zone conversion."""
    return F.month(_c(ts))
