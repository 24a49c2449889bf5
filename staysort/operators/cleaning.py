"""Imputation and outlier removal for impression logs.

Cleaning is split into fit and transform. `fit_cleaning` computes a `CleaningState`
(fill values from every input row, feature maxima from the rows that survive the
outlier filter); `apply_cleaning` fills and filters with it. The state is a handful of
scalars, so it travels to the executors as literals and can be stored as JSON and
reused on another log.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staysort.functions.columns import non_finite_to_null
from staysort.operators.ordinal import exact_quantiles, quantile_row

# Rows priced above this are dropped as outliers; a missing price is kept.
PRICE_LIMIT = 50000.0
# Imputed for a missing review score.
REVIEW_SCORE_FILL = 0.0
# Imputed for a missing query affinity score: the lowest log probability seen in the log.
AFFINITY_FILL = -326.5675
# The distance fill is this quantile of the present distances.
DISTANCE_QUANTILE = 0.75

# (state field, column, probability) of the quantile-based fill values.
FILL_QUANTILES = (
    ("distance_q75", "orig_destination_distance", DISTANCE_QUANTILE),
    ("location_score2_median", "prop_location_score2", 0.5),
    ("hist_starrating_median", "visitor_hist_starrating", 0.5),
    ("hist_adr_median", "visitor_hist_adr_usd", 0.5),
)


@dataclass(frozen=True)
class CleaningState:
    """Fill values and feature maxima fitted on one log."""

    distance_q75: float | None
    location_score2_median: float | None
    hist_starrating_median: float | None
    hist_adr_median: float | None
    max_booking_window: int | None
    max_children_count: int | None
    max_adults_count: int | None = None
    max_room_count: int | None = None

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> CleaningState:
        return cls(**json.loads(text))

    def to_frame(self, spark) -> DataFrame:
        """The state as a one-row DataFrame with the public statistics."""
        return spark.createDataFrame(
            [
                (
                    self.distance_q75,
                    self.location_score2_median,
                    self.hist_starrating_median,
                    self.hist_adr_median,
                    self.max_booking_window,
                    self.max_children_count,
                )
            ],
            "distance_q75 double, location_score2_median double, hist_starrating_median double, "
            "hist_adr_median double, max_booking_window int, max_children_count int",
        )


def keep_price(price: Column | str = "price_usd", limit: float = PRICE_LIMIT) -> Column:
    """True for rows that pass the outlier filter: price missing or at most `limit`."""
    p = F.col(price) if isinstance(price, str) else price
    return p.isNull() | (p <= F.lit(float(limit)))


def drop_outliers(df: DataFrame, price: str = "price_usd", limit: float = PRICE_LIMIT) -> DataFrame:
    """Drop rows priced above `limit`; exactly `limit` and missing prices stay."""
    return df.where(keep_price(price, limit))


def fill_values(df: DataFrame, *, approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """One row with the quantile-based fill values over all rows of `df`.

    Exact by default (linear interpolation between order statistics, computed by a
    distributed rank). With `approximate`, uses `percentile_approx`, whose memory is
    bounded by `accuracy` and whose rank error is at most n / accuracy.
    """
    if approximate:
        return df.agg(
            *[
                F.percentile_approx(F.col(c), F.lit(q), F.lit(accuracy)).cast("double").alias(name)
                for name, c, q in FILL_QUANTILES
            ]
        )
    columns = sorted({c for _, c, _ in FILL_QUANTILES})
    probs = sorted({q for _, _, q in FILL_QUANTILES})
    return quantile_row(exact_quantiles(df, columns, probs), FILL_QUANTILES)


def feature_maxima(df: DataFrame, limit: float = PRICE_LIMIT) -> DataFrame:
    """Maxima of the party and window columns over rows that pass the outlier filter."""
    kept = keep_price("price_usd", limit)
    return df.agg(
        F.max(F.when(kept, F.col("srch_booking_window"))).alias("max_booking_window"),
        F.max(F.when(kept, F.col("srch_children_count"))).alias("max_children_count"),
        F.max(F.when(kept, F.col("srch_adults_count"))).alias("max_adults_count"),
        F.max(F.when(kept, F.col("srch_room_count"))).alias("max_room_count"),
    )


def fit_cleaning(
    df: DataFrame, *, approximate: bool = False, limit: float = PRICE_LIMIT
) -> CleaningState:
    """Fit fill values on every row of `df` and maxima on the rows kept by the filter."""
    fills = fill_values(df, approximate=approximate).first()
    maxima = feature_maxima(df, limit).first()
    return CleaningState(
        distance_q75=fills["distance_q75"],
        location_score2_median=fills["location_score2_median"],
        hist_starrating_median=fills["hist_starrating_median"],
        hist_adr_median=fills["hist_adr_median"],
        max_booking_window=maxima["max_booking_window"],
        max_children_count=maxima["max_children_count"],
        max_adults_count=maxima["max_adults_count"],
        max_room_count=maxima["max_room_count"],
    )


def impute(df: DataFrame, state: CleaningState) -> DataFrame:
    """Fill the missing values the ranking features need; other columns are untouched."""
    fills = {
        "orig_destination_distance": state.distance_q75,
        "prop_review_score": REVIEW_SCORE_FILL,
        "prop_location_score2": state.location_score2_median,
        "srch_query_affinity_score": AFFINITY_FILL,
        "visitor_hist_starrating": state.hist_starrating_median,
        "visitor_hist_adr_usd": state.hist_adr_median,
    }
    present = {c: v for c, v in fills.items() if c in df.columns}
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(v).cast("double")) for c, v in present.items()}
    )


def apply_cleaning(df: DataFrame, state: CleaningState, limit: float = PRICE_LIMIT) -> DataFrame:
    """Impute with `state`, then drop price outliers."""
    return drop_outliers(impute(df, state), limit=limit)


def clean_impressions(df: DataFrame, *, approximate: bool = False) -> DataFrame:
    """Fit on `df` itself (statistics before any row is dropped), then clean it."""
    return apply_cleaning(df, fit_cleaning(df, approximate=approximate))


def sanitize_nonfinite(df: DataFrame, refill: dict[str, float] | None = None) -> DataFrame:
    """Turn NaN and +/-infinity into NULL in every floating column, then fill the
    columns named in `refill` (the training recipe refills only usd_diff, with 1.1)."""
    floating = [
        f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")
    ]
    out = df.withColumns({c: non_finite_to_null(c) for c in floating}) if floating else df
    if refill:
        out = out.withColumns(
            {c: F.coalesce(F.col(c), F.lit(float(v))) for c, v in refill.items() if c in out.columns}
        )
    return out
