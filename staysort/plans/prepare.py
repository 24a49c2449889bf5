"""Preparing impression logs for learning to rank.

Training: fit fill values on every row, drop price outliers, derive features from the
kept rows (hotel rates and feature maxima included), label, and project. Holdout: the
same cleaning fitted on the holdout itself, with stored hotel rates instead of rates
from the log. The statistics are scalars collected once; the rows go through a single
scan, one join to the rates and one projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staysort.functions.features import (
    ad_vs_real,
    avg_comp_rate,
    composite,
    same_country,
    starrating_diff,
    usd_diff,
)
from staysort.functions.labels import relevance_label
from staysort.operators.cleaning import (
    AFFINITY_FILL,
    CleaningState,
    apply_cleaning,
    fit_cleaning,
)
from staysort.operators.rates import attach_rates_fitted, attach_rates_stored
from staysort.operators.sampling import balance_searches
from staysort.schema import (
    COMPETITOR_COLUMNS,
    FEATURES,
    PREPARED_HOLDOUT_COLUMNS,
    PREPARED_TRAIN_COLUMNS,
)


def add_row_features(df: DataFrame, state: CleaningState) -> DataFrame:
    """Features computed from a row alone plus the fitted maxima (no join)."""
    max_window = F.lit(state.max_booking_window).cast("int")
    max_children = F.lit(state.max_children_count).cast("int")
    return df.withColumns(
        {
            "starrating_diff": starrating_diff(),
            "usd_diff": usd_diff(),
            "ad_vs_real": ad_vs_real(),
            "avg_comp_rate": avg_comp_rate(),
            "roomcount_bookwindow": composite("srch_room_count", "srch_booking_window", max_window),
            "adultcount_childrencount": composite(
                "srch_adults_count", "srch_children_count", max_children
            ),
            "bool_same_country": same_country(),
        }
    )


def _typed(df: DataFrame, columns) -> DataFrame:
    doubles = {
        "starrating_diff",
        "usd_diff",
        "ad_vs_real",
        "booked_percentage",
        "clicked_percentage",
        "avg_comp_rate",
    }
    ints = {"roomcount_bookwindow", "adultcount_childrencount", "bool_same_country", "score"}
    out = []
    for c in columns:
        if c in doubles:
            out.append(F.col(c).cast("double").alias(c))
        elif c in ints:
            out.append(F.col(c).cast("int").alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def prepare_train(df: DataFrame, state: CleaningState | None = None) -> DataFrame:
    """The prepared training table from a raw training log.

    `state` defaults to one fitted on `df`: fill values from all rows, maxima from the
    rows left after outlier removal. Hotel rates come from the kept rows, with 1.92 and
    2.74 for a hotel never booked or never clicked.
    """
    state = state or fit_cleaning(df)
    kept = apply_cleaning(df, state)
    featured = add_row_features(attach_rates_fitted(kept), state)
    labelled = featured.withColumn("score", relevance_label())
    return _typed(labelled, PREPARED_TRAIN_COLUMNS)


def prepare_holdout(
    df: DataFrame, rates: DataFrame, state: CleaningState | None = None
) -> DataFrame:
    """The prepared holdout table: cleaning fitted on the holdout itself unless `state`
    is given, and stored hotel rates (1.92 and 2.74 for hotels not in `rates`)."""
    state = state or fit_cleaning(df)
    kept = apply_cleaning(df, state)
    featured = add_row_features(attach_rates_stored(kept, rates), state)
    return _typed(featured, PREPARED_HOLDOUT_COLUMNS)


def prepare_train_balanced(
    df: DataFrame, n: int = 30000, seed_booked: int = 22, seed_unbooked: int = 13
) -> DataFrame:
    """Balance whole searches by booking first, then prepare only those rows."""
    return prepare_train(balance_searches(df, n, seed_booked, seed_unbooked))


def prepare_baseline(
    df: DataFrame, n: int = 30000, seed_booked: int = 22, seed_unbooked: int = 13
) -> DataFrame:
    """The earlier recipe: balanced searches, constant fills, and fewer features.

    The distance and competitor columns are dropped; missing review and location scores
    become 0 and a missing affinity score the lowest log probability. The price gap is
    infinite when exactly one of the two prices is 0, and hotel rates are computed on
    the balanced rows with 0 for a hotel without events.
    """
    balanced = balance_searches(df, n, seed_booked, seed_unbooked)
    filled = balanced.withColumns(
        {
            "prop_review_score": F.coalesce("prop_review_score", F.lit(0.0)),
            "prop_location_score2": F.coalesce("prop_location_score2", F.lit(0.0)),
            "srch_query_affinity_score": F.coalesce(
                "srch_query_affinity_score", F.lit(AFFINITY_FILL)
            ),
        }
    )
    featured = filled.withColumns(
        {
            "starrating_diff": starrating_diff(),
            "usd_diff": usd_diff(one_zero=float("inf")),
            "avg_comp_rate": avg_comp_rate(),
        }
    )
    with_rates = attach_rates_fitted(featured, zero_is_missing=False)
    keep = [
        c
        for c in balanced.columns
        if c not in set(COMPETITOR_COLUMNS) and c != "orig_destination_distance"
    ]
    return with_rates.select(
        *keep,
        "starrating_diff",
        "usd_diff",
        F.col("booked_percentage").cast("double"),
        F.col("clicked_percentage").cast("double"),
        "avg_comp_rate",
    )


def feature_matrix(prepared: DataFrame, label: str = "score") -> DataFrame:
    """qid, label and the 21 features as an ordered double array.

    The order is `staysort.schema.FEATURES`; it is stored with the matrix as column
    metadata so a model can check it.
    """
    features = F.array(*[F.col(c).cast("double") for c in FEATURES])
    return prepared.select(
        F.col("srch_id").cast("long").alias("qid"),
        F.col(label).cast("double").alias("label"),
        features.alias("features", metadata={"feature_order": list(FEATURES)}),
    )
