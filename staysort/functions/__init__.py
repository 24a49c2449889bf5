"""Column expressions: null handling, derived features and relevance labels."""

from staysort.functions.columns import is_finite, nan_to_null, nan_to_null_all
from staysort.functions.features import (
    ad_vs_real,
    avg_comp_rate,
    composite,
    same_country,
    search_month,
    starrating_diff,
    usd_diff,
)
from staysort.functions.labels import blended_label, position_grade, relevance_label

__all__ = [
    "ad_vs_real",
    "avg_comp_rate",
    "blended_label",
    "composite",
    "is_finite",
    "nan_to_null",
    "nan_to_null_all",
    "position_grade",
    "relevance_label",
    "same_country",
    "search_month",
    "starrating_diff",
    "usd_diff",
]
