"""Missing-value helpers.

Spark keeps NaN distinct from NULL: NaN compares greater than every number and sorts
first in descending order. Log data treats both as "missing", so every job turns NaN
into NULL on read and treats infinities as non-finite.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def nan_to_null(c: Column | str) -> Column:
    """The value, or NULL when it is NaN."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def nan_to_null_all(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating column, leaving other columns untouched."""
    floating = [
        f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))
    ]
    if not floating:
        return df
    return df.withColumns({name: nan_to_null(name).cast(df.schema[name].dataType) for name in floating})


def is_finite(c: Column | str) -> Column:
    """True for a present, non-NaN, non-infinite value; never NULL."""
    col = F.col(c) if isinstance(c, str) else c
    d = col.cast("double")
    return F.coalesce(
        ~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))),
        F.lit(False),
    )


def non_finite_to_null(c: Column | str) -> Column:
    """The value, or NULL when it is NaN or infinite."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(is_finite(col), col)
