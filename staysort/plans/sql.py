"""Shared pieces of the SQL that states, in DuckDB, what each report returns.

The reports' tests run this SQL with DuckDB over the same Parquet tables, registered
as views under their table names, and compare it with the Spark result.
"""

from __future__ import annotations

from staysort.schema import HOLDOUT_SCHEMA, IMPRESSIONS_SCHEMA, double_columns


def nan_to_null(c: str) -> str:
    """NaN as NULL. Spelled through text: DuckDB may fold isnan() to false from Parquet
    statistics that leave NaN out."""
    return f"CASE WHEN lower({c}::VARCHAR) IN ('nan', '-nan') THEN NULL ELSE {c} END"


def _nan_free(table: str, schema) -> str:
    fixes = ", ".join(f"{nan_to_null(c)} AS {c}" for c in double_columns(schema))
    return f"SELECT * REPLACE ({fixes}) FROM {table}"


# The training log with NaN read as NULL.
IMPRESSIONS_NAN_FREE = _nan_free("search_impressions", IMPRESSIONS_SCHEMA)
# The holdout log with NaN read as NULL.
HOLDOUT_NAN_FREE = _nan_free("holdout_impressions", HOLDOUT_SCHEMA)
