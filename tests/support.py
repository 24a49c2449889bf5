"""What the tests share: DuckDB over the tables, and rows in comparable form."""

import math

import duckdb

TABLES = ("search_impressions", "holdout_impressions", "hotel_rates", "ranker_scores", "ranking_lines")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def normalise(rows, digits: int = 9):
    def norm(v):
        if isinstance(v, float):
            if math.isnan(v):
                return "nan"
            return round(v, digits)
        if isinstance(v, (list, tuple)):
            return tuple(norm(x) for x in v)
        return v

    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
