"""Locations of the input tables inside a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staysort.sources.tables import (
    read_holdout,
    read_hotel_rates,
    read_impressions,
    read_ranker_scores,
    read_ranking_lines,
    table_path,
)


def impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_impressions(spark, table_path(data_dir, "search_impressions"))


def holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_holdout(spark, table_path(data_dir, "holdout_impressions"))


def stored_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_hotel_rates(spark, table_path(data_dir, "hotel_rates"))


def ranker_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_ranker_scores(spark, table_path(data_dir, "ranker_scores"))


def ranking_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_ranking_lines(spark, table_path(data_dir, "ranking_lines"))


def holdout_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "holdout_outcomes"))
