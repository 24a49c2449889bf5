"""Ranking-quality reports on the training log: NDCG@5 of the displayed order, of a
random order, and under other label schemes."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysort.functions.labels import blended_label, position_grade, relevance_label
from staysort.operators.metrics import displayed_order, mean_ndcg, search_ndcg
from staysort.plans import tables


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.impressions(spark, data_dir).withColumn("label", relevance_label())


def ndcg_at_k(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Mean NDCG@k of the order the site displayed, labels 5 booked / 1 clicked / 0."""
    per = search_ndcg(_labelled(spark, data_dir), "label", displayed_order(), k=k)
    return mean_ndcg(per)


def ndcg_random(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Expected NDCG@k of a uniformly random order, averaged over searches."""
    per = search_ndcg(_labelled(spark, data_dir), "label", displayed_order(), k=k, with_random=True)
    return per.agg(F.avg("ndcg_random").alias("ndcg_random"), F.count(F.lit(1)).alias("n_searches"))


def ndcg_by_random_bool(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Displayed and random-order NDCG@k, for randomly and normally ordered lists."""
    df = _labelled(spark, data_dir)
    per = search_ndcg(df, "label", displayed_order(), k=k, with_random=True, traits=["random_bool"])
    return (
        per.groupBy("random_bool")
        .agg(
            F.count(F.lit(1)).alias("searches"),
            F.avg("ndcg").alias("ndcg_displayed"),
            F.avg("ndcg_random").alias("ndcg_random"),
        )
    )


def blended_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relevance grade, position grade and their sum per row."""
    df = tables.impressions(spark, data_dir)
    return df.select(
        "srch_id",
        "prop_id",
        "position",
        relevance_label().alias("score"),
        position_grade().alias("score_position"),
        blended_label().alias("new_score"),
    )


def label_scheme_ndcg(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Mean NDCG@k of the displayed order under the 5/1/0, 10/1/0 and blended labels."""
    df = tables.impressions(spark, data_dir).select(
        "srch_id",
        "prop_id",
        "position",
        relevance_label().alias("s510"),
        relevance_label(booked_grade=10).alias("s1010"),
        blended_label().alias("blended"),
    )
    order = displayed_order()
    out = None
    for scheme in ("s510", "s1010", "blended"):
        m = mean_ndcg(search_ndcg(df, scheme, order, k=k)).select(
            F.lit(scheme).alias("scheme"), "ndcg"
        )
        out = m if out is None else out.unionByName(m)
    return out


def _disc(col: str) -> str:
    return (
        "CASE "
        + " ".join(f"WHEN {col} = {r} THEN {1.0 / math.log2(r + 1)!r}" for r in range(1, 6))
        + " ELSE 0.0 END"
    )


def _ndcg_sql(label_expr: str, extra: str = "") -> str:
    return f"""
  SELECT srch_id, {extra}
         sum((pow(2, label) - 1) * ({_disc("rk")})) AS dcg,
         sum((pow(2, label) - 1) * ({_disc("irk")})) AS idcg,
         avg(pow(2, label) - 1) AS mg, count(*) AS n
  FROM (SELECT srch_id, random_bool, label,
          row_number() OVER (PARTITION BY srch_id ORDER BY position ASC NULLS LAST, prop_id ASC NULLS LAST) AS rk,
          row_number() OVER (PARTITION BY srch_id ORDER BY label DESC) AS irk
        FROM (SELECT *, {label_expr} AS label FROM search_impressions))
  GROUP BY srch_id"""


_LABEL_510 = "CASE WHEN booking_bool = 1 THEN 5 WHEN click_bool = 1 THEN 1 ELSE 0 END"
_LABEL_1010 = "CASE WHEN booking_bool = 1 THEN 10 WHEN click_bool = 1 THEN 1 ELSE 0 END"
_POSITION_GRADE = (
    "CASE WHEN position = 1 THEN 5 WHEN position = 2 THEN 4 WHEN position BETWEEN 3 AND 5 THEN 3 "
    "WHEN position BETWEEN 6 AND 10 THEN 2 ELSE 1 END"
)
_RANDOM_DISCOUNT_SUM = (
    "CASE "
    + " ".join(
        f"WHEN n = {m} THEN {sum(1.0 / math.log2(r + 1) for r in range(1, m + 1))!r}"
        for m in range(1, 5)
    )
    + f" ELSE {sum(1.0 / math.log2(r + 1) for r in range(1, 6))!r} END"
)

NDCG_AT_K_SQL = f"""
SELECT avg(CASE WHEN idcg > 0 THEN dcg / idcg ELSE 0 END) AS ndcg, count(*)::BIGINT AS n_searches
FROM ({_ndcg_sql(_LABEL_510)})
"""

NDCG_RANDOM_SQL = f"""
SELECT avg(CASE WHEN idcg > 0 THEN mg * ({_RANDOM_DISCOUNT_SUM}) / idcg ELSE 0 END) AS ndcg_random,
       count(*)::BIGINT AS n_searches
FROM ({_ndcg_sql(_LABEL_510)})
"""

NDCG_BY_RANDOM_BOOL_SQL = f"""
SELECT rb AS random_bool, count(*)::BIGINT AS searches,
       avg(CASE WHEN idcg > 0 THEN dcg / idcg ELSE 0 END) AS ndcg_displayed,
       avg(CASE WHEN idcg > 0 THEN mg * ({_RANDOM_DISCOUNT_SUM}) / idcg ELSE 0 END) AS ndcg_random
FROM ({_ndcg_sql(_LABEL_510, "min(random_bool) AS rb,")})
GROUP BY rb
"""

BLENDED_LABELS_SQL = f"""
SELECT srch_id, prop_id, position, ({_LABEL_510})::INTEGER AS score,
       ({_POSITION_GRADE})::INTEGER AS score_position,
       ({_LABEL_510} + {_POSITION_GRADE})::INTEGER AS new_score
FROM search_impressions
"""

LABEL_SCHEME_NDCG_SQL = f"""
SELECT 's510' AS scheme, avg(CASE WHEN idcg > 0 THEN dcg / idcg ELSE 0 END) AS ndcg FROM ({_ndcg_sql(_LABEL_510)})
UNION ALL
SELECT 's1010', avg(CASE WHEN idcg > 0 THEN dcg / idcg ELSE 0 END) FROM ({_ndcg_sql(_LABEL_1010)})
UNION ALL
SELECT 'blended', avg(CASE WHEN idcg > 0 THEN dcg / idcg ELSE 0 END)
FROM ({_ndcg_sql(f"({_LABEL_510} + {_POSITION_GRADE})")})
"""
