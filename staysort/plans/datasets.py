"""Sampling, splitting and text exports of the prepared tables, and ranking external scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysort.operators import sampling
from staysort.operators.ordinal import with_ordinal
from staysort.operators.ranking import rank_within_search
from staysort.plans import tables
from staysort.plans.preparation import balance_size, prepare_holdout_table, prepare_train_table
from staysort.plans.sql import nan_to_null
from staysort.session import stored
from staysort.sources import ranking_text, scores


def sample_searches_exact(spark: SparkSession, data_dir: str, n: int | None = None, seed: int = 7) -> DataFrame:
    """Exactly n distinct searches chosen from `seed` (default n: a tenth of the searches)."""
    df = tables.impressions(spark, data_dir)
    if n is None:
        n = max(1, df.select("srch_id").distinct().count() // 10)
    return sampling.sample_searches(df, n, seed)


def balance_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole searches: n with exactly one booking (seed 22) and n with none (seed 13)."""
    df = tables.impressions(spark, data_dir)
    return sampling.balance_searches(df, balance_size(df))


def balance_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All booked rows and as many unbooked rows drawn from seed 123."""
    return sampling.balance_rows(tables.impressions(spark, data_dir), seed=123)


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared training rows with side test (exactly ceil(0.33 n), seed 13) or train."""
    return sampling.split_rows(stored(prepare_train_table(spark, data_dir), "prepared"), 0.33, 13)


def split_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared training rows with side validation for every ninth search, else train."""
    return sampling.split_searches(prepare_train_table(spark, data_dir))


def parse_ranking_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranking dataset as qid, label and dense features."""
    return ranking_text.parse_ranking_lines(tables.ranking_lines(spark, data_dir))


def export_ranking_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared training table as ranking-dataset lines."""
    return ranking_text.ranking_lines(prepare_train_table(spark, data_dir), "score")


def export_holdout_ranking_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared holdout table as ranking-dataset lines with label 0, prop_id kept."""
    return ranking_text.ranking_lines(
        prepare_holdout_table(spark, data_dir), None, keep=["prop_id"]
    ).select("qid", "prop_id", "label", "line")


def split_lines(lines: DataFrame, step: int = 9) -> DataFrame:
    """line, qid and side: every `step`-th distinct qid (ascending, k > 0) is validation."""
    with_qid = lines.select("line", ranking_text.qid_of(F.col("line")).alias("qid"))
    ids = with_qid.select("qid").where(F.col("qid").isNotNull()).distinct()
    sides = with_ordinal(ids, ["qid"], name="_k").select(
        "qid", sampling.every_ninth(F.col("_k"), step).alias("side")
    )
    return with_qid.join(sides, "qid", "left").select(
        "line", "qid", F.coalesce("side", F.lit("train")).alias("side")
    )


def split_ranking_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking-dataset lines with side train or validation by query."""
    return split_lines(tables.ranking_lines(spark, data_dir))


SPLIT_RANKING_DATASET_SQL = """
WITH l AS (SELECT line, regexp_extract(line, 'qid:(-?[0-9]+)', 1)::BIGINT AS qid FROM ranking_lines),
k AS (SELECT qid, row_number() OVER (ORDER BY qid) - 1 AS k FROM (SELECT DISTINCT qid FROM l WHERE qid IS NOT NULL))
SELECT line, l.qid, CASE WHEN k > 0 AND k % 9 = 0 THEN 'validation' ELSE 'train' END AS side
FROM l LEFT JOIN k USING (qid)
"""


def write_score_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved scores as score-file lines: line_no in (srch_id, prop_id) order."""
    return scores.score_lines(tables.ranker_scores(spark, data_dir), ["srch_id", "prop_id"])


WRITE_SCORE_FILE_SQL = f"""
SELECT row_number() OVER (ORDER BY srch_id, prop_id)::BIGINT AS line_no,
       CASE WHEN {nan_to_null('score')} IS NULL THEN 'nan' ELSE printf('%.6f', score) END AS line
FROM ranker_scores
"""


def saved_score_ranking(held: DataFrame, saved: DataFrame) -> DataFrame:
    """srch_id, prop_id, score and rank for each distinct holdout pair; score rows of
    other pairs are ignored and a missing score ranks last."""
    pairs = held.select("srch_id", "prop_id").distinct()
    one_score = saved.groupBy("srch_id", "prop_id").agg(F.max("score").alias("score"))
    joined = pairs.join(one_score, ["srch_id", "prop_id"], "left")
    return rank_within_search(joined, "score").select("srch_id", "prop_id", "score", "rank")


def score_file_ranking(keys: DataFrame, lines: DataFrame) -> DataFrame:
    """srch_id, prop_id, score and rank from a score file's `lines` (line_no, score) and the
    `keys` of the exported lines (line_number from 0, qid, prop_id). A hotel exported twice in a
    search has its best score; NaN is a missing score and ranks last."""
    numbered = keys.select((F.col("line_number") + 1).alias("line_no"), F.col("qid").alias("srch_id"), "prop_id")
    scored = scores.attach_by_line(numbered, lines.withColumn("score", F.nanvl("score", F.lit(None))))
    best = scored.groupBy("srch_id", "prop_id").agg(F.max("score").alias("score"))
    return rank_within_search(best, "score").select("srch_id", "prop_id", "score", "rank")


def score_coverage(held: DataFrame, saved: DataFrame) -> DataFrame:
    """One row: holdout pairs without a score and score rows without a holdout pair."""
    pairs = held.select("srch_id", "prop_id").distinct().withColumn("_h", F.lit(1))
    keys = saved.select("srch_id", "prop_id").withColumn("_s", F.lit(1))
    both = pairs.join(keys, ["srch_id", "prop_id"], "full")
    return both.agg(
        F.count_if(F.col("_s").isNull()).alias("pairs_without_score"),
        F.count_if(F.col("_h").isNull()).alias("scores_without_pair"),
    )


def rank_saved_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout hotels ranked by the external model's saved score."""
    return saved_score_ranking(tables.holdout(spark, data_dir), tables.ranker_scores(spark, data_dir))


RANK_SAVED_SCORES_SQL = f"""
SELECT srch_id, prop_id, score, row_number() OVER (PARTITION BY srch_id
         ORDER BY score DESC NULLS LAST, prop_id ASC NULLS LAST)::INTEGER AS rank
FROM (SELECT p.srch_id, p.prop_id, s.score
      FROM (SELECT DISTINCT srch_id, prop_id FROM holdout_impressions) p
      LEFT JOIN (SELECT srch_id, prop_id, max({nan_to_null('score')}) AS score
                 FROM ranker_scores GROUP BY ALL) s
      ON p.srch_id = s.srch_id AND p.prop_id = s.prop_id)
"""
