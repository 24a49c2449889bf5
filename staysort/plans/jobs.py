"""Batch jobs that read tables from paths and write their results.

These are the production entry points (see `python -m staysort --help`); the report
functions elsewhere in `staysort.plans` return the same results as DataFrames.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysort.models import lambdamart
from staysort.models.lambdamart import LambdaMARTParams
from staysort.models.linear import gram_statistics, prediction, solve_elastic_net
from staysort.operators.cleaning import CleaningState, fit_cleaning
from staysort.operators.profiling import non_finite_cells
from staysort.operators.quality import dedupe, split_valid
from staysort.operators.rates import hotel_rates, refresh_rates
from staysort.operators.ordinal import with_ordinal
from staysort.operators.sampling import balance_searches
from staysort.plans.datasets import saved_score_ranking, score_coverage, score_file_ranking, split_lines
from staysort.plans.modeling import ALPHA, L1_RATIO, rank_by_prediction
from staysort.plans.preparation import balance_size
from staysort.plans.saved_ranker import NotFinite, fit_accepted, load_ranker, rank_log, require_columns, train_and_save
from staysort.plans.prepare import prepare_baseline, prepare_holdout, prepare_train
from staysort.schema import FEATURES
from staysort.session import materialize, stored, work_dir
from staysort.sources import ranking_text, scores, sinks
from staysort.sources.scores import NotAligned
from staysort.sources.tables import (
    read_holdout,
    read_hotel_rates,
    read_impressions,
    read_impressions_csv,
    read_ranker_scores,
    read_ranking_lines,
)

log = logging.getLogger("staysort")


def _log_table(spark: SparkSession, path: str, holdout: bool = False) -> DataFrame:
    if path.endswith(".csv"):
        return read_impressions_csv(spark, path, holdout=holdout)
    return read_holdout(spark, path) if holdout else read_impressions(spark, path)


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    if path.endswith(".parquet"):
        return read_ranking_lines(spark, path)
    return spark.read.text(path).withColumnRenamed("value", "line")


def require_finite(prepared: DataFrame, label: str | None = "score") -> None:
    cols = list(FEATURES) + ([label] if label else [])
    row = non_finite_cells(prepared, cols).first()
    if not row.all_finite:
        raise NotFinite(f"{row.n_bad} missing or infinite feature cells")


def prepare_train_job(
    spark: SparkSession, source: str, output: str, state_out: str | None = None, balance: int | None = None
) -> CleaningState:
    """Prepare the training log and write it as Parquet; optionally store the fitted state."""
    raw = _log_table(spark, source)
    if balance:
        raw = balance_searches(raw, balance)
    state = fit_cleaning(raw)
    sinks.write_table(prepare_train(raw, state), output)
    if state_out:
        spark.createDataFrame([(state.to_json(),)], "state string").coalesce(1).write.mode("overwrite").text(state_out)
    return state


def prepare_baseline_job(spark: SparkSession, source: str, output: str, balance: int | None = None) -> None:
    """Write the baseline table: balanced searches (`balance` of each class, or all of the
    smaller class), constant fills and fewer features."""
    raw = _log_table(spark, source)
    sinks.write_table(prepare_baseline(raw, balance or balance_size(raw)), output)


def rank_elastic_net_job(spark: SparkSession, prepared_path: str, prepared_holdout_path: str, output: str) -> None:
    """Fit the elastic net on a prepared training table and write each holdout search's
    hotels, best first, as srch_id,prop_id CSV."""
    train, holdout = spark.read.parquet(prepared_path), spark.read.parquet(prepared_holdout_path)
    require_finite(train, "score")
    require_finite(holdout, None)
    beta, intercept = solve_elastic_net(gram_statistics(train, FEATURES, "score"), ALPHA, L1_RATIO)
    sinks.write_ranked_csv(rank_by_prediction(holdout, prediction(beta, intercept, FEATURES)), output)


def load_state(spark: SparkSession, path: str) -> CleaningState:
    return CleaningState.from_json(spark.read.text(path).first()[0])


def prepare_holdout_job(
    spark: SparkSession, source: str, rates: str, output: str, state_path: str | None = None
) -> None:
    """Prepare the holdout log (its own statistics unless a stored state is given)."""
    state = load_state(spark, state_path) if state_path else None
    prepared = prepare_holdout(_log_table(spark, source, holdout=True), read_hotel_rates(spark, rates), state)
    sinks.write_table(prepared, output)


def store_rates_job(spark: SparkSession, source: str, output: str) -> None:
    """Per-hotel percentages over the raw log, written as prop_id, booked_percentage,
    clicked_percentage (CSV with a header when `output` ends in .csv, else Parquet)."""
    rates = hotel_rates(_log_table(spark, source))
    if output.endswith(".csv"):
        sinks.write_csv(rates, output)
    else:
        sinks.write_table(rates, output)


def refresh_rates_job(spark: SparkSession, table: str, source: str) -> str:
    """Upsert the stored rates table (versioned, switched atomically) with the log's rates."""
    current = sinks.current_table(spark, table)
    stored = read_hotel_rates(spark, current) if current else spark.createDataFrame(
        [], "prop_id bigint, booked_percentage double, clicked_percentage double"
    )
    merged = materialize(refresh_rates(stored, _log_table(spark, source)))
    return sinks.replace_table(merged, table)


def quarantine_job(spark: SparkSession, source: str, clean_out: str, quarantine_out: str) -> None:
    """Write rows passing every log rule to one table and failing rows, with reason, to another."""
    checked = _log_table(spark, source)
    good, bad = split_valid(checked)
    sinks.write_table(good, clean_out)
    sinks.write_table(bad, quarantine_out)


def dedupe_job(spark: SparkSession, source: str, output: str) -> None:
    sinks.write_table(dedupe(_log_table(spark, source)), output)


def export_ranking_job(spark: SparkSession, prepared_path: str, output: str, holdout: bool = False) -> None:
    """Write a prepared table as ranking-dataset text (holdout: label 0, and beside it
    as Parquet in `output`_keys the number, qid and prop_id of each line, from 0, so that scores
    that come back line by line can be attached)."""
    prepared = spark.read.parquet(prepared_path)
    lines = ranking_text.ranking_lines(prepared, None if holdout else "score", keep=["prop_id"])
    if not holdout:
        ranking_text.write_ranking_lines(lines, output)
        return
    numbered = with_ordinal(lines, ["qid", "prop_id", "line"], name="line_number")
    ranking_text.write_ranking_lines(numbered, output, order=["line_number"])
    sinks.write_table(numbered.select("line_number", "qid", "prop_id"), output.rstrip("/") + "_keys")


def split_ranking_job(spark: SparkSession, source: str, train_out: str, valid_out: str) -> None:
    """Split ranking-dataset lines by query into training and validation folders."""
    sided = materialize(split_lines(_read_lines(spark, source)))
    for side, out in (("train", train_out), ("validation", valid_out)):
        ranking_text.write_ranking_lines(sided.where(F.col("side") == side), out)


def train_and_rank_job(
    spark: SparkSession,
    lines_path: str,
    prepared_holdout_path: str,
    output: str,
    params: LambdaMARTParams = LambdaMARTParams(),
    state_path: str | None = None,
) -> lambdamart.FitState:
    """Fit the ranker on ranking-dataset lines, rank the prepared holdout, write the CSV.

    A state saved for other lines or parameters is not used. Logs trees fitted, validation NDCG@5 per round and feature importances.
    """
    parsed = ranking_text.parse_ranking_lines(_read_lines(spark, lines_path), len(FEATURES))
    state = fit_accepted(parsed, params, state_path or work_dir(spark, "lambdamart") + "/state.json")
    ens = lambdamart.kept_ensemble(state)
    log.info("trees fitted %d, kept %d", len(state.history), len(ens.trees))
    for name, share in zip(FEATURES, lambdamart.importances(ens, len(FEATURES))):
        log.info("importance %s %.6f", name, share)
    holdout = spark.read.parquet(prepared_holdout_path)
    require_finite(holdout, None)
    featured = holdout.withColumn("features", F.array(*[F.col(c).cast("double") for c in FEATURES]))
    ranked = rank_by_prediction(lambdamart.score(featured, ens), F.col("score"))
    sinks.write_ranked_csv(ranked, output)
    return state


def save_ranker_job(
    spark: SparkSession, log_path: str, output: str, params: LambdaMARTParams = LambdaMARTParams()
) -> None:
    """Train the ranker on a raw log and save it with all that scoring a new log needs."""
    train_and_save(_log_table(spark, log_path), output, params)


def rank_log_job(spark: SparkSession, ranker_path: str, log_path: str, output: str) -> DataFrame:
    """Rank a new raw log with a saved ranker alone and write srch_id,prop_id CSV."""
    read = spark.read.option("header", True).csv if log_path.endswith(".csv") else spark.read.parquet
    require_columns(read(log_path).columns)
    ranked = stored(rank_log(_log_table(spark, log_path, holdout=True), load_ranker(spark, ranker_path)), "ranked_log")
    sinks.write_ranked_csv(ranked, output)
    return ranked


def rank_scores_job(spark: SparkSession, scores_path: str, holdout_path: str, output: str) -> dict:
    """Rank holdout hotels by saved scores and write srch_id,prop_id CSV.

    Stops when scores and holdout pairs do not align; reports pairs without a score
    and score rows without a pair.
    """
    held = _log_table(spark, holdout_path, holdout=True)
    saved = read_ranker_scores(spark, scores_path)
    coverage = score_coverage(held, saved).first().asDict()
    log.info("holdout pairs without score %d, score rows without pair %d",
             coverage["pairs_without_score"], coverage["scores_without_pair"])
    if coverage["pairs_without_score"] or coverage["scores_without_pair"]:
        raise NotAligned(str(coverage))
    sinks.write_ranked_csv(saved_score_ranking(held, saved), output)
    return coverage


def rank_score_file_job(spark: SparkSession, keys_path: str, scores_path: str, output: str) -> DataFrame:
    """Rank exported holdout lines by an outside model's score file and write srch_id,prop_id CSV.

    `keys_path` is the table that `export_ranking_job` wrote beside the lines. Nothing is written
    when the line counts differ or a line is no number. Returns the ranking.
    """
    ranked = score_file_ranking(spark.read.parquet(keys_path), scores.read_score_file(spark, scores_path))
    ranked = stored(ranked, "score_file_ranking")
    sinks.write_ranked_csv(ranked, output)
    return ranked


def write_scores_job(spark: SparkSession, scores_path: str, output: str) -> None:
    """Write saved scores as one text file, one six-decimal score per line in key order."""
    lines = scores.score_lines(read_ranker_scores(spark, scores_path), ["srch_id", "prop_id"])
    scores.write_score_file(lines, output)
