"""Regression baselines on the prepared training table: elastic nets and a forest,
scored by R2 on both sides of a seeded row split, and an elastic-net ranking of the
holdout log."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysort.models.forest import MAX_DEPTH, N_TREES, assemble, fit_forest
from staysort.models.linear import (
    gram_statistics,
    prediction,
    r2_by_group,
    r2_columns,
    solve_elastic_net,
)
from staysort.functions.labels import relevance_label
from staysort.operators.cleaning import apply_cleaning, fit_cleaning
from staysort.operators.metrics import displayed_order, search_ndcg
from staysort.operators.ranking import rank_within_search
from staysort.operators.rates import attach_rates_stored, hotel_rates
from staysort.operators.sampling import split_rows, split_searches
from staysort.plans import tables
from staysort.plans.prepare import add_row_features, prepare_train
from staysort.plans.preparation import prepare_holdout_table, prepare_train_table
from staysort.schema import FEATURES
from staysort.session import materialize, stored

# Penalty of the elastic net and its share of L1.
ALPHA = 1e-5
L1_RATIO = 0.2
# The regularisation path: 60 penalties evenly spaced in log10 from 1e-5 to 10, at L1 share 0.7.
PATH_ALPHAS = tuple(float(a) for a in np.logspace(-5, 1, 60))
PATH_L1_RATIO = 0.7
# Row split: this share of prepared rows is held out, chosen from this seed.
TEST_FRACTION = 0.33
SPLIT_SEED = 13


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = stored(prepare_train_table(spark, data_dir), "prepared")
    return split_rows(prepared, TEST_FRACTION, SPLIT_SEED)


def _side_r2(split: DataFrame, predictions: dict) -> dict:
    rows = r2_columns(split, "score", predictions, group="side").collect()
    return {r["side"]: r for r in rows}


def elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """n_train, n_test and R2 on both sides of an elastic net fitted on the train side."""
    split = _split(spark, data_dir)
    stats = gram_statistics(split.where(F.col("side") == "train"), FEATURES, "score")
    beta, intercept = solve_elastic_net(stats, ALPHA, L1_RATIO)
    by_side = r2_by_group(split, FEATURES, "score", "side", np.array([beta]), np.array([intercept]))
    n_train, r2_train = by_side.get("train", (0, [None]))
    n_test, r2_test = by_side.get("test", (0, [None]))
    return spark.createDataFrame(
        [(n_train, n_test, r2_train[0], r2_test[0])],
        "n_train bigint, n_test bigint, r2_train double, r2_test double",
    )


def elastic_net_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """R2 on both sides for 60 penalties; is_best marks the first best held-out R2."""
    split = _split(spark, data_dir)
    stats = gram_statistics(split.where(F.col("side") == "train"), FEATURES, "score")
    betas, intercepts = [], []
    warm = None
    for a in PATH_ALPHAS:
        beta, intercept = solve_elastic_net(stats, a, PATH_L1_RATIO, warm_start=warm)
        warm = beta
        betas.append(beta)
        intercepts.append(intercept)
    by_side = r2_by_group(split, FEATURES, "score", "side", np.array(betas), np.array(intercepts))
    none = [None] * len(PATH_ALPHAS)
    r2_train = by_side.get("train", (0, none))[1]
    r2_test = by_side.get("test", (0, none))[1]
    rows = [(a, r2_train[i], r2_test[i]) for i, a in enumerate(PATH_ALPHAS)]
    tests = [r[2] if r[2] is not None else -np.inf for r in rows]
    best = int(np.argmax(tests))
    return spark.createDataFrame(
        [(a, r_tr, r_te, i == best) for i, (a, r_tr, r_te) in enumerate(rows)],
        "alpha double, r2_train double, r2_test double, is_best boolean",
    )


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A regression forest fitted on the train side, with R2 on both sides."""
    split = _split(spark, data_dir).cache()
    model = fit_forest(split.where(F.col("side") == "train"), FEATURES, "score")
    scored = model.setFeaturesCol("vector").transform(assemble(split, FEATURES))
    by_side = _side_r2(scored, {"rf": F.col("prediction")})
    train, test = by_side.get("train"), by_side.get("test")
    out = spark.createDataFrame(
        [
            (
                train["n"] if train else 0,
                test["n"] if test else 0,
                N_TREES,
                MAX_DEPTH,
                train["r2_rf"] if train else None,
                test["r2_rf"] if test else None,
            )
        ],
        "n_train bigint, n_test bigint, n_trees int, max_depth int, r2_train double, r2_test double",
    )
    split.unpersist()
    return out


def r2_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """R2 of the elastic net's predictions against the graded label, per side of the split."""
    split = _split(spark, data_dir)
    stats = gram_statistics(split.where(F.col("side") == "train"), FEATURES, "score")
    beta, intercept = solve_elastic_net(stats, ALPHA, L1_RATIO)
    by_side = r2_by_group(split, FEATURES, "score", "side", np.array([beta]), np.array([intercept]))
    return spark.createDataFrame(
        [("elastic_net", side, n, r2[0]) for side, (n, r2) in sorted(by_side.items())],
        "model string, side string, n bigint, r2 double",
    )


def rank_by_prediction(prepared_holdout: DataFrame, score: F.Column) -> DataFrame:
    """Rank each search's distinct hotels by a model score (a hotel logged twice in a
    search with different values keeps its best score)."""
    # One shuffle by search serves both the per-pair maximum and the ranking window
    # (a search holds a bounded list of hotels).
    per_pair = (
        prepared_holdout.select("srch_id", "prop_id", score.alias("prediction"))
        .repartition("srch_id")
        .groupBy("srch_id", "prop_id")
        .agg(F.max("prediction").alias("prediction"))
    )
    return rank_within_search(per_pair, "prediction")


def rank_holdout_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic net fitted on every prepared training row, ranking the prepared holdout."""
    stats = gram_statistics(prepare_train_table(spark, data_dir), FEATURES, "score")
    beta, intercept = solve_elastic_net(stats, ALPHA, L1_RATIO)
    holdout = prepare_holdout_table(spark, data_dir)
    ranked = rank_by_prediction(holdout, prediction(beta, intercept, FEATURES))
    return ranked.select("srch_id", "prop_id", "rank")


def model_ndcg_comparison(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """NDCG@k on held-out searches: the elastic net's order, the displayed order and the
    expected value of a random order, on the same validation searches.

    The log is split by search first (every ninth search to validation), and the
    cleaning state and hotel rates are fitted on the training searches only, so the
    validation rows' own clicks and bookings never reach their features.
    """
    raw = materialize(split_searches(tables.impressions(spark, data_dir)))
    train_raw = raw.where(F.col("side") == "train").drop("side")
    valid_raw = raw.where(F.col("side") == "validation").drop("side")
    state = fit_cleaning(train_raw)
    train = prepare_train(train_raw, state)
    rates = hotel_rates(apply_cleaning(train_raw, state))
    valid = add_row_features(attach_rates_stored(apply_cleaning(valid_raw, state), rates), state).withColumn(
        "label", relevance_label()
    )
    stats = gram_statistics(train, FEATURES, "score")
    beta, intercept = solve_elastic_net(stats, ALPHA, L1_RATIO)
    scored = valid.withColumn("prediction", prediction(beta, intercept, FEATURES))
    model = search_ndcg(
        scored, "label", [F.col("prediction").desc_nulls_last(), F.col("prop_id").asc()], k=k, with_random=True
    )
    shown = search_ndcg(scored, "label", displayed_order(), k=k)
    m = model.agg(F.avg("ndcg").alias("a"), F.avg("ndcg_random").alias("r"), F.count(F.lit(1)).alias("n")).first()
    s = shown.agg(F.avg("ndcg").alias("a")).first()
    return spark.createDataFrame(
        [("elastic_net", m["a"], m["n"]), ("displayed", s["a"], m["n"]), ("random", m["r"], m["n"])],
        "ranking string, ndcg double, n_searches bigint",
    )
