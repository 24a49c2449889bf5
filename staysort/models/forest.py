"""Regression forests on the prepared features (MLlib, bootstrap sample per tree)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame

# Forest size and depth: deeper and larger than MLlib's defaults (20 trees of depth 5)
# to approach fully grown trees while keeping each tree's node statistics bounded.
N_TREES = 30
MAX_DEPTH = 8


def assemble(df: DataFrame, features: Sequence[str], out: str = "vector") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error").transform(df)


def fit_forest(
    train: DataFrame,
    features: Sequence[str],
    label: str,
    *,
    n_trees: int = N_TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = 13,
) -> RandomForestRegressionModel:
    rf = RandomForestRegressor(
        featuresCol="vector",
        labelCol=label,
        numTrees=n_trees,
        maxDepth=max_depth,
        bootstrap=True,
        subsamplingRate=1.0,
        featureSubsetStrategy="onethird",
        seed=seed,
    )
    return rf.fit(assemble(train, features).select("vector", label))
