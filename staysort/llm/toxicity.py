"""Toxicity scores: logistic regression over hashed word n-grams, trained by FTRL-proximal."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staysort.llm.texts import add_per_text, folded_words, per_text, utf8, with_fields

#: Words are hashed into the first half of the coordinates, pairs into the second; the last
#: coordinate is the intercept.
DIMENSIONS = 1 << 20
_HALF = DIMENSIONS >> 1
#: A pair counts less than a word: it is rarer, so chance tells more of its labels.
PAIR_VALUE = 0.3


def features(data: bytes) -> np.ndarray:
    """Hashed words, word pairs and pairs with one word between, repeats included."""
    words = np.fromiter(map(crc32, folded_words(data)), np.uint64)
    pairs = words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]
    skips = words[:-2] * np.uint64(0xC2B2AE3D27D4EB4F) + words[2:]
    mixed = np.concatenate([words, pairs, skips]) * np.uint64(0xFF51AFD7ED558CCD) >> np.uint64(45)
    mixed[len(words) :] += np.uint64(_HALF)
    return mixed.astype(np.int32)


def values(at: np.ndarray) -> np.ndarray:
    return np.where((at >= _HALF) & (at < DIMENSIONS), PAIR_VALUE, 1.0)


@dataclass
class FtrlProximal:
    """Online logistic regression with a learning rate per coordinate and L1 sparsity."""

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.05

    def __post_init__(self):
        self.z = np.zeros(DIMENSIONS + 1)
        self.n = np.zeros(DIMENSIONS + 1)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z = self.z[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2)

    def learn(self, at: np.ndarray, label: int) -> None:
        """One step on a row that has the features at the distinct coordinates `at`."""
        w, x = self.weights(at), values(at)
        gradient = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
        n = self.n[at]
        self.z[at] += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + gradient**2


def train_toxicity(
    labelled: DataFrame, text: str = "text", label: str = "toxic", epochs: int = 8, coordinates: int = 40_000_000
) -> tuple[np.ndarray, np.ndarray]:
    """Fit on `labelled`, a bounded sample: online learning passes its rows through one task.

    The tasks that read the texts also extract their features, so only coordinates, four bytes
    each, reach that one task. It learns from rows in the order of a hash of their texts, as
    many as have `coordinates` features together; very long texts thus cannot exhaust it.

    Returns the coordinates and values of the weights that L1 has not set to zero, at most
    DIMENSIONS + 1. Rows without a label teach nothing; without any row all scores are 0.5.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, seen = [], 0
        for batch in batches:
            for places, toxic in zip(batch["text"], batch["label"], strict=True):
                seen += len(places)
                if seen <= coordinates:
                    rows.append((np.append(places.values.to_numpy(), np.int32(DIMENSIONS)), toxic.as_py()))
        model, order = FtrlProximal(), np.random.default_rng(7)
        for _ in range(epochs):
            for i in order.permutation(len(rows)):
                model.learn(*rows[i])
        weights = model.weights(slice(None))
        at = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(weights[at])], ["place", "weight"])

    sample = labelled.select(utf8(text).alias("text"), F.col(label).cast("int").alias("label")).where("label is not null")
    sample = sample.withColumn("ticket", F.xxhash64("text"))
    # The coordinates take the place of the texts.
    featured = add_per_text(sample, lambda data: (np.unique(features(data)),), "text array<int>", "text", step=20)
    ordered = featured.repartition(1).sortWithinPartitions("ticket", "label")
    found = ordered.mapInArrow(fit, "place long, weight double").toArrow()
    return found["place"].to_numpy(), found["weight"].to_numpy()


def score_toxicity(
    docs: DataFrame, model: tuple[np.ndarray, np.ndarray], text: str = "text", threshold: float = 0.3
) -> DataFrame:
    """Add score (0 to 1) and predicted (1 if score >= threshold, else 0) for every whole text.

    A null or empty text gets the score of the intercept alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    dense: list[np.ndarray] = []

    def score(data: bytes) -> tuple[float, int]:
        if not dense:
            dense.append(np.zeros(DIMENSIONS + 1))
            dense[0][shared.value[0]] = shared.value[1] * values(shared.value[0])
        # Few weights are left, so only the features that have one need to be made distinct.
        at = features(data)
        total = dense[0][np.unique(at[dense[0][at] != 0])].sum() + dense[0][DIMENSIONS]
        toxic = float(1 / (1 + np.exp(-np.clip(total, -30, 30))))
        return toxic, int(toxic >= threshold)

    return with_fields(docs, per_text(score, "score double, predicted int")(utf8(F.col(text))))


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, label: str, rows: int = 20_000) -> DataFrame:
    """About `rows` labelled documents (all, if there are fewer), chosen by a hash of the key.

    The chosen labels are few enough to broadcast, so the documents are not shuffled. A key
    that has several labels counts as 1 if any of them is.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(key).agg(F.max(label).alias(label))
    share = min(1.0, rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < share * 1_000_000)
    return docs.drop(label).join(F.broadcast(chosen), key)
