"""Toxicity scores by logistic regression over hashed words, word pairs and skip-grams.

The weights are learned with FTRL-proximal: every coordinate has its own learning rate, and
an L1 penalty leaves most weights at exactly 0. The few that remain travel to the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.llm import words
from hearthline.llm.labelled import in_fold, training_rows
from hearthline.llm.tables import read_table

BUCKETS = 1 << 22
#: Letters that the stems of a word keep, so that its inflected forms share features.
STEMS = (4, 5)


@dataclass(frozen=True)
class Model:
    """Sorted feature numbers, their weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of lower-cased words, stems, neighbouring pairs and pairs with one word between, with each one's text."""
    codes, starts = words.characters([t.lower() for t in texts], letters_only=True)
    found, counts = words.words(codes, starts, *STEMS)
    hashes = found[0]
    owner = np.repeat(np.arange(len(texts)), counts)
    owners = [owner] * len(found)
    for gap in (1, 2):
        same = owner[gap:] == owner[:-gap]
        found.append(words.joined(hashes[:-gap][same], hashes[gap:][same]) + np.uint64(gap))
        owners.append(owner[gap:][same])
    return (np.concatenate(found) & np.uint64(BUCKETS - 1)).astype(np.int32), np.concatenate(owners)


def _distinct(texts: list[str]) -> Iterator[bytes]:
    for part in words.chunks(texts):
        features, owner = grams(part)
        pairs = np.unique(owner * BUCKETS + features)
        for own in np.split(pairs, np.searchsorted(pairs, np.arange(1, len(part)) * BUCKETS)):
            yield (own % BUCKETS).astype(np.int32).tobytes()


def fit(rows: list[tuple[int, bytes]], alpha: float = 0.5, beta: float = 1.0, l1: float = 4.0, l2: float = 0.1,
        passes: int = 3) -> Model:
    """Learn from (label, distinct features) rows; the bias has no penalty."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    def bias() -> float:
        return float(-z[-1] * alpha / (beta + np.sqrt(n[-1])))

    for _ in range(passes):
        for label, features in rows:
            at = np.frombuffer(features, np.int32)
            w, b = weights(at), bias()
            error = 1 / (1 + np.exp(-np.clip(w.sum() + b, -35, 35))) - label
            for place, weight in ((at, w), (-1, b)):
                rate = (np.sqrt(n[place] + error**2) - np.sqrt(n[place])) / alpha
                z[place] += error - rate * weight
                n[place] += error**2
    kept = np.flatnonzero(w := weights(slice(0, BUCKETS)))
    return Model(kept.astype(np.int32), w[kept], bias())


def scores(model: Model, texts: list[str | None]) -> np.ndarray:
    """Probability of toxicity of each text; an empty text gets that of the bias alone."""
    out = []
    known = np.zeros(BUCKETS, bool)
    known[model.features] = True
    for part in words.chunks(texts):
        features, owner = grams(part)
        hit = known[features]
        pairs = np.unique(owner[hit] * BUCKETS + features[hit])
        weights = model.weights[np.searchsorted(model.features, pairs % BUCKETS)]
        total = model.bias + np.bincount(pairs // BUCKETS, weights=weights, minlength=len(part))
        out.append(1 / (1 + np.exp(-np.clip(total, -35, 35))))
    return np.concatenate(out) if out else np.empty(0)


def with_toxicity(documents: DataFrame, model: Model, column: str = "score") -> DataFrame:
    """Documents with the probability of toxicity of their whole text; null texts count as empty."""
    send = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(scores(send.value, list(texts)))

    return documents.withColumn(column, score("text"))


def learn(documents: DataFrame, labels: DataFrame, held_out: tuple[int, int] = (5, 0), sample: int = 6000) -> Model:
    """Fit on about `sample` documents marked in labels.toxic, none from the held-out fold."""
    return fit(training_rows(documents, labels, "toxic", held_out, sample, _distinct))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its toxicity score, the decision at 0.5, and whether it was held out from learning."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = learn(documents, read_table(spark, data_dir, "labels"))
    return with_toxicity(documents, model).select(
        "doc_id", in_fold(F.col("doc_id"), 5, 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
