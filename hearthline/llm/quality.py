"""Text quality by supervised subword embeddings.

Each word, pair of neighbouring words and run of three or four characters has a learned
vector, found by its hash; all pairs of a word with itself share one vector.
A document is the mean of its vectors, and a softmax layer turns it into two probabilities.
Both steps are linear up to the softmax, so a learned vector acts on a document through one
number, its difference between the two outputs; these numbers travel to the executors.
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

BUCKETS = 1 << 18


@dataclass(frozen=True)
class Model:
    """What each hashed feature adds to the document's log odds, and the bias."""

    effects: np.ndarray
    bias: float


def subwords(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words, word pairs and character runs of all texts, with each one's text.

    Runs may begin or end with the gap beside a word but don't reach across it.
    """
    codes, starts = words.characters(texts)
    (hashes,), counts = words.words(codes, starts)
    c = np.concatenate([[0], codes, [0, 0]]).astype(np.uint32)
    owner = np.repeat(np.arange(len(texts)), counts)
    same = owner[1:] == owner[:-1]
    left, right = hashes[:-1][same], hashes[1:][same]
    pairs = np.where(left == right, np.uint64(1), words.joined(left, right))
    found = [(h & np.uint64(BUCKETS - 1)).astype(np.int32) for h in (hashes, pairs)]
    owners = [owner, owner[1:][same]]
    n = len(codes)
    owner = np.repeat(np.arange(len(texts)), np.diff([*starts, n]))
    three = c[:n] * np.uint32(0x9E3779B1) ^ c[1 : n + 1] * np.uint32(0x85EBCA77) ^ c[2 : n + 2] * np.uint32(0xC2B2AE3D)
    four = three * np.uint32(0x27D4EB2F) ^ c[3 : n + 3] * np.uint32(0x165667B1)
    for run, inner in ((three, c[1 : n + 1] != 0), (four, (c[1 : n + 1] != 0) & (c[2 : n + 2] != 0))):
        run = run[inner]
        found.append(((run ^ (run >> np.uint32(15))) & np.uint32(BUCKETS - 1)).astype(np.int32))
        owners.append(owner[inner])
    return np.concatenate(found), np.concatenate(owners)


def _counted(texts: list[str]) -> Iterator[bytes]:
    for part in words.chunks(texts):
        features, owner = subwords(part)
        pairs, counts = np.unique(owner * BUCKETS + features, return_counts=True)
        edges = np.searchsorted(pairs, np.arange(1, len(part)) * BUCKETS)
        for own, times in zip(np.split(pairs % BUCKETS, edges), np.split(counts, edges)):
            yield np.stack([own, times]).astype(np.int32).tobytes()


def fit(rows: list[tuple[int, bytes]], dimensions: int = 8, rate: float = 0.5, passes: int = 4, seed: int = 1) -> Model:
    """Learn vectors and output layer by stochastic gradient descent with a falling rate."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / dimensions, 1 / dimensions, (BUCKETS, dimensions))
    output, bias = np.zeros((dimensions, 2)), np.zeros(2)
    steps, done = max(1, passes * len(rows)), 0
    for _ in range(passes):
        for k in random.permutation(len(rows)):
            label, data = rows[k]
            features, counts = np.frombuffer(data, np.int32).reshape(2, -1)
            now = rate * (1 - done / steps)
            done += 1
            share = counts / max(1, counts.sum())
            mean = share @ vectors[features]
            odds = mean @ output + bias
            chance = np.exp(odds - odds.max())
            error = chance / chance.sum() - np.eye(2)[label]
            vectors[features] -= now * np.outer(share * len(share), output @ error) / 10
            output -= now * np.outer(mean, error)
            bias -= now * 0.1 * error
    return Model((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def scores(model: Model, texts: list[str | None]) -> np.ndarray:
    """Probability of good quality of each text; an empty text gets that of the bias alone."""
    out = []
    for part in words.chunks(texts):
        features, owner = subwords(part)
        counts = np.bincount(owner, minlength=len(part))
        total = np.bincount(owner, weights=model.effects[features], minlength=len(part))
        out.append(1 / (1 + np.exp(-np.clip(total / np.maximum(1, counts) + model.bias, -35, 35))))
    return np.concatenate(out) if out else np.empty(0)


def with_quality(documents: DataFrame, model: Model, column: str = "score") -> DataFrame:
    """Documents with the probability that their whole text is of good quality; null texts count as empty."""
    send = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(scores(send.value, list(texts)))

    return documents.withColumn(column, score("text"))


def learn(documents: DataFrame, labels: DataFrame, held_out: tuple[int, int] = (3, 1), sample: int = 3000) -> Model:
    """Fit on about `sample` documents marked in labels.quality, none from the held-out fold."""
    return fit(training_rows(documents, labels, "quality", held_out, sample, _counted))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its quality score, the decision at 0.5, and whether it was held out from learning."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = learn(documents, read_table(spark, data_dir, "labels"))
    return with_quality(documents, model).select(
        "doc_id", in_fold(F.col("doc_id"), 3, 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
