"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

Each n-gram's weight starts as the log ratio of how often toxic and other
documents hold it; a logistic regression on the n-grams so scaled then decides
how far each ratio is to be trusted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillyield.llm.tables import read_table
from tillyield.llm.training import Adam, code_points, fit, fold, labelled_sample, sigmoid

SIZES = (3, 4, 5, 6)
BITS = 20
BLOCK = 1 << 20  # characters of a text that are hashed at once
SAMPLE_PER_CLASS = 3000  # labelled documents of each class that the model is fitted on


def ngrams(text: str) -> Iterator[np.ndarray]:
    """Hashed character n-grams of the lower-cased text, padded with a space on either side."""
    points = code_points(f" {text.lower()} ")
    for start in range(0, len(points), BLOCK):
        block = points[start : start + BLOCK + max(SIZES) - 1]
        rolled = block
        for size in range(2, max(SIZES) + 1):
            rolled = rolled[:-1] * np.uint32(0x01000193) + block[size - 1 :]
            if size in SIZES and len(rolled):
                yield ((rolled + np.uint32(size)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)


def distinct(buckets: Iterable[np.ndarray]) -> np.ndarray:
    return np.unique(np.concatenate([np.empty(0, np.uint32), *buckets]))


@dataclass
class ToxicityModel:
    weights: np.ndarray  # of each hashed n-gram, 0 for those that tell nothing
    bias: float

    def score(self, text: str | None) -> float:
        found = distinct(h[self.weights[h] != 0] for h in ngrams(text or ""))
        return float(sigmoid(self.bias + self.weights[found].sum(dtype=float)))


def train(texts: list[str], labels: np.ndarray, least_z: float = 4.0, steps: int = 200) -> ToxicityModel:
    """Fit on texts with labels 0 and 1; only n-grams whose ratio is ``least_z`` standard errors from even count.

    If all labels are equal, every text scores near them; without any, near 0.
    """
    y = labels.astype(float)
    if not 0 < y.sum() < len(y):
        return ToxicityModel(np.zeros(1 << BITS, np.float32), 5.0 if len(y) and y[0] else -5.0)
    rows = [distinct(ngrams(t)) for t in texts]
    counts = np.zeros((2, 1 << BITS))
    for row, label in zip(rows, labels):
        counts[int(label), row] += 1
    other, toxic = counts + 1
    ratio = np.log(toxic / (y.sum() + 2)) - np.log(other / (len(y) - y.sum() + 2))
    ratio[np.abs(ratio) < least_z * np.sqrt(1 / toxic + 1 / other)] = 0

    rows = [r[ratio[r] != 0] for r in rows]
    doc = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    used, column = np.unique(np.concatenate(rows), return_inverse=True)
    scaled = ratio[used]
    trust, bias = np.full(len(used), 0.1), np.zeros(1)
    descent = Adam([trust, bias], 0.02)
    for _ in range(steps):
        z = np.bincount(doc, (trust * scaled)[column], len(y)) + bias
        error = (sigmoid(z) - y) / len(y)
        descent.update([np.bincount(column, error[doc], len(used)) * scaled + 1e-4 * trust, np.array([error.sum()])])
    weights = np.zeros(1 << BITS, np.float32)
    weights[used] = trust * scaled
    return ToxicityModel(weights, float(bias[0]))


def toxicity_scores(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The documents with ``score``, from 0 to 1; NULL texts score like empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.score).astype(float)

    return docs.withColumn("score", score(F.coalesce(text_col, F.lit(""))))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a model of the labels outside the held-out fifth."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = fit(labelled_sample(docs, labels.where(fold("doc_id", 5) != 0), SAMPLE_PER_CLASS), train)
    return toxicity_scores(docs, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
