"""Document quality by attention over passages.

Only whole documents carry labels, so a document is treated as a bag of
passages: each passage is encoded, a gated attention learns which passages
decide, and the weighted sum of the encodings is scored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillyield.llm.tables import read_table
from tillyield.llm.training import Adam, code_points, fit, fold, labelled_sample, sigmoid

PASSAGE = 512  # characters
REPEAT = 24  # characters; a run of this length that the text holds twice counts as repeated
HIDDEN, GATES = 24, 12
SAMPLE_PER_CLASS = 3000  # labelled documents of each class that the model is fitted on

#: Kinds of characters; single signs that mark up or decorate text are kinds of their own.
SIGNS = " \n.,!?;:|#*$%&<>/\\=_-\"'()[]{}@"
LOWER, UPPER, DIGIT, OTHER = len(SIGNS), len(SIGNS) + 1, len(SIGNS) + 2, len(SIGNS) + 3
KINDS = OTHER + 1
FEATURES = KINDS * KINDS + 3


def _kinds() -> np.ndarray:
    kinds = np.full(0x10000, OTHER, np.int32)
    for point in range(0x3000):
        char = chr(point)
        kinds[point] = DIGIT if char.isdigit() else UPPER if char.isupper() else LOWER if char.isalpha() else OTHER
    for kind, sign in enumerate(SIGNS):
        kinds[ord(sign)] = kind
    return kinds


KIND_OF = _kinds()


def passage_features(text: str) -> np.ndarray:
    """A row per passage: how often kinds of characters follow each other, repetition and length.

    An empty text is one empty passage.
    """
    points = code_points(text)
    size = len(points)
    n = max(1, -(-size // PASSAGE))
    out = np.zeros((n, FEATURES), np.float32)
    out[:, -1] = min(np.log1p(size) / 10, 2)
    if size < 2:
        return out
    kinds = KIND_OF[np.minimum(points, 0xFFFF)]
    passage = np.arange(size - 1) // PASSAGE
    pairs = np.bincount(passage * (KINDS * KINDS) + kinds[:-1] * KINDS + kinds[1:], minlength=n * KINDS * KINDS)
    pairs = pairs.reshape(n, -1)
    length = np.maximum(pairs.sum(axis=1), 1)
    out[:, : KINDS * KINDS] = np.sqrt(pairs / length[:, None])
    out[:, -2] = length / PASSAGE
    if size > REPEAT:
        rolled = points.astype(np.uint64)
        for step in (1, 2, 4, 8, 8):  # a hash of the 24 characters from each position
            rolled = rolled[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * step) + (rolled[step:] ^ (rolled[step:] >> np.uint64(29)))
        order = np.argsort(rolled)
        same = rolled[order[1:]] == rolled[order[:-1]]
        repeated = np.zeros(len(rolled), bool)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
        out[:, -3] = np.bincount(np.flatnonzero(repeated) // PASSAGE, minlength=n)[:n] / length
    return out


@dataclass
class PassageModel:
    """Encoder, tanh and sigmoid branches of the attention, attention and output weights."""

    weights: list[np.ndarray]

    def forward(self, x: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Each bag's logit; ``starts`` are the rows where the bags begin."""
        encoder, branch, gate, attend, out = self.weights
        h = np.tanh(x @ encoder)
        t, g = np.tanh(h @ branch), sigmoid(h @ gate)
        sizes = np.diff(np.r_[starts, len(x)])
        raw = np.exp(np.clip((t * g) @ attend, -20, 20))
        a = raw / np.repeat(np.add.reduceat(raw, starts), sizes)
        bag = np.add.reduceat(a[:, None] * h, starts)
        return bag @ out[:-1] + out[-1], (h, t, g, sizes, a, bag)

    def gradients(self, x: np.ndarray, starts: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        encoder, branch, gate, attend, out = self.weights
        logit, (h, t, g, sizes, a, bag) = self.forward(x, starts)
        error = (sigmoid(logit) - y) / len(y)
        d_bag = np.repeat(error[:, None] * out[:-1], sizes, axis=0)
        d_a = (d_bag * h).sum(axis=1)
        d_score = a * (d_a - np.repeat(np.add.reduceat(a * d_a, starts), sizes))
        d_t, d_g = d_score[:, None] * attend * g * (1 - t * t), d_score[:, None] * attend * t * g * (1 - g)
        d_h = (a[:, None] * d_bag + d_t @ branch.T + d_g @ gate.T) * (1 - h * h)
        return [x.T @ d_h, h.T @ d_t, h.T @ d_g, (t * g).T @ d_score, np.r_[bag.T @ error, error.sum()]]

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """A score from 0 to 1 for each text."""
        if not len(texts):
            return np.empty(0)
        bags = [passage_features(t or "") for t in texts]
        starts = np.cumsum([0, *map(len, bags)])[:-1]
        return sigmoid(self.forward(np.concatenate(bags), starts)[0])


def train(texts: list[str], labels: np.ndarray, epochs: int = 30, batch: int = 64) -> PassageModel:
    """Fit on texts with labels 0 and 1; without texts, everything scores 0.5."""
    random = np.random.default_rng(7)
    shapes = [(FEATURES, HIDDEN), (HIDDEN, GATES), (HIDDEN, GATES), (GATES,), (HIDDEN + 1,)]
    model = PassageModel([random.normal(0, 0.1, s).astype(np.float32) for s in shapes])
    if not len(texts):
        model.weights[-1][:] = 0
        return model
    bags, y = [passage_features(t) for t in texts], labels.astype(np.float32)
    descent = Adam(model.weights, 0.003)
    for _ in range(epochs):
        order = random.permutation(len(bags))
        for k in range(0, len(order), batch):
            pick = order[k : k + batch]
            chosen = [bags[i] for i in pick]
            starts = np.cumsum([0, *map(len, chosen)])[:-1]
            descent.update(model.gradients(np.concatenate(chosen), starts, y[pick]))
    return model


def quality_scores(docs: DataFrame, model: PassageModel, text_col: str = "text") -> DataFrame:
    """The documents with ``score``, from 0 to 1; NULL texts score like empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = [shared.value.scores(texts.iloc[i : i + 200].tolist()) for i in range(0, len(texts), 200)]
        return pd.Series(np.concatenate([np.empty(0), *parts]).astype(float))

    return docs.withColumn("score", score(F.coalesce(text_col, F.lit(""))))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a model of the labels outside the held-out third."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    model = fit(labelled_sample(docs, labels.where(fold("doc_id", 3) != 1), SAMPLE_PER_CLASS), train)
    return quality_scores(docs, model).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
