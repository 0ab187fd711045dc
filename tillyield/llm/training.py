"""Fitting small text classifiers on a bounded sample of labelled documents."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from functools import reduce
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


MOST_LABELS = 1000


def fold(id_col: str, folds: int) -> Column:
    """The number of the fold, from 0, that a document belongs to."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """``text`` and ``label`` of at most ``per_class`` documents of each label.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``label``; the documents with the smallest hashed ids are taken.  Only the
    sample's ids, a bounded number, are broadcast to the scan of the texts.  Of
    more than ``MOST_LABELS`` labels, the first in order are learned.
    """
    labels = labels.where("doc_id is not null and label is not null")
    classes = [r["label"] for r in labels.select("label").distinct().orderBy("label").limit(MOST_LABELS).collect()]
    order = F.xxhash64(F.col("doc_id").cast("string"))
    picked = (labels.where(F.col("label") == c).orderBy(order, "doc_id").limit(per_class) for c in classes)
    ids = reduce(DataFrame.unionByName, picked, labels.limit(0))
    return docs.join(F.broadcast(ids), "doc_id").select("text", "label", order.alias("at"))


def fit(sample: DataFrame, train: Callable[[list[str], np.ndarray], Any]) -> Any:
    """Call ``train(texts, labels)`` on the whole sample in one task and return the model it gives.

    Without labelled documents, ``train`` is called with no texts.
    """

    def task(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([f for f in frames] or [pd.DataFrame({"text": [], "label": [], "at": []})]).sort_values("at")
        model = train(rows["text"].fillna("").tolist(), rows["label"].to_numpy())
        yield pd.DataFrame({"model": [pickle.dumps(model)]})

    fitted = sample.repartition(1).mapInPandas(task, "model binary").first()
    return pickle.loads(fitted["model"]) if fitted else train([], np.empty(0))


class Adam:
    """Gradient descent with per-weight step sizes, for models whose weights are numpy arrays."""

    def __init__(self, weights: list[np.ndarray], rate: float):
        self.weights, self.rate, self.step = weights, rate, 0
        self.mean = [np.zeros_like(w) for w in weights]
        self.square = [np.zeros_like(w) for w in weights]

    def update(self, gradients: list[np.ndarray]) -> None:
        self.step += 1
        for w, g, m, v in zip(self.weights, gradients, self.mean, self.square):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= self.rate * (m / (1 - 0.9**self.step)) / (np.sqrt(v / (1 - 0.999**self.step)) + 1e-8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
