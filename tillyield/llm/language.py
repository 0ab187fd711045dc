"""Language identification word by word, for texts that switch languages.

Each line is a chain of words.  A linear-chain conditional random field scores
a word by its hashed character n-grams, its affixes and the word itself, and
neighbouring words by learned transitions; forward-backward gives each word's
probability of every language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillyield.llm.tables import read_table
from tillyield.llm.training import Adam, code_points, fit, fold, labelled_sample

BITS = 17
SIZES = (1, 2, 3, 4)  # characters; n-grams hold the blank on either side of a word, so they include its affixes
TOGETHER = 300_000  # characters of several texts that are labelled at once
ROWS_TOGETHER = 1_000  # texts whose languages are handed back at once
SAMPLE_PER_LANGUAGE = 200  # labelled documents of each language that the model is fitted on
STEP_CHARS = 400_000  # characters of shuffled lines that one training step works on
PASSES = 4  # how often every line of the sample is seen at least


@cache
def _letters() -> np.ndarray:
    return np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool)


@dataclass
class Words:
    """The words of several texts and the hashed features of their characters."""

    features: list[np.ndarray]  # for each n-gram size, a bucket per character position
    lexicon: np.ndarray  # a bucket per word, for the word as a whole
    starts: np.ndarray  # the first position of each word; the blank after a word belongs to it
    chain: np.ndarray  # the line of each word
    text: np.ndarray  # the text of each word

    @classmethod
    def of(cls, texts: list[str]) -> Words:
        points = code_points(" " + "".join(f"{t.lower()}\n" for t in texts))
        ends = np.cumsum([1, *(len(t.lower()) + 1 for t in texts)])
        letter = _letters()[points]
        starts = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1
        text = np.searchsorted(ends, starts, side="right") - 1
        chain = np.cumsum(points == 10)[starts]
        # Keep letters and the first other character after each word.
        keep = letter.copy()
        keep[1:] |= letter[:-1]
        at = np.cumsum(keep) - 1
        chars = np.where(letter, points, 32).astype(np.uint32)[keep]
        starts = at[starts]
        place = np.arange(len(chars)) - np.repeat(starts, np.diff(np.r_[starts, len(chars)]))
        padded = np.concatenate([np.full(max(SIZES), 32, np.uint32), chars])
        rolled, features = np.zeros(len(chars), np.uint32), []
        for size in range(1, max(SIZES) + 1):  # the n-gram that ends at each position, blank before the word
            older = padded[max(SIZES) - size + 1 :][: len(chars)]
            rolled = rolled * np.uint32(0x01000193) + np.where(place >= size - 1, older, np.uint32(32))
            if size in SIZES:
                features.append(_bucket(rolled + np.uint32(size)))
        word = np.add.reduceat(_spread(chars, place), starts, dtype=np.uint32) if len(starts) else np.empty(0, np.uint32)
        return cls(features, _bucket(word), starts, chain, text)

    def sum_by_word(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts) if len(self.starts) else values[:0]


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)


def _spread(chars: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Characters multiplied by a number for their place in the word, so that a word's sum is its hash."""
    factor = np.cumprod(np.full(64, 0x85EBCA6B, np.uint32), dtype=np.uint32)
    return (chars ^ (chars << np.uint32(7))) * factor[place % 64]


def forward_backward(scores: np.ndarray, moves: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's label probabilities, and the expected number of moves between labels.

    ``scores`` holds each word's label scores, chain after chain; ``sizes`` are the chains' lengths.
    """
    order = np.argsort(-sizes, kind="stable")
    first = (np.cumsum(sizes) - sizes)[order]
    open_chains = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
    emit = np.exp(scores - scores.max(axis=1, keepdims=True))
    step = np.exp(moves)
    ahead, scale = np.empty_like(emit), np.empty(len(emit), emit.dtype)
    for t, n in enumerate(open_chains):
        at = first[:n] + t
        a = emit[at] if t == 0 else emit[at] * (ahead[at - 1] @ step)
        scale[at] = s = a.sum(axis=1)
        ahead[at] = a / s[:, None]
    behind, moved = np.ones_like(emit), np.zeros_like(step)
    for t in range(len(open_chains) - 1, 0, -1):
        at = first[: open_chains[t]] + t
        b = emit[at] * behind[at] / scale[at][:, None]
        behind[at - 1] = b @ step.T
        moved += ahead[at - 1].T @ b
    return ahead * behind, moved * step


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # bucket x language, for n-grams and affixes
    lexicon: np.ndarray  # bucket x language, for whole words
    moves: np.ndarray  # language x language

    def scores(self, words: Words) -> np.ndarray:
        chars = self.weights[words.features[0]]
        for f in words.features[1:]:
            chars += self.weights[f]
        return words.sum_by_word(chars) + self.lexicon[words.lexicon]

    def label(self, texts: Iterable[str]) -> list[np.ndarray]:
        """For each text, a row per word with its probability of every language; none if no language is known."""
        return list(self.label_each(texts))

    def label_each(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """As ``label``, text by text, so that the rows of only a few texts are held at once."""
        if not self.languages:
            yield from (np.empty((0, 0), np.float32) for _ in texts)
            return
        group, size = [], 0
        for text in texts:
            if size > TOGETHER:
                yield from self._label_together(group)
                group, size = [], 0
            group.append(text)
            size += len(text)
        if group:
            yield from self._label_together(group)

    def _label_together(self, texts: list[str]) -> list[np.ndarray]:
        words = Words.of(texts)
        sizes = np.unique(words.chain, return_counts=True)[1]
        by_word = forward_backward(self.scores(words), self.moves, sizes)[0]
        return np.split(by_word, np.searchsorted(words.text, np.arange(1, len(texts))))


def _batches(lines: list[tuple[str, int]]) -> list[list[tuple[str, int]]]:
    """The lines in groups of about ``STEP_CHARS`` characters, cut between the threes that form a chain."""
    ends = np.cumsum([len(line) + 1 for line, _ in lines])[2::3]
    cuts = 3 * (np.flatnonzero(np.diff(ends // STEP_CHARS, prepend=0)) + 1)
    return [lines[a:b] for a, b in zip([0, *cuts], [*cuts, len(lines)]) if a < b]


def train(texts: list[str], labels: np.ndarray, steps: int = 40) -> LanguageModel:
    """Fit on whole texts of known languages, in at least ``steps`` steps.

    Lines of all texts are shuffled and joined in threes, so that the chains
    switch languages now and then and transitions can be learned.  Each step
    takes the next batch of lines, which bounds its memory.
    """
    languages = sorted(set(labels))
    k, random = len(languages), np.random.default_rng(7)
    lines = [(line, languages.index(lang)) for t, lang in zip(texts, labels) for line in t.split("\n")]
    batches = _batches([lines[i] for i in random.permutation(len(lines))])
    model = LanguageModel(languages, *(np.zeros((1 << BITS, k), np.float32) for _ in range(2)), np.zeros((k, k), np.float32))
    descent = Adam([model.weights, model.lexicon, model.moves], 0.05)
    for step in range(max(steps, PASSES * len(batches)) if batches else 0):
        _learn(model, descent, batches[step % len(batches)])
    return model


def _learn(model: LanguageModel, descent: Adam, lines: list[tuple[str, int]]) -> None:
    """Take one step towards the languages of the lines."""
    k = len(model.languages)
    words = Words.of([line for line, _ in lines])
    truth = np.array([lang for _, lang in lines], np.int64)[words.text]
    if not len(truth):
        return
    sizes = np.unique(words.text // 3, return_counts=True)[1]
    starts = np.zeros(len(truth), bool)
    starts[np.cumsum(sizes) - sizes] = True
    inner = np.flatnonzero(~starts)
    seen = np.bincount(truth[inner - 1] * k + truth[inner], minlength=k * k).reshape(k, k)
    word_of = np.repeat(np.arange(len(truth)), np.diff(np.r_[words.starts, len(words.features[0])]))
    lead = len(words.features[0]) - len(word_of)
    by_word, moved = forward_backward(model.scores(words), model.moves, sizes)
    by_word[np.arange(len(truth)), truth] -= 1
    by_word /= len(truth)
    chars = by_word[word_of]
    grams = [sum(np.bincount(f[lead:], chars[:, j], 1 << BITS) for f in words.features) for j in range(k)]
    whole = [np.bincount(words.lexicon, by_word[:, j], 1 << BITS) for j in range(k)]
    descent.update(
        [
            np.stack(grams, 1) + 1e-6 * model.weights,
            np.stack(whole, 1) + 1e-6 * model.lexicon,
            (moved - seen) / len(truth) + 1e-6 * model.moves,
        ]
    )


def fit_language_model(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on documents with ``doc_id``, ``text`` and ``lang``; those without a language teach nothing."""
    labels = docs.select("doc_id", F.col("lang").alias("label"))
    return fit(labelled_sample(docs.select("doc_id", "text"), labels, per_language), train)


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The documents with a struct ``language``.

    ``name`` is the language most words are expected to be in and ``share`` their
    share.  ``runs`` lists the stretches of words (``first``, ``words``) in one
    language.  A text without letters and a NULL text are ``und`` with share 0
    and no runs; so is every text if the model was fitted without labels.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def describe(by_word: np.ndarray) -> tuple:
        if not len(by_word):
            return "und", 0.0, []
        names, share, best = shared.value.languages, by_word.mean(axis=0), by_word.argmax(axis=1)
        first = np.flatnonzero(np.r_[True, best[1:] != best[:-1]])
        words = np.diff(np.r_[first, len(best)])
        runs = [(names[b], f, n) for b, f, n in zip(best[first].tolist(), first.tolist(), words.tolist())]
        return names[share.argmax()], min(1.0, float(share.max())), runs

    @F.pandas_udf("name string, share double, runs array<struct<name: string, first: int, words: int>>")
    def language(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            for start in range(0, len(texts), ROWS_TOGETHER):
                rows = [describe(p) for p in shared.value.label_each(texts.iloc[start : start + ROWS_TOGETHER])]
                yield pd.DataFrame(rows, columns=["name", "share", "runs"])

    return docs.withColumn("language", language(F.coalesce(text_col, F.lit(""))))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language by a model of the languages outside the held-out third."""
    docs = read_table(spark, folder, "documents")
    model = fit_language_model(docs.where(fold("doc_id", 3) != 1))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id",
        (fold("doc_id", 3) == 1).alias("held_out"),
        F.col("language.name").alias("lang_pred"),
        F.col("language.share").alias("score"),
    )
