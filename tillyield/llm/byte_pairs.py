"""Byte-level BPE encoding and decoding of documents by a ready-made vocabulary.

Texts are split by the vocabulary's pattern.  Each batch encodes the pieces it
has not met yet together: pieces of similar length fill one padded matrix, and
every round merges the leftmost lowest-ranked pair of every row.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillyield.llm.tables import read_table

#: How texts are cut into pieces before merging; part of the vocabulary's definition.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

NONE = np.int32(2**31 - 1)
LONGEST_ROW = 128  # bytes; longer pieces are merged with a heap, since a row takes a round per merge
TOGETHER = 250_000  # pieces of several texts that are encoded at once
ROWS_TOGETHER = 200  # texts that are decoded at once
REMEMBERED = 300_000  # pieces whose tokens a worker keeps; it only saves work


class PairTable:
    """A hash table from two neighbouring token ids to the id of their merger."""

    def __init__(self, pairs: np.ndarray, merged: np.ndarray):
        self.shift = np.uint64(64 - max(4, int(len(pairs) * 4).bit_length()))
        size = 1 << (64 - int(self.shift))
        self.keys, self.values = np.full(size, -1, np.int64), np.full(size, NONE, np.int32)
        self.probes, left, slot = 0, np.arange(len(pairs)), self._slot(pairs)
        while len(left):
            self.probes += 1
            free = left[self.keys[slot[left]] == -1]
            self.keys[slot[free]] = pairs[free]
            placed = self.keys[slot[left]] == pairs[left]
            self.values[slot[left[placed]]] = merged[left[placed]]
            left = left[~placed]
            slot[left] = (slot[left] + 1) & (size - 1)

    def _slot(self, pairs: np.ndarray) -> np.ndarray:
        return ((pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged ids, ``NONE`` where two tokens don't merge."""
        pairs = (left.astype(np.int64) << 32) | right
        slot = self._slot(pairs)
        found = np.where(self.keys[slot] == pairs, self.values[slot], NONE)
        for _ in range(self.probes - 1):
            slot = (slot + 1) & (len(self.keys) - 1)
            found = np.where(self.keys[slot] == pairs, self.values[slot], found)
        return found


def _without(rows: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The matrix with one element less in each row."""
    keep = np.ones(rows.shape, bool)
    keep[np.arange(len(rows)), at] = False
    return rows[keep].reshape(len(rows), rows.shape[1] - 1)


def _places(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of all elements of runs that start at ``starts``, run after run."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


@dataclass
class Runs:
    """Runs of numbers in one flat array."""

    flat: np.ndarray
    sizes: np.ndarray

    @cached_property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    def take(self, which: np.ndarray) -> np.ndarray:
        """The chosen runs, joined."""
        return self.flat[_places(self.starts[which], self.sizes[which])]

    def __add__(self, more: Runs) -> Runs:
        return Runs(np.concatenate([self.flat, more.flat]), np.concatenate([self.sizes, more.sizes]))


class Vocabulary:
    """Token ids by rank.  Only the ranks travel to workers; lookup tables are built there."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.known = Runs(np.empty(0, np.int32), np.empty(0, np.int64))

    def __reduce__(self):
        return Vocabulary, (self.ranks,)

    @classmethod
    def read(cls, folder: str | None = None, name: str = RANKS_FILE) -> Vocabulary:
        """Read a rank file from ``folder``, by default the one TOKENIZER_DIR names."""
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    @cached_property
    def tokens(self) -> Runs:
        """The bytes of each token."""
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        return Runs(np.frombuffer(b"".join(tokens), np.uint8), np.fromiter(map(len, tokens), np.int64))

    @cached_property
    def bytes_to_ids(self) -> np.ndarray:
        return np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)

    @cached_property
    def pairs(self) -> PairTable:
        ranks, pairs, merged = self.ranks, [], []
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs.append(left << 32 | right)
                    merged.append(rank)
        return PairTable(np.array(pairs, np.int64), np.array(merged, np.int32))

    @cached_property
    def seen(self) -> defaultdict[str, int]:
        """Numbers of the pieces whose tokens are in ``known``, in the order they were first met."""
        seen = defaultdict()
        seen.default_factory = seen.__len__
        return seen

    def encode_pieces(self, pieces: Sequence[bytes]) -> Runs:
        """The tokens of each non-empty piece."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        whole = np.fromiter(map(self.ranks.get, pieces, repeat(-1)), np.int32, len(pieces))
        found = np.flatnonzero(whole >= 0)
        parts = [(found, np.ones(len(found), np.int64), whole[found])]
        for i in np.flatnonzero((whole < 0) & (lengths > LONGEST_ROW)).tolist():
            ids = self._merge_long(pieces[i])
            parts.append((np.array([i]), np.array([len(ids)]), np.array(ids, np.int32)))
        rest = np.flatnonzero((whole < 0) & (lengths <= LONGEST_ROW))
        bucket = (lengths[rest] + 3) // 4
        for width in np.unique(bucket):
            parts += self._merge_rows(pieces, rest[bucket == width])
        sizes = np.zeros(len(pieces), np.int64)
        for rows, size, _ in parts:
            sizes[rows] = size
        out = Runs(np.empty(sizes.sum(), np.int32), sizes)
        for rows, size, ids in parts:
            out.flat[_places(out.starts[rows], size)] = ids
        return out

    def _merge_rows(self, pieces: Sequence[bytes], rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Merge the chosen pieces side by side; yield those that are finished, with their token counts and tokens."""
        chosen = [pieces[i] for i in rows.tolist()]
        sizes = np.fromiter(map(len, chosen), np.int64, len(chosen))
        inside = np.arange(sizes.max()) < sizes[:, None]
        ids = np.full(inside.shape, -1, np.int32)
        ids[inside] = self.bytes_to_ids[np.frombuffer(b"".join(chosen), np.uint8)]
        merged = self.pairs.find(ids[:, :-1], ids[:, 1:])
        while len(rows):
            at = merged.argmin(axis=1)  # the leftmost of equal ranks
            best = merged[np.arange(len(rows)), at]
            on = best != NONE
            if not on.all():
                done = ids[~on]
                yield rows[~on], (done >= 0).sum(axis=1), done[done >= 0]
                rows, ids, merged, at, best = rows[on], ids[on], merged[on], at[on], best[on]
            each = np.arange(len(rows))
            ids[each, at] = best
            ids, merged = _without(ids, at + 1), _without(merged, at)
            if not merged.shape[1]:
                merged = np.full((len(rows), 1), NONE)
                continue
            for left in (at - 1, at):  # only the pairs beside the new token have changed
                inside = np.flatnonzero((left >= 0) & (left < merged.shape[1]))
                i, j = each[inside], left[inside]
                merged[i, j] = self.pairs.find(ids[i, j], ids[i, j + 1])

    def _merge_long(self, piece: bytes) -> tuple[int, ...]:
        """The same merges in the same order, for one piece of any length."""
        parts: list[bytes | None] = [piece[i : i + 1] for i in range(len(piece))]
        before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        heap: list[tuple[int, int, bytes]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts):
                pair = parts[i] + parts[after[i]]
                if pair in self.ranks:
                    heapq.heappush(heap, (self.ranks[pair], i, pair))

        for i in range(len(parts)):
            offer(i)
        while heap:
            _, i, pair = heapq.heappop(heap)
            if parts[i] is None or after[i] >= len(parts) or parts[i] + parts[after[i]] != pair:
                continue
            gone = after[i]
            parts[i], parts[gone], after[i] = pair, None, after[gone]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return tuple(self.ranks[p] for p in parts if p is not None)

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """The token ids of each text; NULL and empty texts have none."""
        return list(chain.from_iterable(self.encode_groups(texts)))

    def encode_groups(self, texts: Iterable[str | None]) -> Iterator[list[np.ndarray]]:
        """As ``encode``, group by group, so that the tokens of only a few texts are held at once."""
        split = regex.compile(PATTERN).findall
        waiting, size = [], 0
        for text in texts:
            waiting.append(split(text or ""))
            size += len(waiting[-1])
            if size > TOGETHER:
                yield self._encode_split(waiting)
                waiting, size = [], 0
        yield self._encode_split(waiting)

    def _encode_split(self, texts: list[list[str]]) -> list[np.ndarray]:
        if len(self.seen) > REMEMBERED:
            self.seen.clear()
            self.known = Runs(np.empty(0, np.int32), np.empty(0, np.int64))
        counts = np.fromiter(map(len, texts), np.int64, len(texts))
        old = len(self.seen)
        pieces = np.fromiter(map(self.seen.__getitem__, chain.from_iterable(texts)), np.int64, counts.sum())
        if len(self.seen) > old:
            self.known += self.encode_pieces([p.encode() for p in islice(self.seen, old, None)])
        ends = np.cumsum(np.r_[0, self.known.sizes[pieces]])[np.cumsum(counts)]
        return np.split(self.known.take(pieces), ends[:-1]) if len(texts) else []


def token_ids(text: Column, vocabulary: Vocabulary) -> Column:
    """The ids of a text's tokens (array of int), special tokens read as ordinary text.

    NULL and empty texts give an empty array.
    """
    shared = SparkSession.active().sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in shared.value.encode_groups(t.as_py() for t in texts):
                ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
                yield pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *rows]))

    return encode(text)


def decoded_bytes(ids: Column, vocabulary: Vocabulary) -> Column:
    """The bytes that an array of token ids stands for; NULL arrays give no bytes."""
    shared = SparkSession.active().sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        tokens, parts, ends = shared.value.tokens, [], [np.zeros(1, np.int64)]
        for start in range(0, len(rows), ROWS_TOGETHER):
            some = rows.slice(start, ROWS_TOGETHER)
            ids = some.flatten().to_numpy()
            counts = pc.fill_null(pc.list_value_length(some), 0).to_numpy()
            parts.append(tokens.take(ids).tobytes())
            ends.append(ends[-1][-1] + np.cumsum(np.r_[0, tokens.sizes[ids]])[np.cumsum(counts)])
        offsets = np.concatenate(ends).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(b"".join(parts))])

    return decode(ids)


def tokenize(docs: DataFrame, vocabulary: Vocabulary | None = None, text_col: str = "text") -> DataFrame:
    """The documents with their ``token_ids``, replacing a column of that name."""
    return docs.withColumn("token_ids", token_ids(F.col(text_col), vocabulary or Vocabulary.read()))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count, with digests of its ids and of the bytes they decode to."""
    vocabulary = Vocabulary.read()
    encoded = tokenize(read_table(spark, folder, "documents").select("doc_id", "text"), vocabulary)
    decoded = encoded.select("doc_id", "token_ids", decoded_bytes(F.col("token_ids"), vocabulary).alias("decoded"))
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
