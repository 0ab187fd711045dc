"""Near-duplicate documents by SimHash and multi-index hashing.

Every document gets a 64-bit fingerprint of its word shingles.  Two
fingerprints within three bits agree in one half up to a single bit, so each
fingerprint is filed under both halves and also looks up the halves that one
bit less would give.  What a lookup finds is verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillyield.llm.components import connected_components
from tillyield.llm.tables import read_table, small_side
from tillyield.sources.storage import ensure_checkpoint_dir

SEED = 42
BLOCK = 1 << 16  # shingles whose bits are counted at once


def fingerprint(text: bytes | None, words: int) -> int:
    """The SimHash of a UTF-8 text as a signed 64-bit number.

    Shingles are ``words`` neighbouring lower-cased (A-Z) words joined by
    spaces, repeats included; a shorter text is one shingle and a text
    without words gives 0.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    shingles = (
        list(map(b" ".join, zip(*(tokens[i:] for i in range(words))))) if len(tokens) >= words else [b" ".join(tokens)]
    )
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for start in range(0, len(shingles), BLOCK):
        hashes = np.array([digest(s, SEED) for s in shingles[start : start + BLOCK]], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(shingles), bitorder="little").view(np.int64)[0])


def document_fingerprints(docs: DataFrame, words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id and its ``fingerprint`` (bigint)."""

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            marks = np.array([fingerprint(t, words) for t in frame["text"]], np.int64)
            yield pd.DataFrame({"id": frame["id"], "fingerprint": marks})

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInPandas(batches, "id bigint, fingerprint bigint")


def _file(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """File each fingerprint under its halves and look up each half less one of its set bits.

    Of two halves that differ in one bit, only the one with the bit set needs to look.
    """
    for frame in frames:
        marks = frame["fingerprint"].to_numpy(np.int64).view(np.uint64)
        ids = frame["id"].to_numpy(np.int64)
        for half in (0, 1):
            value = (marks >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFF)
            at, keys, looks = [np.arange(len(marks))], [value], [np.zeros(len(marks), bool)]
            for bit in range(32):
                flag = np.uint64(1 << bit)
                has = np.flatnonzero(value & flag)
                at.append(has)
                keys.append(value[has] ^ flag)
                looks.append(np.ones(len(has), bool))
            rows = np.concatenate(at)
            bucket = (np.concatenate(keys) | np.uint64(half << 32)).view(np.int64)
            yield pd.DataFrame(
                {"bucket": bucket, "looks": np.concatenate(looks), "id": ids[rows], "fingerprint": marks[rows].view(np.int64)}
            )


def _bucket_links(ids: np.ndarray, marks: np.ndarray, filed: int, distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect a bucket's near fingerprints, at most one per member.

    The first ``filed`` members are filed here; the others only looked it up.
    """
    group = np.arange(len(ids))
    for i in range(filed):
        near = np.flatnonzero(np.bitwise_count(marks ^ marks[i]) <= distance)
        for old in np.unique(group[near]):
            if old != group[i]:
                yield int(ids[i]), int(ids[near[group[near] == old][0]])
                group[group == old] = group[i]


def fingerprint_links(classes: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all ids whose fingerprints differ in at most ``distance`` bits.

    ``classes`` holds ``id`` and ``fingerprint``, each fingerprint once.  A
    bucket emits fewer links than it has members, however many of them are near.
    """
    if not 0 <= distance <= 3:
        raise ValueError("two half-fingerprint tables find distances of 0 to 3 bits")

    def partition(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [f for f in frames if len(f)]
        if not parts:
            return
        bucket, looks, ids, marks = (np.concatenate([p[c].to_numpy() for p in parts]) for c in parts[0].columns)
        order = np.lexsort((looks, bucket))
        bucket, looks, ids, marks = bucket[order], looks[order], ids[order], marks[order].view(np.uint64)
        starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
        ends = np.r_[starts[1:], len(bucket)]
        used = ~looks[starts] & (ends - starts > 1)
        links = []
        for s, e in zip(starts[used], ends[used]):
            links += _bucket_links(ids[s:e], marks[s:e], int(np.count_nonzero(~looks[s:e])), distance)
        yield pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)

    filed = classes.mapInPandas(_file, "bucket bigint, looks boolean, id bigint, fingerprint bigint")
    return filed.repartition("bucket").mapInPandas(partition, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, words: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints link at ``distance`` or fewer differing bits.

    Returns one row per input row: the id, ``fingerprint`` (bigint) and
    ``component_id``, the smallest id of all documents reachable over links.
    NULL, empty and blank texts have fingerprint 0 and link like any other.
    Rows that share an id each get the component of their own text; rows with a NULL id
    get the component of their fingerprint's other documents, NULL if none.
    An empty table gives an empty result; other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marks = document_fingerprints(docs, words, id_col, text_col).checkpoint()
    classes = marks.groupBy("fingerprint").agg(F.min("id").alias("id"))
    groups = connected_components(fingerprint_links(classes.where("id is not null").select("id", "fingerprint"), distance))
    labelled = classes.join(groups, classes["id"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return marks.join(labelled, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """The documents without near duplicates of one with a smaller id; rows with a NULL id stay.

    Rows that share an id go only if all of them are near duplicates, so no text is lost.
    """
    groups = near_duplicates(docs, words, distance).where("doc_id is not null")
    repeats = groups.groupBy("doc_id").agg(F.bool_and(F.expr("doc_id != component_id")).alias("all")).where("all")
    repeats = repeats.select("doc_id").checkpoint()
    return docs.join(small_side(repeats), "doc_id", "left_anti").select(docs.columns)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint in hex and the smallest document of its near-duplicate group."""
    groups = near_duplicates(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
