"""Removing long passages that an earlier document already holds, found with sorted suffixes.

Two equal 50-byte strings also agree on the lowest-hashed 16-byte strings
inside them, their anchors.  So only suffixes that start at an anchor are sorted,
and those of one anchor meet in one partition.  Most contexts there are
whole copies, which a hash tells.  For the others, one suffix array orders what
follows the anchor and another what precedes it, read backwards.  Neighbours'
common prefixes in both tell which 50-byte strings around the anchor are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillyield.llm.tables import read_table
from tillyield.sources.storage import fresh_path
from tillyield.sources.tables import write_table

LENGTH = 50  # bytes of the shortest passage that counts
ANCHOR = 16  # bytes
BEFORE = LENGTH - ANCHOR  # bytes before an anchor that a string with it can cover
TEXTS = 1 << 18  # bytes of texts, about, that are worked on at once
ROWS = 1 << 18  # anchors, at least, that are compared at once
MIX = 0x9E3779B97F4A7C15


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def _scrambled(values: np.ndarray) -> np.ndarray:
    """Other 64-bit numbers, one for each, in which every bit depends on all bits (the finish of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTES = _scrambled(np.arange(1, 257, dtype=np.uint64) * np.uint64(MIX))  # a random-looking number for each byte


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of rows with the bytes of their ``text`` joined, and where each text begins and the last one ends."""
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary())
        cuts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        if not len(texts):
            continue
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        part = (cuts[:-1] - cuts[0]) // TEXTS
        firsts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]).tolist()
        for first, last in zip(firsts, [*firsts[1:], len(texts)]):
            yield batch.slice(first, last - first), data[cuts[first] : cuts[last]], cuts[first : last + 1] - cuts[first]


def anchors(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the 16-byte strings that are lowest in some 50-byte string of one text.

    Returns their positions in the joined texts, their hashes, and hashes of all
    bytes of the text that a 50-byte string with them can cover.
    """
    if len(data) < LENGTH:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = BYTES[data]
    for step in (1, 2, 4, 8):
        hashes = hashes[:-step] * np.uint64(pow(MIX, step, 1 << 64)) + hashes[step:]
        hashes ^= hashes >> np.uint64(32)
    height = hashes | np.uint64(1)  # 0 marks strings that cross texts
    lowest = _slide(height, BEFORE + 1, np.minimum)
    crossing = (cuts[1:-1, None] - np.arange(1, LENGTH)).ravel()
    lowest[crossing[(crossing >= 0) & (crossing < len(lowest))]] = 0
    edge = np.zeros(BEFORE, np.uint64)
    at = np.flatnonzero(_slide(np.concatenate([edge, lowest, edge]), BEFORE + 1, np.maximum) == height)
    text = np.searchsorted(cuts, at, "right")
    start, end = np.maximum(cuts[text - 1], at - BEFORE), np.minimum(cuts[text], at + LENGTH)
    context = ((end - start) * LENGTH + at - start).astype(np.uint64)
    for block in (start, start + ANCHOR, start + 2 * ANCHOR, end - 3 * ANCHOR, end - 2 * ANCHOR, end - ANCHOR):
        context = _scrambled(context) + hashes[block]
    return at, hashes[at].view(np.int64), context.view(np.int64)


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, cuts in _parts(batches):
        at, anchor, context = anchors(data, cuts)
        text = np.searchsorted(cuts, at, "right") - 1
        doc = rows["doc_id"].to_numpy()[text]
        place = (at - cuts[text]).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (anchor, context, doc, place)], ["anchor", "context", "doc_id", "at"])


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join batches that come sorted by ``anchor`` into larger tables that split no anchor."""
    held, size, enough = [], 0, ROWS
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= enough:
            table = pa.Table.from_batches(held)
            anchor = table["anchor"].to_numpy()
            closed = int(np.searchsorted(anchor, anchor[-1]))
            if closed:
                yield table.slice(0, closed)
            held, size = table.slice(closed).to_batches(), size - closed
            enough = max(ROWS, 2 * size)
    if size:
        yield pa.Table.from_batches(held)


def _starts(*keys: np.ndarray) -> np.ndarray:
    """Where a run of equal keys starts."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def _over_runs(starts: np.ndarray, values: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each run, for each of its rows."""
    return np.repeat(pick.reduceat(values, starts), np.diff(np.r_[starts, len(values)])) if len(values) else values


def _in_several(anchor: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether several documents hold the anchor; equal anchors are neighbours."""
    starts = _starts(anchor)
    return _over_runs(starts, doc, np.minimum) < _over_runs(starts, doc, np.maximum)


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors whose whole context an earlier document holds (``anchor`` is NULL), and those whose contexts must be compared."""
    for table in _whole_groups(batches):
        anchor, context, doc, at = (table[c].to_numpy() for c in ("anchor", "context", "doc_id", "at"))
        keep = _in_several(anchor, doc)
        anchor, context, doc, at = anchor[keep], context[keep], doc[keep], at[keep]
        order = np.lexsort((context, anchor))
        anchor, context, doc, at = anchor[order], context[order], doc[order], at[order]
        copied = _over_runs(_starts(anchor, context), doc, np.minimum) < doc
        open_ = np.flatnonzero(~copied)
        open_ = open_[_in_several(anchor[open_], doc[open_])]
        chosen = np.concatenate([np.flatnonzero(copied), open_])
        whole = np.arange(len(chosen)) < copied.sum()
        columns = [pa.array(anchor[chosen], mask=whole), pa.array(doc[chosen]), pa.array(at[chosen])]
        yield pa.RecordBatch.from_arrays(columns, ["anchor", "doc_id", "at"])


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around each chosen anchor; ``before`` and ``after`` count those that belong to its text."""
    for rows, data, cuts in _parts(batches):
        found = rows["found"]
        text = np.repeat(np.arange(len(rows)), found.value_lengths().to_numpy())
        anchor, at = (c.to_numpy() for c in found.flatten().flatten())
        inside = at < np.diff(cuts)[text]  # rows that share an id may differ in length
        text, anchor, at = text[inside], anchor[inside], at[inside]
        around = np.concatenate([np.zeros(BEFORE, np.uint8), data, np.zeros(LENGTH, np.uint8)])
        context = np.lib.stride_tricks.sliding_window_view(around, BEFORE + LENGTH)[cuts[text] + at]
        ends = np.arange(len(at) + 1, dtype=np.int32) * np.int32(BEFORE + LENGTH)
        columns = [
            pa.array(anchor),
            pa.array(rows["doc_id"].to_numpy()[text]),
            pa.array(at),
            pa.array(np.minimum(at, BEFORE).astype(np.int32)),
            pa.array(np.minimum(np.diff(cuts)[text] - at, LENGTH).astype(np.int32)),
            pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(context.tobytes())]),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["anchor", "doc_id", "at", "before", "after", "context"])


def suffix_array(suffixes: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the rows of a byte matrix within their groups.

    Returns the order and the number of bytes each row there has in common with the
    one before it, -1 where a group begins.
    """
    padded = np.zeros((len(suffixes), -(-suffixes.shape[1] // 8) * 8), np.uint8)
    padded[:, : suffixes.shape[1]] = suffixes
    order = np.lexsort((*padded.view(">u8").astype(np.uint64).T[::-1], group))
    ranked, group = suffixes[order], group[order]
    differs = ranked[1:] != ranked[:-1]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), suffixes.shape[1])
    return order, np.r_[-1, np.where(group[1:] == group[:-1], common, -1)]


def earlier_strings(context: np.ndarray, anchor: np.ndarray, doc: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Whether a smaller document holds the 50-byte string that starts 0, 1, 2... bytes before each anchor."""
    hit = np.zeros((len(doc), BEFORE + 1), bool)
    sides = []
    for suffixes in (context[:, :BEFORE][:, ::-1], context[:, BEFORE:]):
        order, common = suffix_array(suffixes, anchor)
        most = np.empty(len(order), np.int64)
        most[order] = np.maximum(common, np.r_[common[1:], -1])
        sides.append((order, common, most))
    for back in range(BEFORE + 1):
        lengths = (back, LENGTH - back)
        some = (before >= back) & (after >= LENGTH - back)
        for (_, _, most), length in zip(sides, lengths):
            some &= most >= length
        rows = np.flatnonzero(some)
        if not len(rows):
            continue
        key = np.zeros(len(rows), np.int64)
        for (order, common, _), length in zip(sides, lengths):
            equal = np.empty(len(order), np.int64)
            equal[order] = np.cumsum(common < length)
            key = key * (len(order) + 1) + equal[rows]
        by_key = np.argsort(key)
        rows = rows[by_key]
        hit[rows, back] = _over_runs(_starts(key[by_key]), doc[rows], np.minimum) < doc[rows]
    return hit


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of documents that an earlier one holds."""
    for table in _whole_groups(batches):
        anchor, doc, at, before, after = (table[c].to_numpy() for c in ("anchor", "doc_id", "at", "before", "after"))
        context = np.frombuffer(b"".join(table["context"].to_pylist()), np.uint8).reshape(len(doc), BEFORE + LENGTH)
        hit = np.pad(earlier_strings(context, anchor, doc, before, after), ((0, 0), (1, 1))).astype(np.int8)
        change = np.diff(hit, axis=1)
        row, nearest = np.nonzero(change == 1)
        farthest = np.nonzero(change == -1)[1] - 1
        columns = [doc[row], (at[row] - farthest).astype(np.int32), (at[row] - nearest + LENGTH).astype(np.int32)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "start", "end"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` (bytes) of passages that a document with a smaller id holds too.

    ``docs`` has ``doc_id`` and ``text`` (binary).  Spans of a document may
    overlap, and the last may end behind the text.
    """
    places = docs.mapInArrow(_anchor_rows, "anchor bigint, context bigint, doc_id bigint, at int")
    met = places.repartition("anchor").sortWithinPartitions("anchor")
    shared = write_table(met.mapInArrow(_shared, "anchor bigint, doc_id bigint, at int"), fresh_path(docs.sparkSession, "passages"))
    whole = shared.where("anchor is null").selectExpr("doc_id", f"greatest(at - {BEFORE}, 0) as start", f"at + {LENGTH} as end")
    by_doc = shared.where("anchor is not null").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "at")).alias("found"))
    contexts = docs.join(by_doc, "doc_id").mapInArrow(
        _contexts, "anchor bigint, doc_id bigint, at int, before int, after int, context binary"
    )
    compared = contexts.repartition("anchor").sortWithinPartitions("anchor")
    return whole.unionByName(compared.mapInArrow(_repeats, "doc_id bigint, start int, end int"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, cuts in _parts(batches):
        spans = rows["spans"]
        text = np.repeat(np.arange(len(rows)), spans.value_lengths().fill_null(0).to_numpy())
        start, end = (np.minimum(cuts[text] + c.to_numpy(), cuts[text + 1]) for c in spans.flatten().flatten())
        size = len(data) + 1
        gone = np.cumsum(np.bincount(start, minlength=size) - np.bincount(end, minlength=size))[:-1] > 0
        first = gone.copy()
        first[1:] &= ~gone[:-1]
        heads = cuts[:-1][np.diff(cuts) > 0]
        first[heads] = gone[heads]
        removed, runs = (np.diff(np.r_[0, np.cumsum(flags)][cuts]) for flags in (gone, first))
        sizes = np.diff(cuts)
        ends = np.r_[0, np.cumsum(sizes - removed)].astype(np.int32)
        kept = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(data[~gone].tobytes())])
        columns = [rows["doc_id"], pa.array(sizes), pa.array(removed), pa.array(runs), kept]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Each document without the bytes of passages that start in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and
    ``kept`` (binary; a cut may split a character).  NULL texts are empty, rows
    with a NULL id are left out, rows that share an id count as one document's
    texts and may lose each other's spans; other columns are ignored.
    """
    texts = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    spans = repeated_spans(texts).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return texts.join(spans, "doc_id", "left").mapInArrow(
        _cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    )


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size, what is removed as repeated, and a digest of the rest."""
    cut = remove_repeated_passages(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
