"""Chat logs to training text: rebuild the final messages from events, then render them.

A log holds one event per row: whole messages, streamed pieces of a message
(deltas), edits and regenerations.  Events are sorted by conversation, turn and
sequence, so that one pass over a partition folds a message at a time and never
holds a whole conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillyield.llm.tables import read_table

OPEN, CLOSE = "### ", "</turn>"
CONTROL = re.compile(r"\\|###|</turn>")
CONTROL_IN_ROLE = re.compile(r"\\|###|</turn>|:")
TURN = re.compile(r"### ((?:[^\\:]++|\\.)*+): ((?:[^\\<]++|\\.|<(?!/turn>))*+)</turn>\n", re.DOTALL)
PART_CHARS = 1 << 20  # a conversation's text is cut between turns into parts of about this length

PARTS = "conv_id bigint, part int, formatted string, loss array<struct<start: int, end: int>>"
SUMMARY = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
)


def escape(text: str, control: re.Pattern = CONTROL) -> str:
    """Put a backslash before each control string and each backslash."""
    return control.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def final_messages(events: Iterator[tuple]) -> Iterator[tuple[int, str, str]]:
    """Fold ``(conv_id, turn, kind, seq, role, text)`` in sorted order into ``(conv_id, role, text)``.

    A ``message`` starts a message and a ``delta`` adds to it (or starts one).
    An ``edit`` or a ``regenerate`` replaces what its turn holds and outdates
    all later turns' events of an earlier sequence, which answered the old text.
    """
    conv = turn = None
    role, text, outdated, latest = "", None, -1, -1
    for next_conv, next_turn, kind, seq, next_role, piece in events:
        if (next_conv, next_turn) != (conv, turn):
            if text is not None:
                yield conv, role, "".join(text)
            outdated = max(outdated, latest) if next_conv == conv else -1
            conv, turn, text, latest = next_conv, next_turn, None, -1
        if seq < outdated:
            continue
        if kind == "message" and text is not None:
            yield conv, role, "".join(text)
        if kind == "delta" and text is not None:
            text.append(piece)
        else:
            role, text = next_role, [piece]
        if kind in ("edit", "regenerate"):
            latest = seq
    if text is not None:
        yield conv, role, "".join(text)


def _render(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = (row for frame in frames for row in frame.itertuples(index=False, name=None))
    conv, part, size, texts, loss = None, 0, 0, [], []

    def done() -> pd.DataFrame:
        return pd.DataFrame({"conv_id": [conv], "part": [part], "formatted": ["".join(texts)], "loss": [loss]})

    for next_conv, role, text in final_messages(rows):
        if texts and (next_conv != conv or size >= PART_CHARS):
            yield done()
            part, size, texts, loss = part + 1 if next_conv == conv else 0, 0, [], []
        conv = next_conv
        head, body = f"{OPEN}{escape(role, CONTROL_IN_ROLE)}: ", escape(text)
        if role == "assistant":
            loss.append({"start": size + len(head), "end": size + len(head) + len(body)})
        texts.append(f"{head}{body}{CLOSE}\n")
        size += len(texts[-1])
    if texts:
        yield done()


def format_conversations(events: DataFrame) -> DataFrame:
    """Render each conversation of an event log as training text.

    ``events`` has ``conv_id``, ``turn``, ``kind`` (message, delta, edit or
    regenerate), ``seq``, ``role`` and ``text``; further columns are ignored.
    NULL roles and texts count as empty, a NULL ``kind`` as a message and a NULL
    ``turn`` or ``seq`` as 0; equal events each count, ordered by role and text.

    Returns ``conv_id``, ``part``, ``formatted`` and ``loss``, the character
    spans of the assistant's texts.  Parts follow each other in their partition;
    only very long conversations have several.
    """
    empty = F.lit("")
    return (
        events.select(
            F.col("conv_id").cast("bigint").alias("conv_id"),
            F.coalesce(F.col("turn").cast("bigint"), F.lit(0)).alias("turn"),
            F.coalesce("kind", F.lit("message")).alias("kind"),
            F.coalesce(F.col("seq").cast("bigint"), F.lit(0)).alias("seq"),
            F.coalesce("role", empty).alias("role"),
            F.coalesce("text", empty).alias("text"),
        )
        .where("conv_id is not null")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "seq", "role", "text")
        .mapInPandas(_render, PARTS)
    )


def _read_back(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    conv, turns, under_loss, counts = None, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]

    def done() -> pd.DataFrame:
        row = [conv, counts[0], turns.hexdigest(), counts[1], under_loss.hexdigest(), counts[2]]
        return pd.DataFrame([row], columns=[c.split()[0] for c in SUMMARY.split(", ")])

    for frame in frames:
        for next_conv, _, formatted, loss in frame.itertuples(index=False, name=None):
            if next_conv != conv:
                if conv is not None:
                    yield done()
                conv, turns, under_loss, counts = next_conv, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
            for role, text in TURN.findall(formatted):
                turns.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                counts[0] += 1
            for span in loss:
                text = unescape(formatted[span["start"] : span["end"]])
                under_loss.update(text.encode())
                counts[1] += len(text)
            counts[2] += len(formatted)
    if conv is not None:
        yield done()


def read_back(formatted: DataFrame) -> DataFrame:
    """Parse rendered conversations again: turns, digests of turns and of what the loss covers, and length."""
    return formatted.mapInPandas(_read_back, SUMMARY)


def message_events(conversations: DataFrame) -> DataFrame:
    """A table of finished turns as an event log."""
    return conversations.select(
        "conv_id", "turn", F.lit("message").alias("kind"), F.col("turn").alias("seq"), "role", "text"
    )
