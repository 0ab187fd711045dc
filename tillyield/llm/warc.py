"""Web archives (WARC): pages written as gzip members, one a record, and read back in parallel.

A page whose content equals another's is written as a revisit that refers to it,
without the content.  The reader splits archives into byte ranges.  A task looks
for the bytes that start a gzip member, accepts those that inflate to a record
header, and owns the records that start in its range, wherever they end.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillyield.llm.tables import read_table, small_side
from tillyield.sources.storage import ensure_checkpoint_dir, fresh_path

MAGIC = b"\x1f\x8b\x08"  # a gzip member that holds deflated data
BREAK = b"\r\n\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RANGE = 64 << 20  # bytes of an archive that one task reads
BLOCK = 4 << 20  # bytes fetched from storage at once
STEP = 1 << 16  # bytes searched or inflated at once
MOST_TASKS = 20_000

RECORD = (
    "path string, offset bigint, record_type string, record_id string, target_uri string, refers_to string, "
    "payload_bytes bigint, payload_digest string, intact boolean"
)


def _storage(path: str) -> tuple[FileSystem, str]:
    """The file system of a Hadoop-style path, and the path in it."""
    return FileSystem.from_uri(re.sub("^file:/+", "file:///", re.sub("^s3[an]:", "s3:", path)))


def _sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member: a response, or a revisit if ``refers_to`` names the page that holds the content."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d" % len(payload) + BREAK
    revisit = refers_to is not None
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{_sha1(payload)}",
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "WARC-Profile": IDENTICAL if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return gzip.compress(b"WARC/1.1\r\n%s\r\n%s%s" % (head.encode(), block, BREAK), 6, mtime=0)


def repeated_pages(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id``, ``content`` (a digest) and ``refers_to`` of pages whose content a page with a larger id has too.

    ``pages`` has ``page_id``, ``content`` and ``size``; contents under
    ``least_bytes`` bytes are never repeated.  Only digests are compared; if one
    content is on many pages, adaptive execution splits its side of the join.
    """
    large = pages.where(F.col("size") >= least_bytes)
    holders = large.groupBy("content").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("pages"))
    repeated = holders.where("pages > 1").select("content", "refers_to").checkpoint()
    found = large.select("page_id", "content").distinct().join(small_side(repeated), "content")
    return found.where("page_id < refers_to")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` as archives in ``folder``; return their ``path``, ``bytes`` and ``records``.

    Each input row becomes one record.  Of pages with equal content of at least
    ``least_bytes`` bytes, that with the largest id holds it and the others
    refer to it.  A NULL html is empty; rows that repeat the largest id, and rows
    with a NULL id, hold their content themselves.  Each task writes a file of its
    own, so files of failed attempts may remain; only those returned count.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("content"))
    repeated = repeated_pages(rows.select("page_id", "content", F.octet_length("html").alias("size")).checkpoint(), least_bytes)

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        storage, root = _storage(folder)
        path, out, size, records = f"{uuid.uuid4().hex}.warc.gz", None, 0, 0
        for frame in frames:
            if out is None and len(frame):
                storage.create_dir(root, recursive=True)
                out = storage.open_output_stream(f"{root}/{path}", compression=None)
            for page_id, url, payload, refers_to in zip(*(frame[c].astype(object) for c in frame)):
                known = [None if pd.isna(v) else int(v) for v in (page_id, refers_to)]
                size += out.write(page_record(known[0], url, payload, known[1], date))
                records += 1
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [f"{folder.rstrip('/')}/{path}"], "bytes": [size], "records": [records]})

    # Ids travel as text, because pandas would round large ids next to NULLs.
    joined = rows.join(small_side(repeated.checkpoint()), ["page_id", "content"], "left").select(
        F.col("page_id").cast("string"), "url", F.col("html").cast("binary"), F.col("refers_to").cast("string")
    )
    return joined.mapInPandas(write, "path string, bytes bigint, records bigint").checkpoint()


def archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` and ``bytes`` of the archives below ``folder``, listed without reading them."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").option("recursiveFileLookup", True)
    return files.load(folder).select("path", F.col("length").alias("bytes"))


class _Blocks:
    """Reads of any size and place in a file, served from blocks."""

    def __init__(self, file):
        self.file, self.start, self.data = file, 0, b""

    def read(self, at: int, size: int) -> bytes:
        if not self.start <= at <= at + size <= self.start + len(self.data):
            self.start, self.data = at, self.file.read_at(max(BLOCK, size), at)
        return self.data[at - self.start : at - self.start + size]


def _inflate(blocks: _Blocks, at: int) -> tuple[bytes | None, int, bool]:
    """The record whose gzip member starts at ``at``, the member's size, and whether it ends as it should.

    None if the bytes there are not the start of a record.
    """
    member, parts, end, known = zlib.decompressobj(31), [], at, False
    while not member.eof:
        piece = blocks.read(end, STEP)
        try:
            parts.append(member.decompress(piece))
        except zlib.error:
            piece = b""
        if not known:
            head = b"".join(parts)[:5]
            if head != b"WARC/"[: len(head)]:
                return None, 1, False
            known = len(head) == 5
        if not piece:
            found = b"".join(parts)
            return (found, 1, False) if BREAK in found else (None, 1, False)
        end += len(piece)
    return b"".join(parts), end - at - len(member.unused_data), True


def range_records(file, start: int, end: int) -> Iterator[tuple[int, bytes, bool]]:
    """Offset, content and soundness of each record that starts at ``start`` or later and before ``end``."""
    blocks, at = _Blocks(file), start
    while at < end:
        piece = blocks.read(at, STEP)
        found = piece.find(MAGIC)
        if found < 0:
            if len(piece) < STEP:
                return
            at += len(piece) - len(MAGIC) + 1
            continue
        at += found
        if at >= end:
            return
        record, size, sound = _inflate(blocks, at)
        if record:
            yield at, record, sound
        at += size


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(record: bytes, sound: bool = True) -> tuple:
    """Type, id, address, the record referred to, payload size, digest and soundness, and the payload of a record."""
    head, _, rest = record.partition(BREAK)
    fields = _fields(head)
    block = rest[: int(fields.get("content-length", 0))]
    http, payload = {}, block
    if fields.get("content-type", "").startswith("application/http"):
        lines, _, payload = block.partition(BREAK)
        http = _fields(lines)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    kind = fields.get("warc-type")
    if kind == "revisit":
        size, payload = int(http["content-length"]) if "content-length" in http else None, None
    else:
        size, sound = len(payload), sound and digest in (None, _sha1(payload))
    about = (fields.get(name) for name in ("warc-record-id", "warc-target-uri", "warc-refers-to"))
    return kind, *about, size, digest, sound, payload


def read_archives(files: DataFrame, payloads: bool = True, range_bytes: int = RANGE) -> DataFrame:
    """One row per record of the archives in ``files`` (``path``, ``bytes``), with its ``payload`` if asked for.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) describe the whole
    payload, also for revisits, which hold none.  ``intact`` is false for a
    record that is cut off, damaged or differs from its digest.  Bytes that are no
    record are passed over, and no files give no rows.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in schema.split(", ")]
        for frame in frames:
            for path, start, end in zip(frame["path"], frame["start"], frame["end"]):
                storage, place = _storage(path)
                with storage.open_input_file(place) as file:
                    rows, held = [], 0
                    for offset, record, sound in range_records(file, start, end):
                        rows.append((path, offset, *parse_record(record, sound))[: len(names)])
                        held += len(record) if payloads else 200
                        if held > BLOCK:
                            yield pd.DataFrame(rows, columns=names)
                            rows, held = [], 0
                    yield pd.DataFrame(rows, columns=names).astype({"payload_bytes": "Int64"})

    schema = f"{RECORD}, payload binary" if payloads else RECORD
    starts = F.sequence(F.lit(0).cast("bigint"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(range_bytes).cast("bigint"))
    ranges = files.select("path", F.explode(starts).alias("start")).withColumn("end", F.col("start") + range_bytes)
    return ranges.repartition(max(1, min(ranges.count(), MOST_TASKS))).mapInPandas(read, schema)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages of ``folder`` as archives and list every page as read back from them."""
    files = write_archives(read_table(spark, folder, "pages"), fresh_path(spark, "archives"))
    page = [F.regexp_extract(c, r"<urn:page:(-?\d+)>", 1).try_cast("bigint") for c in ("record_id", "refers_to")]
    return read_archives(files, payloads=False).select(
        page[0].alias("page_id"), "payload_bytes", "payload_digest", "record_type", page[1].alias("refers_to"), "intact"
    )
