"""Archives written, split at every byte and read back, on made-up pages."""

import base64
import gzip
import hashlib
import random

import pyarrow as pa
from pyspark.sql import functions as F

from tillyield.llm import warc

PAGES = "page_id bigint, url string, html string, content string, refers_to string"


def test_pages_come_back_from_their_archives(spark, scratch):
    noise = random.Random(1).randbytes(300_000).hex()
    texts = ["<p>one</p>", None, "", "<p>one</p>", "héllo\r\n\r\nWARC/1.1", noise, "<p>one</p>", "<P>one</P>"]
    rows = [(7 * i - 3, "http://a/ b\r\nX: y" if i else None, t, "x", "y") for i, t in enumerate(texts)]
    rows += [(None, "http://n", "<p>one</p>", "x", "y"), (2**62 + 1, "http://big", "big", "x", "y"), rows[4]]
    pages = spark.createDataFrame(rows, PAGES).repartition(3)
    files = warc.write_archives(pages, f"file://{scratch}/archives").cache()
    assert files.agg(F.sum("records")).first()[0] == len(rows)
    assert {(r["path"].split("/")[-1], r["bytes"]) for r in warc.archive_files(spark, f"{scratch}/archives").collect()} == {
        (r["path"].split("/")[-1], r["bytes"]) for r in files.collect()
    }
    back = warc.read_archives(files, range_bytes=1000).collect()
    assert len(back) == len(rows) and all(r["intact"] for r in back)
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    holder = {t or "": max(r[0] for r in rows if r[0] is not None and (r[2] or "") == (t or "")) for *_, t, _, _ in rows}
    expected = []
    for page_id, _, text, *_ in rows:
        payload = (text or "").encode()
        first = page_id is None or page_id == holder[text or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        kind = ("response", "", payload) if first else ("revisit", name(holder[text or ""]), b"")
        expected.append((name(page_id), len(payload), digest, *kind))
    found = ("record_id", "payload_bytes", "payload_digest", "record_type")
    got = [(*(r[c] for c in found), r["refers_to"] or "", bytes(r["payload"] or b"")) for r in back]
    assert sorted(got) == sorted(expected)


def test_small_contents_are_never_revisits(spark, scratch):
    pages = spark.createDataFrame([(i, None, t, "", "") for i, t in enumerate(["ab", "ab", "abc", "abc"])], PAGES)
    back = warc.read_archives(warc.write_archives(pages, scratch, least_bytes=3)).collect()
    assert sorted(r["record_type"] for r in back) == ["response"] * 3 + ["revisit"]
    none = warc.write_archives(pages.limit(0), scratch)
    assert none.count() == 0 and warc.read_archives(none).count() == 0


def test_every_split_finds_every_record_once():
    members = [warc.page_record(i, "http://a", bytes([i]) * 300 * i, None, "2026-01-01T00:00:00Z") for i in range(5)]
    # Made-up damage: starts of gzip members without a record, and a last record that is cut off.
    data = warc.MAGIC + b"junk" + members[0] + b"".join(members[1:4]) + gzip.compress(b"no record") + warc.MAGIC + members[4][:-12]
    whole = list(warc.range_records(pa.BufferReader(data), 0, len(data)))
    assert [warc.parse_record(r)[1] for _, r, _ in whole] == [f"<urn:page:{i}>" for i in range(5)]
    assert [sound for *_, sound in whole] == [True] * 4 + [False]
    for size in (1, 7, 100, 333):
        parts = [warc.range_records(pa.BufferReader(data), at, at + size) for at in range(0, len(data), size)]
        assert [r for part in parts for r in part] == whole
