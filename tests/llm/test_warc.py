"""Archives written and read back, with pages that hold archives themselves."""

from __future__ import annotations

import base64
import hashlib
import random
from pathlib import Path

import pytest

from feedloom.llm.warc import archived_pages, read_archives, write_archives


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _expected(rows, least=0):
    """(id, uri, type, refers_to, bytes, digest) of each page, by the definition."""
    first: dict = {}
    for i, _, payload in rows:
        if i is not None and len((payload or "").encode()) >= least:
            first[payload or ""] = max(first.get(payload or "", i), i)
    out = []
    for i, uri, payload in rows:
        data, other = (payload or "").encode(), first.get(payload or "")
        revisit = other is not None and other != i
        out.append((i, uri, "revisit" if revisit else "response", other if revisit else None, len(data), _digest(data)))
    return sorted(out, key=str)


def _found(rows):
    return sorted(((r["id"], r["uri"], r["record_type"], r["refers_to"], r["payload_bytes"], r["payload_digest"]) for r in rows.collect()), key=str)


SCHEMA = "id long, uri string, payload string"
RECORD = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:77>\r\nContent-Length: {}\r\n\r\n"


@pytest.fixture
def small_parts(spark):
    """Files are read in parts of 700 bytes, so that records lie across several."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(name) for name in names]
    spark.conf.set(names[0], "700")
    spark.conf.set(names[1], "0")
    yield
    for name, value in zip(names, before):
        spark.conf.set(name, value)


def _pages():
    rng = random.Random(8)
    start = f"\r\n\r\n{RECORD}"
    parts = ["<p>plain</p>", "größer", "\r\n\r\n", "\r\n", "\r", "WARC/1.0", "WARC/1.", start.format(0) + "\r\n\r\n", start.format(3) + "abc\r\n\r\n",
             start.format(10**6), start.format("x"), "\r\n\r\nWARC/1.0\r\n\r\nWARC/1.0\r\n", "y" * 900]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 9))) for _ in range(60)]
    rows = [(i, f"http://site.example/{i}?q=WARC/1.0", rng.choice(texts)) for i in range(150)]
    return rows + [(200, None, None), (201, "http://a.example/\r\nContent-Length: 5", ""), (None, "http://b.example/", texts[0]), (None, None, "alone"), (-5, "", "last\r\n\r\n")]


def test_records_inside_of_pages_are_not_records(spark, tmp_path, small_parts):
    rows = _pages()
    write_archives(spark.createDataFrame([(*r, 1) for r in rows], SCHEMA + ", bytes int").coalesce(2), f"{tmp_path}/archives")
    clean = [(i, uri and uri.replace("\r\n", "%0D%0A"), payload) for i, uri, payload in rows]
    assert _found(read_archives(spark, f"{tmp_path}/archives")) == _expected([(i, uri or None, p) for i, uri, p in clean])


def test_only_long_payloads_are_revisited(spark, tmp_path):
    rows = [(1, "a", "xx"), (2, "b", "xx"), (3, "c", "xxx"), (4, "d", "xxx"), (4, "e", "xxx")]
    write_archives(spark.createDataFrame(rows, SCHEMA), f"{tmp_path}/archives", least_bytes=3)
    assert _found(read_archives(spark, f"{tmp_path}/archives")) == _expected(rows, 3)


def test_foreign_and_damaged_files(spark, tmp_path):
    """Records without HTTP headers, of another version, and a file that breaks off."""
    records = b"WARC/1.1\r\nwarc-type: resource\r\nwarc-target-uri: x:1\r\ncontent-length: 5\r\n\r\nabcde\r\n\r\nWARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 9\r\n\r\nabc"
    Path(tmp_path, "one.warc").write_bytes(records)
    Path(tmp_path, "two.warc").write_bytes(b"noise\r\n\r\n" + records)  # doesn't start with a record
    assert _found(read_archives(spark, str(tmp_path))) == [
        (None, "x:1", "resource", None, 5, _digest(b"abcde")), (None, None, "resource", None, 3, _digest(b"abc"))]


def test_pages(spark, tmp_path, odd):
    given = [(r["page_id"], None, r["html"]) for r in spark.read.parquet(f"{odd}/pages.parquet").collect()]
    found = [(r["page_id"], None, r["record_type"], r["refers_to"], r["payload_bytes"], r["payload_digest"]) for r in archived_pages(spark, odd).collect()]
    assert sorted(found, key=str) == _expected(given)
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert archived_pages(spark, str(tmp_path)).count() == 0
