"""Archived pages against their digests, and an exact round trip of records."""

from __future__ import annotations

import base64
import hashlib
import tempfile

import pytest

from shopsignals.llm.web_archive import archived_pages, original_record, read_archive, write_archive

SCHEMA = "page_id long, url string, html string, address string"


def made_up_pages():
    same = "<p>Größe\r\n\r\nWARC/1.1 not a header</p>"
    rows = [(k, f"http://site.example/{k}", same if k % 3 == 0 else f"<p>{k}</p>", "x") for k in range(40)]
    return rows + [(41, None, None, None), (42, "a\r\nb: c", "", None), (7, "again", "<p>7</p>", None), (None, "u", same, None), (None, "v", "new", None), (50, "long", "é" * 400_000, None)]


def test_records_of_each_page(spark):
    rows, folder = made_up_pages(), tempfile.mkdtemp()
    write_archive(spark.createDataFrame(rows, SCHEMA), folder)
    first, expected = {}, []
    for page, _, html, _ in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        data = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        again = data in first
        expected.append((page, len(data), digest, "revisit" if again else "response", first.get(data)))
        first.setdefault(data, page)
    found = sorted(map(tuple, archived_pages(spark, folder).drop("record_bytes").collect()), key=str)
    assert found == sorted(expected, key=str)
    assert spark.read.parquet(f"{folder}/payloads").count() == len(first)


def test_records_are_whole_and_headers_safe(spark):
    folder = tempfile.mkdtemp()
    write_archive(spark.createDataFrame(made_up_pages(), SCHEMA), folder)
    sizes = []
    for page, payload, record in read_archive(spark, folder).select("page_id", "payload", original_record()).collect():
        header, _, rest = bytes(record).partition(b"\r\n\r\n")
        fields = dict(line.split(b": ", 1) for line in header.split(b"\r\n")[1:])
        sizes.append((page, len(header) + 8 + int(fields[b"Content-Length"])))
        assert len(rest) == int(fields[b"Content-Length"]) + 4 and header.startswith(b"WARC/1.1\r\nWARC-Type: ")
        assert fields[b"WARC-Type"] == b"revisit" or rest[:-4] == bytes(payload)
        assert page != 42 or fields[b"WARC-Target-URI"] == b"a b: c"
    told = archived_pages(spark, folder).select("page_id", "record_bytes").collect()
    assert sorted(map(tuple, told), key=str) == sorted(sizes, key=str)


def test_damage_is_noticed_and_empty_tables_work(spark):
    folder = tempfile.mkdtemp()
    write_archive(spark.createDataFrame([], SCHEMA), folder)
    assert archived_pages(spark, folder).count() == 0
    write_archive(spark.createDataFrame([(1, "u", "text", "")], SCHEMA), f"{folder}/b")
    spark.read.parquet(f"{folder}/b/payloads").selectExpr("address", "CAST('other' AS BINARY) AS payload").write.parquet(f"{folder}/c/payloads")
    spark.read.parquet(f"{folder}/b/headers").write.parquet(f"{folder}/c/headers")
    with pytest.raises(Exception, match="damaged payload"):
        archived_pages(spark, f"{folder}/c").collect()
