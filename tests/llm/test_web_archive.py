"""The archive: an exact round trip of every payload, and files that a plain WARC reader can parse."""

from __future__ import annotations

import base64
import glob
import gzip
import hashlib
from urllib.parse import urlparse

import pytest

from marketlake.llm.web_archive import archive_pages, export, payloads, read_records, write_archive
from marketlake.session import work_root

PAGES = [(1, "http://a/1", "<p>é</p>\r\n\r\nx"), (2, "http://a/2", "same"), (3, None, "same"), (4, "http://a/4 b\r\nX: 1", "same"), (5, "u", None),
         (6, "u", ""), (7, "u", "WARC/1.1\r\n\r\n" * 3), (8, "u", "y" * 3_000_000), (9, "u", "twice"), (9, "u", "twice"), (None, "u", "no id"), (None, "u", "same")]


def parse(data: bytes):
    """(header fields, block) of each record, by the lengths they state."""
    while data:
        head, rest = data.split(b"\r\n\r\n", 1)
        version, *lines = head.decode().split("\r\n")
        assert version == "WARC/1.1"
        fields = dict(x.split(": ", 1) for x in lines)
        n = int(fields["Content-Length"])
        assert rest[n:n + 4] == b"\r\n\r\n"
        yield fields, rest[:n]
        data = rest[n + 4:]


@pytest.fixture(scope="module")
def folder(spark):
    out = work_root(spark, "archive_test")
    write_archive(spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, address string").repartition(4), out, "page_id")
    return out


def test_payloads_are_stored_once_and_come_back(spark, folder):
    want = sorted((str(i), (t or "").encode()) for i, _, t in PAGES)
    assert sorted((str(r.id), bytes(r.payload)) for r in read_records(spark, folder).collect()) == want
    assert payloads(spark, folder).count() == len({t or "" for _, _, t in PAGES})


def test_exported_files_are_valid(spark, folder):
    export(spark, folder, f"{folder}/warc")
    records = [r for f in glob.glob(urlparse(folder).path + "/warc/*.gz") for r in parse(gzip.open(f).read())]
    assert len(records) == len(PAGES)
    names = {f["WARC-Record-ID"]: (f, block) for f, block in records}
    assert len(names) == len(PAGES)
    for f, block in records:
        target = f if f["WARC-Type"] == "response" else names[f["WARC-Refers-To"]][0]
        assert target["WARC-Type"] == "response"
        payload = names[target["WARC-Record-ID"]][1].split(b"\r\n\r\n", 1)[1]
        assert f["WARC-Payload-Digest"] == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (f["WARC-Type"] == "response") == (block.count(b"\r\n\r\n") > 0 and f is target)


def test_largest_id_is_the_response(spark, folder):
    root = work_root(spark, "archive_tables")
    spark.createDataFrame(PAGES, "page_id long, url string, html string").write.parquet(f"{root}/pages.parquet")
    got = archive_pages(spark, root)
    assert got.columns == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    rows = sorted((str(r.page_id), r.payload_bytes, r.record_type, r.refers_to) for r in got.collect())
    assert rows == sorted([("1", 14, "response", None), ("2", 4, "revisit", 4), ("3", 4, "revisit", 4), ("4", 4, "response", None), ("5", 0, "revisit", 6),
                           ("6", 0, "response", None), ("7", 36, "response", None), ("8", 3_000_000, "response", None), ("9", 5, "response", None),
                           ("9", 5, "revisit", 9), ("None", 5, "response", None), ("None", 4, "revisit", 4)], key=str)


def test_changed_payload_is_noticed(spark):
    out = work_root(spark, "archive_test")
    write_archive(spark.createDataFrame([(1, "u", "text")], "page_id long, url string, html string"), out, "page_id")
    spark.createDataFrame([("0" * 64, bytearray(b"other"))], "address string, payload binary").write.mode("append").parquet(f"{out}/payloads")
    with pytest.raises(Exception, match="doesn't match its digest"):
        payloads(spark, out).collect()


def test_no_pages(spark):
    root = work_root(spark, "archive_tables")
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{root}/pages.parquet")
    assert archive_pages(spark, root).count() == 0
