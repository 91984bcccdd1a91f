"""Archives of web pages.  All pages are made up for the tests."""

import gzip
import hashlib
from base64 import b32encode

from pyspark.sql import functions as F

from exportsync.llm import archives
from exportsync.session import run_folder


def _pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string, offset string")


def test_records_are_read_back_exactly(spark):
    long = "WARC/1.1\r\n\r\né" * 200_000
    texts = [None, "", "a", "a\r\n\r\nb", long, "x" * 100, long, "a", "", "last"]
    pages = [(i, f"http://a.example/{i}\r\nWARC-Type: x" if i % 2 else None, text, "clash") for i, text in enumerate(texts)]
    pages += [pages[2], (None, "http://a.example/", "a", "clash"), (None, None, "alone", "clash")]
    index = archives.write_archives(_pages(spark, pages), run_folder(spark, "test"))
    got = archives.read_records(index).collect()
    assert len(got) == len(pages)
    latest = {t or "": max(i for i, x in enumerate(texts) if (x or "") == (t or "")) for t in texts}
    for r in got:
        if r.page_id is None:
            assert r.type == "response" and r.payload in (b"a", b"alone")
            continue
        text = texts[r.page_id] or ""
        refers_to = latest[text] if latest[text] != r.page_id else None
        assert (r.type, r.refers_to) == ("revisit" if refers_to else "response", refers_to)
        assert r.payload == (None if refers_to else text.encode())
        assert r.payload_bytes == len(text.encode())
        assert r.payload_digest == b32encode(hashlib.sha1(text.encode()).digest()).decode()


def test_chosen_records_and_small_payloads(spark):
    pages = _pages(spark, [(i, "http://a.example/", "same" if i < 50 else f"page {i} " * 2000, "") for i in range(400)]).repartition(3)
    index = archives.write_archives(pages, run_folder(spark, "test"), min_bytes=5)
    assert {c: index.schema[c].dataType.simpleString() for c in index.columns}["page_id"] == "bigint"
    some = archives.read_records(index.where(F.col("page_id") % 7 == 0)).collect()
    assert {r.page_id: r.payload.decode() for r in some} == {
        i: "same" if i < 50 else f"page {i} " * 2000 for i in range(0, 400, 7)}
    assert {r.type for r in some} == {"response"}
    # Each archive is a series of records that any reader of this format can take apart.
    for archive in [r.archive for r in index.select("archive").distinct().collect()]:
        with gzip.open(archive.removeprefix("file:")) as file:
            assert file.read().count(b"WARC/1.1\r\n") == index.where(F.col("archive") == archive).count()


def test_no_pages(spark):
    index = archives.write_archives(_pages(spark, []), run_folder(spark, "test"))
    assert archives.read_records(index).collect() == []


def test_columns_of_archived_pages(spark, scratch):
    _pages(spark, [(1, "http://a.example/", "a", ""), (2, None, "a", "")]).write.parquet(f"{scratch}/pages.parquet")
    digest = b32encode(hashlib.sha1(b"a").digest()).decode()
    out = archives.archived_pages(spark, scratch)
    assert out.columns == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert sorted(map(tuple, out.collect())) == [(1, 1, digest, "revisit", 2), (2, 1, digest, "response", None)]
