import gzip
import hashlib
import os

from hotfeed.llm import warc

SCHEMA = "page_id long, url string, html string"
LONG = "<p>" + "é" * 60 + "</p>"
# Made up: pages with copies, empty and missing html, a very long one and an odd address.
PAGES = [(5, "http://a/", LONG), (3, "http://b/", LONG), (9, "http://b c/\r\nX: y", LONG), (3, "http://b/", LONG), (1, None, None),
         (2, "http://d/", ""), (4, "http://e/", "short"), (6, "http://f/", "short"), (7, "http://g/", "\r\n\r\n" * 400_000),
         (None, "http://h/", "no id")]


def test_records_read_back(spark, tmp_path):
    folder = str(tmp_path / "archive")
    pages = spark.createDataFrame(PAGES, SCHEMA).selectExpr("*", "'x' AS digest", "1 AS first")
    index = warc.write_archives(pages, folder, file_mb=1)
    got = warc.read_records(index, folder).collect()
    assert len(got) == len(PAGES)
    texts = {i: (h or "").encode() for i, _, h in PAGES}
    for r in got:
        payload = texts[r.page_id]
        revisit = r.page_id in (5, 9)
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 3) if revisit else ("response", None))
        assert r.payload is None if revisit else bytes(r.payload) == payload


def test_selected_records_and_plain_gzip(spark, tmp_path):
    folder = str(tmp_path / "archive")
    index = warc.write_archives(spark.createDataFrame(PAGES, SCHEMA).coalesce(1), folder)
    some = warc.read_records(index.where("page_id IN (4, 7)"), folder, gap=0).collect()
    assert sorted(r.page_id for r in some) == [4, 7]
    (name,) = [f for f in os.listdir(folder) if f.endswith(".warc.gz")]
    assert gzip.open(f"{folder}/{name}").read().count(b"WARC/1.1\r\n") == len(PAGES)


def test_no_pages(spark, tmp_path):
    index = warc.write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "a"))
    assert warc.read_records(index, str(tmp_path / "a")).collect() == []


def test_all_pages(spark, sf001):
    pages = {r.page_id: ((r.html or "").encode(), r.url) for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    first = {}
    for i in sorted(pages):
        first.setdefault(pages[i][0], i)
    got = warc.archived_pages(spark, sf001).collect()
    assert sorted(r.page_id for r in got) == sorted(pages)
    for r in got:
        html, _ = pages[r.page_id]
        again = len(html) >= 100 and first[html] != r.page_id
        assert (r.payload_bytes, r.payload_digest) == (len(html), hashlib.sha256(html).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", first[html]) if again else ("response", None))
