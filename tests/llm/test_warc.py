"""Archives read back record by record."""

import base64
import hashlib

from pyspark.sql import functions as F

from tillroll.llm import warc
from tillroll.session import stored


def test_round_trip_on_odd_rows(spark, tmp_path):
    same = "<p>same</p>" * 50
    rows = [(1, "http://a/", same), (9, "http://b/ x\r\ny", same), (3, None, None), (4, "u", ""), (5, "u", "é漢\r\n\r\nWARC/1.1\r\n" * 3), (None, "n", "only"),
            (9, "http://b/", same), (7, "big", "word " * 300_000), (None, "n", same), (8, "u", "x")]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, record_type string").repartition(3)
    manifest = stored(warc.write_archives(pages, str(tmp_path)), "warc-test")
    got = warc.read_archives(manifest, str(tmp_path)).collect()
    payloads = [(i, (h or "").encode()) for i, _, h in rows]
    want = []
    for i, p in payloads:
        largest = max((j for j, q in payloads if q == p and j is not None), default=None)
        refers = None if i is None or i == largest else largest
        want.append((i, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), "response" if refers is None else "revisit", refers, p if refers is None else None))
    found = [(r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"], r["payload"] and bytes(r["payload"])) for r in got]
    assert sorted(((*f[:5], f[5] or b"" if f[3] == "response" else None) for f in found), key=str) == sorted(want, key=str)
    assert not list(tmp_path.glob(".0*"))


def test_small_pages_are_stored_in_full(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcd"), (4, "u", "abcd")], "page_id long, url string, html string")
    manifest = stored(warc.write_archives(pages, str(tmp_path), min_revisit_bytes=3), "warc-test")
    got = warc.read_archives(manifest, str(tmp_path), payloads=False).collect()
    assert sorted((r["page_id"], r["refers_to"]) for r in got if r["refers_to"]) == [(3, 4)]


def test_each_file_is_read_by_its_own_task(spark, tmp_path):
    pages = spark.range(400).selectExpr("id AS page_id", "'u' AS url", "concat('page ', id) AS html").repartition(40)
    manifest = stored(warc.write_archives(pages, str(tmp_path)), "warc-test")
    files = manifest.count()
    got = warc.read_archives(manifest, str(tmp_path), payloads=False).groupBy(F.spark_partition_id()).count().collect()
    assert files > 4 and len(got) == files and sum(r["count"] for r in got) == 400


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    manifest = stored(warc.write_archives(pages, str(tmp_path)), "warc-test")
    assert warc.read_archives(manifest, str(tmp_path)).collect() == []
