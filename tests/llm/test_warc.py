import base64
import hashlib
import os

from pyspark.sql import functions as F

from vellum.llm import warc


def test_round_trip(spark, tmp_path):
    """Payloads made up for the test, some of which look like parts of an archive."""
    odd = "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nxyz\r\n\r\n"
    rows = [(3, "http://a.org/x y", "same"), (1, None, "same"), (2, "https://b.org/", "same"), (4, "http://c.org", odd), (5, "http://d.org", None), (6, "http://e.org\r\nWARC-Type: x", ""), (None, "http://f.org", "same"), (7, "http://g.org", "é" * 3000)]
    rows += [(8, "http://h.org", "twin"), (8, "http://i.org", "twin"), (9, "http://h.org", "twin")]
    path = os.path.join(tmp_path, "archives")
    warc.write_captures(spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("urn", F.lit(1)), path, "page_id", "url", "html")
    got = warc.read_captures(spark, path).collect()
    first = {"same": 1, "twin": 8, "": 5}
    found = []
    for r in got:
        page, revisits = r.metadata.get("page"), r.metadata.get("revisits")
        f = r.response.fields
        assert r.request["warc-target-uri"] == r.url == f["warc-target-uri"]
        found.append((page and int(page), r.response.kind, revisits and int(revisits), r.response.payload_bytes, f["warc-payload-digest"], bytes(r.response.payload)))
    expected = []
    for i, _, html in rows:
        data = (html or "").encode()
        target = first.get(html or "")
        again = target is not None and i != target
        digest = "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected.append((i, "revisit" if again else "response", target if again else None, len(data), digest, b"" if again else data))
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_small_payloads_are_never_revisits_and_empty_tables_pass(spark, tmp_path):
    df = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab")], "page_id long, url string, html string")
    for name, rows, kinds in (("few", df, ["response", "response"]), ("none", df.limit(0), [])):
        path = os.path.join(tmp_path, name)
        warc.write_captures(rows, path, "page_id", "url", "html", min_revisit_bytes=3)
        assert [r.response.kind for r in warc.read_captures(spark, path).collect()] == kinds
