"""Web archives (WARC 1.1): writing captures of pages, and reading them back as nested rows.

A capture is three records: the request, the response (or a revisit, where an equal payload
is archived already) and its metadata.  Request and metadata name the response in
``WARC-Concurrent-To``; reading joins them through that identifier.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Records in one archive file; a file is read by one task, record by record.
RECORDS_PER_FILE = 10_000
#: Bytes of content after which a reading task hands its records on.
BATCH_BYTES = 8 << 20


def sha1_base32(payload: Column) -> Column:
    """SHA-1 in upper-case base 32; five hexadecimal digits make four characters."""
    digest = F.sha1(payload)
    parts = []
    for i in range(8):
        number = F.conv(F.substring(digest, 5 * i + 1, 5), 16, 10).cast("int")
        parts += [F.substring(F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"), F.shiftright(number, s).bitwiseAND(31) + 1, F.lit(1)) for s in (15, 10, 5, 0)]
    return F.concat(*parts)


def _record(kind: str | Column, fields: dict[str, Column | str], block: Column) -> Column:
    """A record without the two line ends after it; fields that are null are left out."""
    fields = {"WARC-Type": kind, "WARC-Date": F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")} | fields
    lines = [F.concat(F.lit(f"{k}: "), v if isinstance(v, Column) else F.lit(v)) for k, v in fields.items()]
    size = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.concat_ws(END, F.lit("WARC/1.1"), *lines, size), F.lit(END * 2), block)


def write_captures(pages: DataFrame, path: str, id_column: str, url_column: str, html_column: str, min_revisit_bytes: int = 0) -> None:
    """Write a capture per row into a new folder of gzip-compressed archives.

    Of rows with equal payloads of at least ``min_revisit_bytes`` bytes, that with the
    smallest id is a response and the others revisit it; rows that share this id are all
    responses.  A null payload is empty, a null URL is ``about:blank``, and white space in a
    URL is written as ``%20``.
    """
    html = F.coalesce(F.col(html_column).cast("string"), F.lit(""))
    url = F.regexp_replace(F.coalesce(F.col(url_column), F.lit("about:blank")), r"[\x00-\x20\x7f]", "%20")
    rows = pages.select(F.col(id_column).alias("id"), url.alias("url"), html.alias("html"), F.sha2(html.cast("binary"), 256).alias("sha"))
    large = F.octet_length("html") >= min_revisit_bytes
    first = rows.where(large).groupBy("sha").agg(F.count("*").alias("n"), F.min_by("url", "id").alias("first_url"), F.min("id").alias("first"))
    rows = rows.join(first.where("n > 1").drop("n"), "sha", "left")

    repeats = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    urn = lambda: F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))
    rows = rows.select("*", repeats.alias("repeats"), sha1_base32(F.col("html").cast("binary")).alias("digest"), urn().alias("urn"), urn().alias("request_urn"), urn().alias("metadata_urn"))
    address = F.regexp_extract("url", "^[a-z]+://([^/]*)", 1)
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), F.octet_length("html").cast("string"), F.lit(END * 2))
    response = {
        "WARC-Record-ID": F.col("urn"),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
        "WARC-Profile": F.when(F.col("repeats"), PROFILE),
        "WARC-Refers-To-Target-URI": F.when(F.col("repeats"), F.col("first_url")),
        "Content-Type": "application/http;msgtype=response",
    }
    beside = lambda name, kind: {"WARC-Record-ID": F.col(name), "WARC-Concurrent-To": F.col("urn"), "WARC-Target-URI": F.col("url"), "Content-Type": kind}
    notes = F.concat_ws("", *(F.concat(F.lit(f"{k}: "), v.cast("string"), F.lit(END)) for k, v in {"page": F.col("id"), "revisits": F.when(F.col("repeats"), F.col("first"))}.items()))
    records = F.array(
        _record("request", beside("request_urn", "application/http;msgtype=request"), F.concat(F.lit("GET "), F.col("url"), F.lit(f" HTTP/1.1{END}Host: "), address, F.lit(END * 2))),
        _record(F.when(F.col("repeats"), "revisit").otherwise("response"), response, F.concat(http, F.when(F.col("repeats"), "").otherwise(F.col("html")))),
        _record("metadata", beside("metadata_urn", "application/warc-fields"), notes),
    )
    written = rows.select(F.explode(records).alias("value"))
    written.write.option("lineSep", END * 2).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of a gzip-compressed archive."""
    with gzip.GzipFile(fileobj=io.BytesIO(archive)) as stream:
        while version := stream.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError(f"a record starts with {version[:40]!r}")
            fields = {}
            while line := stream.readline().rstrip(b"\r\n"):
                name, _, value = line.decode().partition(":")
                fields[name.lower()] = value.strip()
            block = stream.read(int(fields["content-length"]))
            if stream.read(4) != b"\r\n\r\n":
                raise ValueError(f"record {fields.get('warc-record-id')} is not as long as it says")
            yield fields, block


def read_records(spark: SparkSession, path: str, *kinds: str) -> DataFrame:
    """Records of the given types in a folder of archives: ``id, kind, fields, block``."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["content"]:
                rows, size = [], 0
                for fields, block in parse_records(archive):
                    if fields["warc-type"] in kinds:
                        rows.append((fields["warc-record-id"], fields["warc-type"], fields, block))
                        size += len(block)
                    if size > BATCH_BYTES:
                        yield pd.DataFrame(rows, columns=["id", "kind", "fields", "block"])
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=["id", "kind", "fields", "block"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInPandas(parse, "id string, kind string, fields map<string,string>, block binary")


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """One nested row per capture of a folder of archives.

    Returns ``url``, ``request`` (its fields), ``response`` (``kind``, ``fields``, ``payload``:
    the bytes after the HTTP header, empty for revisits, and ``payload_bytes`` of the full
    payload) and ``metadata`` (a map of its notes).  A response without request or metadata
    has null there.
    """
    block = F.col("block")
    start = F.locate(END * 2, F.decode(F.substring(block, 1, 4096), "ISO-8859-1")) + 4
    length = F.regexp_extract(F.decode(F.substring(block, 1, 4096), "ISO-8859-1"), r"(?i)\r\ncontent-length: *([0-9]+)", 1)
    responses = read_records(spark, path, "response", "revisit").select(
        "id",
        F.col("fields")["warc-target-uri"].alias("url"),
        F.struct("kind", "fields", F.substring(block, start, F.octet_length(block)).alias("payload"), length.cast("long").alias("payload_bytes")).alias("response"),
    )
    beside = F.col("fields")["warc-concurrent-to"].alias("id")
    requests = read_records(spark, path, "request").select(beside, F.col("fields").alias("request"))
    notes = F.str_to_map(F.regexp_replace(F.decode(block, "UTF-8"), r"\r\n$", ""), F.lit(END), F.lit(": "))
    metadata = read_records(spark, path, "metadata").select(beside, notes.alias("metadata"))
    return responses.join(requests, "id", "left").join(metadata, "id", "left").select("url", "request", "response", "metadata")
