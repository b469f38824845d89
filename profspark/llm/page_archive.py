"""A content-addressed archive of web pages in the WARC format.

The archive is a folder with two Parquet tables.  ``payloads`` holds every
distinct payload once, compressed, under the SHA-256 digest of its bytes.
``records`` holds the exact WARC and HTTP headers of each page with the digest.
Joining both gives back the original records; each payload is checked against
its digest on the way.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profspark.llm.common import parts, texts

HTTP_HEADERS = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
URL_CHARACTERS = "%/:=&?~#+!$,;'@()*[]"  # stay as they are in an address
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _digests(pages: DataFrame, with_payload: bool) -> DataFrame:
    """Each page's address as headers can hold it, length and digests of its payload, and the compressed payload if wanted."""
    names = ["page_id", "url", "digest", "sha1", "bytes"] + ["packed"] * with_payload

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=5).compress
        for part in parts(batches, "html"):
            raw = texts(part.column("html"))
            columns = [
                part.column("page_id"),
                pa.array([None if url is None else quote(url, safe=URL_CHARACTERS) for url in part.column("url").to_pylist()], pa.string()),
                pa.array([hashlib.sha256(x).digest() for x in raw], pa.binary()),
                pa.array([base64.b32encode(hashlib.sha1(x).digest()).decode() for x in raw], pa.string()),
                pa.array([len(x) for x in raw], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns + [pa.array([pack(x) for x in raw], pa.binary())] * with_payload, names)

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(run, "page_id long, url string, digest binary, sha1 string, bytes long" + ", packed binary" * with_payload)


def _headers(captured_at: str) -> Column:
    """WARC headers of a record, followed by the HTTP headers of a response."""
    identity = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))
    revisit = F.col("refers_to").isNotNull()
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), identity),
        F.lit(f"WARC-Date: {captured_at}"),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), (F.when(revisit, 0).otherwise(F.col("bytes")) + len(HTTP_HEADERS)).cast("string")),
    ]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), F.lit(HTTP_HEADERS))


def write_archive(pages: DataFrame, folder: str, captured_at: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> None:
    """Archive ``page_id, url, html`` below ``folder``, which must not hold an archive yet.

    A null page has an empty payload.  Of pages with equal payloads of at least
    ``least_bytes`` bytes, the one with the largest ``page_id`` is the response
    and the others are revisits that refer to it; smaller payloads are always
    responses.  Rows that repeat the response's id are responses too, and a
    payload of which no page has an id has only responses.  The digest of equal
    payloads is verified: a different length or SHA-1 under one SHA-256 is an error.
    """
    spark = pages.sparkSession
    one = (F.min("bytes") == F.max("bytes")) & (F.min("sha1") == F.max("sha1"))
    payloads = _digests(pages, True).groupBy("digest").agg(F.first("packed").alias("packed"), F.max("page_id").alias("response_id"), one.alias("one"))
    payloads = payloads.select("digest", "packed", F.when(F.col("one"), F.col("response_id")).otherwise(F.raise_error("payloads with one digest differ").cast("long")).alias("response_id"))
    payloads.write.parquet(f"{folder}/payloads")
    responses = spark.read.parquet(f"{folder}/payloads").select("digest", "response_id")
    refers_to = F.when((F.col("bytes") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("response_id")), F.col("response_id"))
    records = _digests(pages, False).join(responses, "digest").withColumn("refers_to", refers_to)
    records.select("page_id", "digest", "bytes", _headers(captured_at).alias("headers")).write.parquet(f"{folder}/records")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every archived page again: ``page_id, headers, payload``.

    Revisits get the payload of the record they refer to.  A payload that does
    not match its digest is an error.
    """
    joined = spark.read.parquet(f"{folder}/records").join(spark.read.parquet(f"{folder}/payloads").select("digest", "packed"), "digest")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for part in parts(batches, "bytes"):
            payloads = [unpack(x) for x in part.column("packed").to_pylist()]
            for digest, payload in zip(part.column("digest").to_pylist(), payloads):
                if hashlib.sha256(payload).digest() != digest:
                    raise ValueError(f"the payload stored under {digest.hex()} is damaged")
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("headers"), pa.array(payloads, pa.binary())], ["page_id", "headers", "payload"])

    return joined.select("page_id", "headers", "digest", "bytes", "packed").mapInArrow(run, "page_id long, headers string, payload binary")


def header(name: str) -> Column:
    """The value of a WARC header of a record read from the archive; null if it has none."""
    value = F.regexp_extract("headers", rf"\n{name}: ([^\r\n]*)", 1)
    return F.when(value != "", value)


def export_warc(records: DataFrame, folder: str) -> None:
    """Write records of ``read_archive`` as standard gzip-compressed WARC files.

    A revisit is written without the payload it shares.
    """
    body = F.when(header("WARC-Type") == "revisit", "").otherwise(F.decode("payload", "UTF-8"))
    records.select(F.concat("headers", body)).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder)
