"""A content-addressed web archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BREAK = "\r\n"


def write_archive(pages: DataFrame, folder: str, captured: str, *, page_id: str = "page_id", url: str = "url",
                  html: str = "html", least_bytes: int = 1000) -> None:
    """Write a WARC record for each page into a new ``folder``.

    ``folder/payloads`` holds every different payload once, under its SHA-256
    digest.  ``folder/headers`` holds each record's header lines as they are
    and the digest of its payload.  ``captured`` is the date of all records.

    The payload is the page in UTF-8, empty for null.  Of pages with equal
    payloads of at least ``least_bytes`` bytes, the one with the largest id is
    a response and the others are revisits of it; smaller ones are all
    responses.  A null URL is empty and line breaks in one are escaped.
    Repeated rows give repeated records.  Copies are brought together within
    each task before payloads are shuffled.
    """
    spark = pages.sparkSession
    payload = F.encode(F.coalesce(html, F.lit("")), "UTF-8")
    address = F.sha2(payload, 256)
    (pages.select(page_id, payload.alias("payload"), address.alias("address"))
     .groupBy("address").agg(F.first("payload").alias("payload"), F.max(page_id).alias("owner"))
     .withColumn("bytes", F.octet_length("payload")).withColumn("sha1", F.sha1("payload"))
     .write.parquet(f"{folder}/payloads"))
    stored = spark.read.parquet(f"{folder}/payloads").select("address", "owner", "bytes", "sha1")
    rows = pages.select(F.col(page_id).alias("page_id"), F.coalesce(url, F.lit("")).alias("url"),
                        address.alias("address")).join(stored, "address")
    revisit = F.coalesce((F.col("bytes") >= least_bytes) & (F.col("page_id") != F.col("owner")), F.lit(False))
    rows.select("address", _header(revisit, captured).alias("header")).write.parquet(f"{folder}/headers")


def _header(revisit: Column, captured: str) -> Column:
    """Header lines of a record and of the HTTP response in it."""
    http = f"HTTP/1.1 200 OK{_BREAK}Content-Type: text/html; charset=utf-8{_BREAK}{_BREAK}"
    target = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    length = F.when(revisit, 0).otherwise(F.col("bytes")) + len(http)
    lines = [
        F.lit("WARC/1.1"),
        F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: "), _name("page_id")),
        F.lit(f"WARC-Date: {captured}"),
        F.concat(F.lit("WARC-Target-URI: "), target),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "sha1"),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _name("owner"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), length.cast("string")),
    ]
    return F.concat(F.concat_ws(_BREAK, *lines), F.lit(_BREAK * 2 + http))


def _name(number: str) -> Column:
    return F.concat(F.lit("<urn:x-page:"), F.coalesce(F.col(number).cast("string"), F.lit("")), F.lit(">"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive of ``write_archive`` back, one row per record.

    ``record`` is the record as a WARC file holds it.  ``page_id``,
    ``record_type`` and ``refers_to`` are read from its header.  ``payload``
    is the whole page, also for a revisit; ``payload_bytes`` and
    ``payload_digest`` (SHA-1 in hex) are taken from the stored bytes.  A
    payload that no longer fits its address fails the job.
    """
    payload = F.when(F.sha2("payload", 256) == F.col("address"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), "address")))
    payloads = (spark.read.parquet(f"{folder}/payloads").select("address", payload.alias("payload"))
                .withColumn("payload_bytes", F.octet_length("payload").cast("long"))
                .withColumn("payload_digest", F.sha1("payload")))
    field = lambda name, value: F.regexp_extract("header", rf"\n{name}: {value}\r\n", 1)
    kind = field("WARC-Type", r"(\w+)")
    number = lambda name: field(name, r"<urn:x-page:(-?\d*)>").try_cast("long")
    block = F.when(kind == "revisit", F.lit("").cast("binary")).otherwise(F.col("payload"))
    return (spark.read.parquet(f"{folder}/headers").join(payloads, "address")
            .select(number("WARC-Record-ID").alias("page_id"), kind.alias("record_type"),
                    number("WARC-Refers-To").alias("refers_to"), "payload_bytes", "payload_digest", "payload",
                    F.concat(F.encode("header", "UTF-8"), block, F.encode(F.lit(_BREAK * 2), "UTF-8"))
                    .alias("record")))
