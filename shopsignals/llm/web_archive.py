"""A content-addressed archive of web pages as WARC records.

Payload bytes are stored once, under their SHA-256. Record headers are kept
separately and exactly as written. The first page with a payload (smallest
``page_id``) is a ``response`` record, later ones are ``revisit`` records that
name it. Reading joins headers with payloads, checks every stored payload
against its digest and gives the original records back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignals.llm.storage import staged

CAPTURED = "2026-12-31T00:00:00Z"


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base32: 20 bits (five hex digits) make four characters."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _field(name: str, value: Column) -> Column:
    """A header line, left out if the value is NULL. Line breaks can't be part of a value."""
    return F.concat(F.lit(f"\r\n{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "))


def write_archive(pages: DataFrame, folder: str, captured: str = CAPTURED, least_bytes: int = 0) -> None:
    """Write ``payloads`` and ``headers`` below ``folder``.

    Needs ``page_id``, ``url`` and ``html``. A NULL html is an empty payload.
    Payloads under ``least_bytes`` are always stored as responses. Repeated
    rows get records of their own, all but one of them revisits; rows without
    a ``page_id`` come after all others.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    records = staged(
        pages.select(
            F.uuid().alias("record_id"),
            "page_id",
            "url",
            F.sha2(payload, 256).alias("address"),
            base32_sha1(payload).alias("digest"),
            F.octet_length(payload).alias("n_bytes"),
        ),
        "archive-records",
    )
    place = F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "record_id")
    firsts = records.groupBy("address").agg(F.min(place).alias("first"))
    revisit = (F.col("record_id") != F.col("first.record_id")) & (F.col("n_bytes") >= least_bytes)
    lines = [
        F.lit("WARC/1.1"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), "record_id", F.lit(">"))),
        _field("WARC-Date", F.lit(captured)),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _field("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:uuid:"), "first.record_id", F.lit(">")))),
        _field("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _field("Refers-To-Page", F.when(revisit, F.col("first.page_id"))),
        _field("Content-Type", F.lit("text/html; charset=utf-8")),
        _field("Content-Length", F.when(revisit, 0).otherwise(F.col("n_bytes"))),
    ]
    headers = records.join(firsts, "address").select("page_id", "address", F.concat_ws("", *lines).alias("header"))
    headers.write.parquet(f"{folder}/headers")
    pages.select(F.sha2(payload, 256).alias("address"), payload.alias("payload")).groupBy("address").agg(
        F.first("payload").alias("payload")
    ).write.parquet(f"{folder}/payloads")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All records: ``page_id``, ``header``, ``payload`` (also of revisits), its size and digest.

    Fails if a stored payload doesn't match the digest it is stored under.
    """
    stored = spark.read.parquet(f"{folder}/payloads")
    intact = F.when(F.sha2("payload", 256) == F.col("address"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("address")))
    )
    payloads = stored.select("address", intact.alias("payload")).select(
        "address", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest")
    )
    return spark.read.parquet(f"{folder}/headers").join(payloads, "address").drop("address")


def header_field(name: str) -> Column:
    """Value of a header line, NULL if the record has none."""
    value = F.regexp_extract("header", rf"\r\n{name}: ([^\r\n]*)", 1)
    return F.when(value != "", value)


def original_record() -> Column:
    """The bytes of a record of ``read_archive`` as in a WARC file."""
    body = F.when(header_field("WARC-Type") == "response", F.col("payload")).otherwise(F.lit("").cast("binary"))
    gap = F.lit("\r\n\r\n").cast("binary")
    return F.concat(F.col("header").cast("binary"), gap, body, gap)


def archived_pages(spark: SparkSession, folder: str, page_id: str = "bigint") -> DataFrame:
    """What the archive says of each page: payload size and digest, record type and the page it refers to.

    Each record is put together again; ``record_bytes`` is its size in a WARC file.
    """
    return read_archive(spark, folder).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        header_field("WARC-Type").alias("record_type"),
        header_field("Refers-To-Page").cast(page_id).alias("refers_to"),
        F.octet_length(original_record()).cast("long").alias("record_bytes"),
    )
