"""A content-addressed archive of WARC records.

An archive has two Parquet tables. ``payloads`` holds the bytes of each
distinct payload once, under their SHA-256 digest. ``records`` holds the
exact header block of every record and the digest of its payload. A join of
the two gives back every record as it was, byte for byte. All steps are SQL
functions, so Spark alone reads and writes the archive, on any storage.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_EMPTY_LINE = "\r\n\r\n"
#: What a revisit record says of itself: its payload is that of the record it refers to.
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 digest as 32 letters and digits, as WARC headers write it."""
    digits = F.sha1(payload)
    # 5 hexadecimal digits are 20 bits, that is 4 digits of base 32.
    parts = [F.lpad(F.conv(F.substring(digits, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _payload() -> Column:
    return F.coalesce(F.col("html").cast("binary"), F.lit(b""))


def page_headers(pages: DataFrame, min_payload: int = 0, captured_at: datetime | None = None) -> DataFrame:
    """WARC header blocks of ``pages`` (page_id, url, html), as (header, payload_sha256).

    The payload is the html in UTF-8, empty if null. Of the pages with one
    payload of at least ``min_payload`` bytes, that with the smallest page_id
    is a ``response`` and the others are ``revisit`` records that name it;
    pages with smaller payloads are all responses. A page without page_id
    revisits the page that holds its payload, or is a response if none does.
    ``captured_at`` (UTC; default: now) is the date of all records.
    Only digests take part in the search for equal payloads.
    """
    described = pages.select("page_id", "url", F.sha2(_payload(), 256).alias("payload_sha256"), base32_sha1(_payload()).alias("digest"), F.length(_payload()).alias("bytes"))
    holders = described.where((F.col("bytes") >= min_payload) & F.col("page_id").isNotNull()).groupBy("payload_sha256").agg(F.min("page_id").alias("holder"))
    revisit = F.col("holder").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("holder"))
    date = (captured_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]+", " ")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.lit(f"WARC-Profile: {_SAME_PAYLOAD}")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("holder").cast("string"), F.lit(">"))),
        F.concat(F.lit("Content-Length: "), F.col("bytes").cast("string")),
    ]
    return described.join(holders, "payload_sha256", "left").select(F.concat_ws("\r\n", *lines).cast("binary").alias("header"), "payload_sha256")


def write_archive(headers: DataFrame, payloads: DataFrame, path: str) -> None:
    """Store ``headers`` (header, payload_sha256) as they are, and each of ``payloads`` (payload) once.

    Copies of a payload are folded on the executors that read them, before
    anything is shuffled. ``path`` must not exist yet.
    """
    once = payloads.select(F.sha2("payload", 256).alias("payload_sha256"), "payload").dropDuplicates(["payload_sha256"])
    once.write.option("compression", "zstd").parquet(f"{path}/payloads")
    headers.select("header", "payload_sha256").write.option("compression", "zstd").parquet(f"{path}/records")


def archive_pages(pages: DataFrame, path: str, min_payload: int = 0, captured_at: datetime | None = None) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to a new archive at ``path``."""
    write_archive(page_headers(pages, min_payload, captured_at), pages.select(_payload().alias("payload")), path)


def _verified_payloads(spark: SparkSession, path: str) -> DataFrame:
    """The stored payloads; reading one whose bytes don't match its digest fails."""
    stored = spark.read.parquet(f"{path}/payloads")
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.col("payload_sha256"))).cast("binary")
    return stored.select("payload_sha256", F.when(F.sha2("payload", 256) == F.col("payload_sha256"), F.col("payload")).otherwise(damaged).alias("payload"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive, byte for byte: header, payload and record (both with their empty lines)."""
    gap = F.lit(_EMPTY_LINE.encode())
    joined = spark.read.parquet(f"{path}/records").join(_verified_payloads(spark, path), "payload_sha256")
    return joined.select("header", "payload", F.concat("header", gap, "payload", gap).alias("record"))


def header_field(header: Column, name: str) -> Column:
    """The value of one line of a header block, or null."""
    value = F.regexp_extract(header.cast("string"), rf"(?im)^{name}: *([^\r\n]*)", 1)
    return F.when(value != "", value)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """What an archive holds, without moving payloads.

    One row per record: page_id, payload_bytes and payload_digest (both
    measured on the stored bytes), record_type, refers_to and url.
    """
    measured = _verified_payloads(spark, path).select("payload_sha256", F.length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest"))
    page = lambda field: F.regexp_extract(header_field(F.col("header"), field), r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return spark.read.parquet(f"{path}/records").join(measured, "payload_sha256").select(
        page("WARC-Record-ID").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        header_field(F.col("header"), "WARC-Type").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"),
        header_field(F.col("header"), "WARC-Target-URI").alias("url"),
    )
