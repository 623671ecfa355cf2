"""Content-addressed archive of web pages in WARC form.

Payload bytes are stored once under their SHA-256, record headers separately and exactly as written.  Joining the
two gives back every record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Shorter payloads are not worth a revisit record.
MIN_REVISIT_BYTES = 1000
LINE = "\r\n"


def _payload() -> Column:
    return F.coalesce(F.col("html"), F.lit("")).cast("binary")


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Archive ``page_id, url, html`` in the new folder ``path``: tables ``payloads`` and ``headers``.

    Of equal payloads of at least 1000 bytes the one with the largest ``page_id`` gets the response record and the
    others revisit it.  Null html is an empty payload, a null url leaves its header line out.  ``page_id`` names the
    record, so it should be unique; repeated rows give repeated records.  Other columns are ignored.
    """
    pages = pages.select("page_id", "url", _payload().alias("payload")).withColumn("digest", F.sha2("payload", 256))
    pages.groupBy("digest").agg(F.any_value("payload").alias("payload"), F.max("page_id").alias("last_page")).write.parquet(f"{path}/payloads")
    owners = pages.sparkSession.read.parquet(f"{path}/payloads").select("digest", "last_page")
    size = F.octet_length("payload")
    records = pages.select("page_id", "url", "digest", F.sha1("payload").alias("sha1"), size.alias("size")).join(owners, "digest")
    revisit = (F.col("size") >= MIN_REVISIT_BYTES) & (F.col("page_id") != F.col("last_page"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(LINE))
    page = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    header = F.concat(
        F.lit(f"WARC/1.1{LINE}"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", page("page_id")),
        F.when(revisit, F.concat(line("WARC-Refers-To", page("last_page")),
                                 line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(""),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")), F.lit("")),
        line("WARC-Date", F.lit(date)),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        line("Content-Type", F.lit("text/html")),
        line("Content-Length", F.when(revisit, 0).otherwise(F.col("size")).cast("string")),
        F.lit(LINE))
    records.select(header.alias("header"), "digest").write.parquet(f"{path}/headers")


def _verified(payloads: DataFrame) -> DataFrame:
    """Fails on a payload that no longer has the digest it is stored under."""
    sound = F.sha2("payload", 256) == F.col("digest")
    return payloads.withColumn("payload", F.when(sound, F.col("payload")).otherwise(F.raise_error(F.lit("damaged payload"))))


def _field(name: str, pattern: str) -> Column:
    found = F.regexp_extract("header", rf"\r\n{name}: {pattern}\r\n", 1)
    return F.when(found != "", found)


def _headers(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/headers").select(
        _field("WARC-Record-ID", r"<urn:page:(-?\d+)>").cast("long").alias("page_id"), _field("WARC-Type", r"(\w+)").alias("record_type"),
        _field("WARC-Refers-To", r"<urn:page:(-?\d+)>").cast("long").alias("refers_to"), "header", "digest")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The archived records: ``page_id, record_type, refers_to, payload`` and the exact WARC ``record``, bytes as written.

    ``payload`` is always the full one; the record of a revisit has an empty block.
    """
    payloads = _verified(spark.read.parquet(f"{path}/payloads")).select("digest", "payload")
    block = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    end = F.lit(2 * LINE).cast("binary")
    return _headers(spark, path).join(payloads, "digest").select(
        "page_id", "record_type", "refers_to", "payload", F.concat(F.col("header").cast("binary"), block, end).alias("record"))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of every record, sizes and SHA-1 taken from the
    stored bytes.  Each payload is read once and does not travel with its records."""
    facts = _verified(spark.read.parquet(f"{path}/payloads")).select(
        "digest", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"))
    return _headers(spark, path).join(facts, "digest").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
