"""Typing of the legacy question-store export.

The export mixes imported rows (training qid, raw CSV label text) with rows the
model stored (UUID qid, its verdict).  ``migrate`` derives the origin from the
qid's shape, the insert time from the first eight hex digits of ``_id``
(seconds since 1970) and an integer label from the label text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"


def origin_of(qid):
    return F.when(F.regexp_like(qid, F.lit(UUID_PATTERN)), F.lit("model")).otherwise(F.lit("import"))


def insert_time(store_id):
    return F.timestamp_seconds(F.conv(F.substring(store_id, 1, 8), 16, 10).cast("bigint"))


def label_of(raw):
    return F.when(raw == "1", F.lit(1)).when(raw == "0", F.lit(0))


def migrate(legacy: DataFrame) -> DataFrame:
    """One typed row per export row: store_id, qid, question_text, target, target_raw,
    origin, ingested_at, label_ok."""
    origin = origin_of(F.col("qid"))
    text = F.when((origin == "import") & (F.col("question_text") == ""), F.lit(None).cast("string")).otherwise(F.col("question_text"))
    return legacy.select(
        F.col("_id").alias("store_id"),
        "qid",
        text.alias("question_text"),
        label_of(F.col("target")).alias("target"),
        F.col("target").alias("target_raw"),
        origin.alias("origin"),
        insert_time(F.col("_id")).alias("ingested_at"),
    ).withColumn("label_ok", F.col("target").isNotNull())
