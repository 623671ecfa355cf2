"""Parsing of uploaded label files (CSV bodies held in a column) and label merging.

A body is a header line, then records ``qid,question_text,target``.  Quoted
fields may hold commas, line breaks and doubled quotes; records end at LF or
CRLF outside quotes.  Records and fields are cut with two Java regular
expressions inside the JVM, so a file of any size is one row's work and files
spread over all tasks:

* a record is one or more of: a quoted section, or a run of characters that are
  neither quotes nor line ends;
* a field is what follows a comma (a comma is put in front of the record), either
  a quoted section or a run without commas and quotes.

Possessive quantifiers keep the matcher from backtracking into long texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One CSV record: quoted sections and runs of anything but quotes and line ends.
RECORD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^"\r\n]++)++'
# One field, preceded by its comma: a quoted section or a run without commas or quotes.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,"]*+)'
COLUMNS = ("qid", "question_text", "target_raw")


def _unquote(field):
    inner = F.regexp_replace(F.expr("substring(_f, 2, length(_f) - 2)"), '""', '"')
    value = F.when(field.startswith('"'), inner).otherwise(field)
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)


def parse_label_files(files: DataFrame, body: str = "body") -> DataFrame:
    """One row per record of every file: the file's other columns, record_no
    (1 for the first record after the header), qid, question_text, target_raw,
    and target (0 or 1 when target_raw is exactly '0' or '1', else null).

    Field text is exact: enclosing quotes removed, doubled quotes undone, no
    trimming; an empty field is null.
    """
    keep = [c for c in files.columns if c != body]
    records = files.select(*keep, F.posexplode(F.regexp_extract_all(F.col(body), F.lit(RECORD_PATTERN), 0)).alias("record_no", "_rec"))
    records = records.where(F.col("record_no") > 0)
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.col("_rec")), F.lit(FIELD_PATTERN), 1)
    out = records.withColumn("_fields", fields)
    for i, name in enumerate(COLUMNS):
        out = out.withColumn("_f", F.get(F.col("_fields"), i)).withColumn(name, _unquote(F.col("_f")))
    raw = F.col("target_raw")
    return out.select(
        *keep, F.col("record_no").cast("int").alias("record_no"), *COLUMNS,
        F.when(raw == "1", F.lit(1)).when(raw == "0", F.lit(0)).alias("target"),
    )


def valid_records(records: DataFrame) -> DataFrame:
    """Records that can change training data: label 0 or 1 and a text."""
    return records.where(F.col("target").isNotNull() & F.col("question_text").isNotNull())


def winning_uploads(records: DataFrame) -> DataFrame:
    """Per qid, the valid record with the latest uploaded_at, then larger file_id,
    then larger record_no: qid, question_text, target, file_id, uploaded_at.

    ``max`` over a struct is an ordinary partial aggregate, so a qid uploaded
    many times is reduced map-side before the shuffle.
    """
    best = valid_records(records).groupBy("qid").agg(
        F.max(F.struct("uploaded_at", "file_id", "record_no", "question_text", "target")).alias("w")
    )
    return best.select("qid", "w.question_text", "w.target", "w.file_id", "w.uploaded_at")


def merge_uploads(base: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert valid uploaded labels into the training rows by qid.

    A qid with valid upload records keeps only its winning record (source
    'upload'); every other qid keeps its distinct base rows (source 'base').
    The result does not depend on the order in which files are applied.
    """
    winners = winning_uploads(records)
    kept = base.select("qid", "question_text", "target").distinct().join(winners.select("qid"), "qid", "left_anti")
    return kept.select(
        "qid", "question_text", "target", F.lit("base").alias("source"), F.lit(None).cast("bigint").alias("file_id")
    ).unionByName(
        winners.select("qid", "question_text", "target", F.lit("upload").alias("source"), "file_id")
    )
