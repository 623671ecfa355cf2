"""Jobs over uploaded label files: parsing, audits, duplicates, merging and relabels."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tactful.operators import uploads
from tactful.session import materialized, work_dir
from tactful.sources import files, tables

log = logging.getLogger(__name__)

# DuckDB: the same record and field cutting with RE2 (which needs no possessive quantifiers).
DUCKDB_RECORDS = r"""
recs AS (
  SELECT file_id, path, uploaded_at, unnest(r) AS rec, generate_subscripts(r, 1) - 1 AS record_no
  FROM (SELECT *, regexp_extract_all(body, '(?:"(?:[^"]|"")*"|[^"\r\n])+') AS r FROM question_files)),
flds AS (SELECT *, regexp_extract_all(',' || rec, ',("(?:[^"]|"")*"|[^,"]*)', 1) AS fs FROM recs WHERE record_no > 0),
unq AS (SELECT file_id, path, uploaded_at, record_no,
          list_transform(fs, lambda x: nullif(CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS v
        FROM flds),
records AS (
  SELECT file_id, path, uploaded_at, record_no::INTEGER AS record_no, v[1] AS qid, v[2] AS question_text,
         v[3] AS target_raw, CASE WHEN v[3] = '1' THEN 1 WHEN v[3] = '0' THEN 0 END AS target
  FROM unq),
winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY qid ORDER BY uploaded_at DESC, file_id DESC, record_no DESC) AS k
    FROM records WHERE target IS NOT NULL AND question_text IS NOT NULL) WHERE k = 1)
"""


def load_question_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Every record of every uploaded file, with the declared three-column schema.

    Records whose label is unreadable are kept with a null target and counted
    (the count is logged).  The parsed records are materialised once, so the
    count and the caller's use share one parse.
    """
    records = materialized(uploads.parse_label_files(tables.question_files(spark, root)))
    unreadable = records.where(F.col("target").isNull()).count()
    log.warning("%d uploaded records have an unreadable label", unreadable)
    return records.select("file_id", "path", "uploaded_at", "record_no", "qid", "question_text", "target_raw", "target")


LOAD_QUESTION_UPLOADS_SQL = f"WITH {DUCKDB_RECORDS} SELECT file_id, path, uploaded_at, record_no, qid, question_text, target_raw, target FROM records"


def upload_label_audit(spark: SparkSession, root: str) -> DataFrame:
    """Records per raw label value, and whether the value is readable."""
    records = uploads.parse_label_files(tables.question_files(spark, root))
    return records.groupBy("target_raw").agg(F.count(F.lit(1)).alias("records")).withColumn(
        "readable", F.coalesce(F.col("target_raw").isin("0", "1"), F.lit(False))
    )


UPLOAD_LABEL_AUDIT_SQL = f"""WITH {DUCKDB_RECORDS}
SELECT target_raw, count(*) AS records, coalesce(target_raw IN ('0', '1'), false) AS readable FROM records GROUP BY target_raw
"""


def upload_file_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Label files uploaded more than once with identical content."""
    f = tables.question_files(spark, root)
    g = f.groupBy(F.length("body"), F.sha2("body", 256)).agg(
        F.min(F.struct("uploaded_at", "file_id")).alias("first"),
        F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.collect_list("file_id")).alias("ids"),
    ).where(F.col("copies") >= 2)
    return g.select(
        F.col("first.file_id").alias("first_file_id"),
        "copies",
        F.array_remove("ids", F.col("first.file_id")).alias("other_file_ids"),
        F.col("first.uploaded_at").alias("first_uploaded_at"),
    )


UPLOAD_FILE_DUPLICATES_SQL = """
WITH r AS (SELECT body, file_id, uploaded_at,
                  row_number() OVER (PARTITION BY body ORDER BY uploaded_at, file_id) AS k,
                  count(*) OVER (PARTITION BY body) AS copies FROM question_files)
SELECT max(file_id) FILTER (WHERE k = 1) AS first_file_id, any_value(copies) AS copies,
       coalesce(list_sort(list(file_id) FILTER (WHERE k > 1)), []) AS other_file_ids,
       max(uploaded_at) FILTER (WHERE k = 1) AS first_uploaded_at
FROM r WHERE copies >= 2 GROUP BY body
"""


def merge_question_uploads(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Upsert valid uploaded labels into the training set (latest upload wins).

    The merged set becomes the current version of the training table at
    ``target`` (by default a new one), which readers open with
    ``sources.files.read_published``; invalid upload records go to a quarantine
    table with file_id and record_no.
    """
    out = work_dir(spark, "merged-training")
    records = materialized(uploads.parse_label_files(tables.question_files(spark, root)))
    invalid = records.where(F.col("target").isNull() | F.col("question_text").isNull())
    invalid.select("file_id", "record_no", "qid", "question_text", "target_raw").write.parquet(f"{out}/quarantine")
    merged = uploads.merge_uploads(tables.questions(spark, root), records)
    return files.publish(spark, merged, target or f"{out}/training")


MERGE_QUESTION_UPLOADS_SQL = f"""WITH {DUCKDB_RECORDS}
SELECT DISTINCT qid, question_text, target, 'base' AS source, NULL::BIGINT AS file_id
FROM questions WHERE qid NOT IN (SELECT qid FROM winners)
UNION ALL
SELECT qid, question_text, target, 'upload', file_id FROM winners
"""


def upload_relabels(spark: SparkSession, root: str) -> DataFrame:
    """qids whose winning upload label differs from a label in the base table."""
    records = uploads.parse_label_files(tables.question_files(spark, root))
    winners = uploads.winning_uploads(records)
    old = (
        tables.questions(spark, root).where(F.col("target").isNotNull())
        .groupBy("qid").agg(F.array_sort(F.collect_set("target")).alias("old_targets"))
    )
    joined = winners.join(old, "qid")
    return joined.where(F.exists("old_targets", lambda t: t != F.col("target"))).select(
        "qid", "old_targets", F.col("target").alias("new_target"), "file_id"
    )


UPLOAD_RELABELS_SQL = f"""WITH {DUCKDB_RECORDS},
old AS (SELECT qid, list_sort(list(DISTINCT target)) AS old_targets FROM questions WHERE target IS NOT NULL GROUP BY qid)
SELECT w.qid, old.old_targets, w.target AS new_target, w.file_id
FROM winners w JOIN old USING (qid)
WHERE len(list_filter(old.old_targets, lambda t: t <> w.target)) > 0
"""
