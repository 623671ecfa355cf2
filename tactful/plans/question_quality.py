"""Profiles and checks of the labelled questions before training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tactful.functions import text as tx
from tactful.operators import quality
from tactful.session import work_dir
from tactful.sources import tables

# DuckDB: Unicode white space, as the Spark jobs define it.
DUCKDB_WS = r"[\t\n\x0b\f\r\x{85}\p{Z}]"


def question_length_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per label value: rows, null and blank texts, length range and mean, multi-line texts."""
    q = tables.questions(spark, root)
    t = F.col("question_text")
    n = tx.char_length(t)
    return q.groupBy("target").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(t.isNull()).alias("null_texts"),
        F.count_if(tx.is_blank(t)).alias("blank_texts"),
        F.min(n).cast("bigint").alias("min_chars"),
        F.max(n).cast("bigint").alias("max_chars"),
        F.avg(n).alias("mean_chars"),
        F.count_if(F.instr(t, "\n") > 0).alias("multi_line"),
    )


QUESTION_LENGTH_PROFILE_SQL = f"""
SELECT target, count(*) AS rows, count(*) FILTER (WHERE question_text IS NULL) AS null_texts,
       count(*) FILTER (WHERE regexp_full_match(question_text, '{DUCKDB_WS}*')) AS blank_texts,
       min(length(question_text))::BIGINT AS min_chars, max(length(question_text))::BIGINT AS max_chars,
       avg(length(question_text)) AS mean_chars,
       count(*) FILTER (WHERE contains(question_text, chr(10))) AS multi_line
FROM questions GROUP BY target
"""


def approx_length_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of text length per class.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across tasks, so no group is ever sorted in one place; with the default
    accuracy the rank error is at most 1/10,000 of the group size.
    """
    ps = [0.5, 0.9, 0.99]
    q = tables.questions(spark, root).where(F.col("target").isin(0, 1) & F.col("question_text").isNotNull())
    agg = q.groupBy("target").agg(F.percentile_approx(tx.char_length("question_text"), ps, accuracy).alias("v"))
    return agg.select(
        "target", F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"), F.col("v").alias("chars")))
    ).select("target", F.col("p").cast("double"), F.col("chars").cast("bigint"))


def duplicate_question_texts(spark: SparkSession, root: str) -> DataFrame:
    """Texts shared by several qids after NFC, white-space and case normalisation."""
    q = tables.questions(spark, root).where(F.col("question_text").isNotNull() & ~tx.is_blank("question_text"))
    keyed = q.withColumn("norm_text", quality.normalised_text("question_text"))
    out = keyed.groupBy("norm_text").agg(
        F.count_distinct("qid").alias("qids"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("target") == 1).alias("positives"),
        F.count_if(F.col("target") == 0).alias("negatives"),
    )
    return out.where(F.col("qids") >= 2).withColumn(
        "labels_conflict", (F.col("positives") > 0) & (F.col("negatives") > 0)
    )


DUPLICATE_QUESTION_TEXTS_SQL = f"""
WITH k AS (
  SELECT *, lower(trim(regexp_replace(nfc_normalize(question_text), '{DUCKDB_WS}+', ' ', 'g'))) AS norm_text
  FROM questions
  WHERE question_text IS NOT NULL AND NOT regexp_full_match(question_text, '{DUCKDB_WS}*'))
SELECT norm_text, count(DISTINCT qid) AS qids, count(*) AS rows,
       count(*) FILTER (WHERE target = 1) AS positives, count(*) FILTER (WHERE target = 0) AS negatives,
       count(*) FILTER (WHERE target = 1) > 0 AND count(*) FILTER (WHERE target = 0) > 0 AS labels_conflict
FROM k GROUP BY norm_text HAVING count(DISTINCT qid) >= 2
"""


def conflicting_qids(spark: SparkSession, root: str) -> DataFrame:
    """qids carrying more than one distinct (text, label) row."""
    per_qid = quality.qid_pair_counts(tables.questions(spark, root))
    return per_qid.where(F.col("pairs") > 1).select("qid", "rows", "texts", "labels")


CONFLICTING_QIDS_SQL = """
SELECT qid, count(*) AS rows,
       count(DISTINCT question_text) + max(CASE WHEN question_text IS NULL THEN 1 ELSE 0 END) AS texts,
       count(DISTINCT target) + max(CASE WHEN target IS NULL THEN 1 ELSE 0 END) AS labels
FROM questions GROUP BY qid
HAVING count(DISTINCT (question_text, target)) > 1
"""


def text_normalisation_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw texts that become the same text under canonical composition (NFC).

    Rows are first reduced to distinct texts, so the Python NFC helper sees each
    text once.
    """
    q = tables.questions(spark, root).where(F.col("question_text").isNotNull())
    per_text = q.groupBy("question_text").agg(F.count(F.lit(1)).alias("rows"))
    forms = per_text.withColumn("nfc_text", tx.nfc(F.col("question_text")))
    out = forms.groupBy("nfc_text").agg(F.count(F.lit(1)).alias("forms"), F.sum("rows").cast("bigint").alias("rows"))
    return out.where(F.col("forms") >= 2)


TEXT_NORMALISATION_COLLISIONS_SQL = """
SELECT nfc_normalize(question_text) AS nfc_text, count(DISTINCT question_text) AS forms, count(*) AS rows
FROM questions WHERE question_text IS NOT NULL
GROUP BY nfc_text HAVING count(DISTINCT question_text) >= 2
"""


def validate_training_questions(spark: SparkSession, root: str) -> DataFrame:
    """Mark each distinct labelled row clean or rejected; write the clean training
    table and the quarantine table, and return both read back.

    Both tables come from one pass: the report is written once, partitioned by
    ``status``, so ``<out>/status=training`` is the training table and
    ``<out>/status=quarantine`` the quarantine table.
    """
    report = quality.validate_questions(tables.questions(spark, root))
    out = work_dir(spark, "validated-questions")
    status = F.when(F.col("reason").isNull(), "training").otherwise("quarantine")
    report.withColumn("status", status).write.partitionBy("status").parquet(out)
    return spark.read.parquet(out).select(*quality.QUESTION_KEY, "copies", "reason")


VALIDATE_TRAINING_QUESTIONS_SQL = f"""
WITH d AS (SELECT qid, question_text, target, count(*) AS copies FROM questions GROUP BY ALL),
v AS (SELECT qid, count(*) AS variants FROM d GROUP BY qid)
SELECT d.qid, question_text, target, copies,
  CASE WHEN target IS NULL THEN 'null_label'
       WHEN target NOT IN (0, 1) THEN 'bad_label'
       WHEN question_text IS NULL THEN 'null_text'
       WHEN regexp_full_match(question_text, '{DUCKDB_WS}*') THEN 'blank_text'
       WHEN variants > 1 THEN 'conflicting_qid' END AS reason
FROM d JOIN v USING (qid)
"""
