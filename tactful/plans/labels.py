"""Label statistics, class weights, keyed splits and samples of the labelled questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tactful.functions.keyed import keyed_uniform
from tactful.operators import sampling
from tactful.operators.groups import question_groups
from tactful.sources import tables

# u(seed, key) in DuckDB, used by the statements below.
DUCKDB_U = "(('0x' || substr(md5('{seed}:' || {key}), 1, 8))::BIGINT / 4294967296.0)"


def class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per class as the weighting step sees them; the null class shows 0."""
    return sampling.class_counts(tables.questions(spark, root), "target").select("target", "n")


CLASS_COUNTS_SQL = "SELECT target, count(target) AS n FROM questions GROUP BY target"


def class_ratio(spark: SparkSession, root: str) -> DataFrame:
    """The positive share of the labelled questions, every row counting in the total."""
    return sampling.class_ratio(tables.questions(spark, root), "target")


CLASS_RATIO_SQL = """
SELECT count(*) FILTER (WHERE target = 1) AS positives, count(*) AS total,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE target = 1))::DOUBLE / count(*) END AS ratio
FROM questions
"""


def add_class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Every question weighted so positives and all other rows carry equal total weight."""
    q = tables.questions(spark, root)
    return sampling.add_class_weights(q, "target").select("qid", "question_text", "target", "weight")


ADD_CLASS_WEIGHTS_SQL = """
WITH r AS (SELECT (count(*) FILTER (WHERE target = 1))::DOUBLE / count(*) AS r FROM questions)
SELECT qid, question_text, target, CASE WHEN target = 1 THEN 1 - r.r ELSE r.r END AS weight
FROM questions, r
"""


def strata_fractions(spark: SparkSession, root: str) -> DataFrame:
    """The label classes to sample, each with fraction 0.8."""
    return sampling.strata_fractions(tables.questions(spark, root), "target", 0.8)


STRATA_FRACTIONS_SQL = "SELECT DISTINCT target, 0.8::DOUBLE AS fraction FROM questions WHERE target IS NOT NULL"


def keyed_random_split(spark: SparkSession, root: str) -> DataFrame:
    """80/20 train/test split by u(100, qid)."""
    q = tables.questions(spark, root)
    return sampling.keyed_split(q, "qid", 100, 0.8).select("qid", "question_text", "target", "u", "split")


KEYED_RANDOM_SPLIT_SQL = f"""
SELECT qid, question_text, target, {DUCKDB_U.format(seed=100, key='qid')} AS u,
       CASE WHEN {DUCKDB_U.format(seed=100, key='qid')} >= 0.8 THEN 'test' ELSE 'train' END AS split
FROM questions
"""


def stratified_keyed_sample(spark: SparkSession, root: str) -> DataFrame:
    """Class-by-class sample keeping rows with u(42, qid) below the class's fraction."""
    q = tables.questions(spark, root)
    fractions = sampling.strata_fractions(q, "target", 0.8)
    return sampling.stratified_keyed_sample(q, fractions, "target", "qid", 42).select("qid", "question_text", "target")


STRATIFIED_KEYED_SAMPLE_SQL = f"""
SELECT qid, question_text, target FROM questions
WHERE target IS NOT NULL AND {DUCKDB_U.format(seed=42, key='qid')} < 0.8
"""


def holdout_rows(spark: SparkSession, root: str) -> DataFrame:
    """Labelled rows whose qid is absent from the stratified training sample."""
    q = tables.questions(spark, root)
    labelled = q.where(F.col("target").isNotNull())
    sample = sampling.stratified_keyed_sample(q, sampling.strata_fractions(q, "target", 0.8), "target", "qid", 42)
    return sampling.holdout(labelled, sample, "qid").select("qid", "question_text", "target")


HOLDOUT_ROWS_SQL = f"""
SELECT qid, question_text, target FROM questions
WHERE target IS NOT NULL AND qid NOT IN (
  SELECT qid FROM questions WHERE target IS NOT NULL AND {DUCKDB_U.format(seed=42, key='qid')} < 0.8)
"""


def capped_training_rows(spark: SparkSession, root: str, n: int = 100_000) -> DataFrame:
    """The first ``n`` labelled rows ordered by qid, text and label (nulls first)."""
    q = tables.questions(spark, root)
    order = [F.col("qid").asc(), F.col("question_text").asc_nulls_first(), F.col("target").asc_nulls_first()]
    return sampling.cap_rows(q, n, order, lead="qid").select("rn", "qid", "question_text", "target")


CAPPED_TRAINING_ROWS_SQL = """
SELECT rn::INTEGER AS rn, qid, question_text, target FROM (
  SELECT row_number() OVER (ORDER BY qid, question_text NULLS FIRST, target NULLS FIRST) AS rn, *
  FROM questions) WHERE rn <= 100000
"""


def split_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per (split, class) of the keyed 80/20 split."""
    q = sampling.keyed_split(tables.questions(spark, root), "qid", 100, 0.8)
    return q.groupBy("split", "target").agg(F.count(F.lit(1)).alias("n"))


SPLIT_CLASS_COUNTS_SQL = f"""
SELECT CASE WHEN {DUCKDB_U.format(seed=100, key='qid')} >= 0.8 THEN 'test' ELSE 'train' END AS split,
       target, count(*) AS n
FROM questions GROUP BY ALL
"""


def split_leakage_report(spark: SparkSession, root: str) -> DataFrame:
    """Texts present on both sides of the keyed split, with whether their labels agree."""
    q = sampling.keyed_split(tables.questions(spark, root), "qid", 100, 0.8).where(F.col("question_text").isNotNull())
    is_train = F.col("split") == "train"
    grouped = q.groupBy("question_text").agg(
        F.count_if(is_train).alias("train_rows"),
        F.count_if(~is_train).alias("test_rows"),
        F.count_distinct(F.when(is_train, F.col("qid"))).alias("train_qids"),
        F.count_distinct(F.when(~is_train, F.col("qid"))).alias("test_qids"),
        (F.count_distinct("target") <= 1).alias("labels_agree"),
    )
    return grouped.where((F.col("train_rows") > 0) & (F.col("test_rows") > 0))


SPLIT_LEAKAGE_REPORT_SQL = f"""
WITH s AS (
  SELECT *, {DUCKDB_U.format(seed=100, key='qid')} < 0.8 AS is_train FROM questions WHERE question_text IS NOT NULL)
SELECT question_text,
       count(*) FILTER (WHERE is_train) AS train_rows,
       count(*) FILTER (WHERE NOT is_train) AS test_rows,
       count(DISTINCT qid) FILTER (WHERE is_train) AS train_qids,
       count(DISTINCT qid) FILTER (WHERE NOT is_train) AS test_qids,
       count(DISTINCT target) <= 1 AS labels_agree
FROM s GROUP BY question_text
HAVING count(*) FILTER (WHERE is_train) > 0 AND count(*) FILTER (WHERE NOT is_train) > 0
"""


def leak_free_split(spark: SparkSession, root: str) -> DataFrame:
    """80/20 train/test split in which questions that share a qid or a text, or a chain of these, stay together."""
    rows = tables.questions(spark, root).select("qid", "question_text", "target").distinct()
    grouped = rows.join(question_groups(rows), "qid", "left").withColumn("group_qid", F.coalesce("group_qid", "qid"))
    split = F.when(keyed_uniform(100, "group_qid") >= 0.8, "test").otherwise("train")
    return grouped.select("qid", "question_text", "target", "group_qid", split.alias("split"))


LEAK_FREE_SPLIT_SQL = f"""
WITH RECURSIVE r AS (SELECT DISTINCT qid, question_text, target FROM questions),
links AS (SELECT DISTINCT a.qid AS a, b.qid AS b FROM r a JOIN r b USING (question_text) WHERE a.qid <> b.qid),
reached AS (SELECT a, b FROM links UNION SELECT reached.a, links.b FROM reached JOIN links ON reached.b = links.a),
g AS (SELECT a AS qid, min(b) AS least FROM reached GROUP BY a),
s AS (SELECT r.*, least(r.qid, coalesce(g.least, r.qid)) AS group_qid FROM r LEFT JOIN g USING (qid))
SELECT qid, question_text, target, group_qid, CASE WHEN {DUCKDB_U.format(seed=100, key="group_qid")} >= 0.8 THEN 'test' ELSE 'train' END AS split FROM s
"""
