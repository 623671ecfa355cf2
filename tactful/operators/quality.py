"""Checks on labelled questions: duplicates, conflicts, Unicode forms, validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tactful.functions import text as tx
from tactful.session import materialized

QUESTION_KEY = ["qid", "question_text", "target"]


def count_distinct_with_null(col: str):
    """Distinct values of a column where null counts as one more value."""
    return F.count_distinct(col) + F.max(F.col(col).isNull().cast("int"))


def normalised_text(col: str = "question_text"):
    """NFC form, white space runs collapsed and trimmed, then lower-cased."""
    return F.lower(tx.collapse_spaces(tx.nfc(F.col(col))))


def qid_pair_counts(df: DataFrame) -> DataFrame:
    """Per qid: rows, distinct (text, label) pairs, distinct texts and labels (null counting)."""
    return df.groupBy("qid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("question_text", "target")).alias("pairs"),
        count_distinct_with_null("question_text").alias("texts"),
        count_distinct_with_null("target").alias("labels"),
    )


def validate_questions(df: DataFrame) -> DataFrame:
    """One row per distinct (qid, question_text, target) with its copies and a reject reason.

    Reasons, the first that applies: null_label, bad_label, null_text,
    blank_text, conflicting_qid; null means the row is clean.  Conflicts are
    found by a per-qid aggregate, written once and joined back, so that adaptive
    skew handling can split a qid with many rows across tasks.
    """
    distinct_rows = df.groupBy(*QUESTION_KEY).agg(F.count(F.lit(1)).alias("copies"))
    per_qid = materialized(distinct_rows.groupBy("qid").agg(F.count(F.lit(1)).alias("_variants")))
    y, t = F.col("target"), F.col("question_text")
    reason = (
        F.when(y.isNull(), "null_label")
        .when(~y.isin(0, 1), "bad_label")
        .when(t.isNull(), "null_text")
        .when(tx.is_blank(t), "blank_text")
        .when(F.col("_variants") > 1, "conflicting_qid")
    )
    return distinct_rows.join(per_qid, "qid").select(*QUESTION_KEY, "copies", reason.alias("reason"))
