"""Jobs for moderators over the live question store: what to review next, repeated spam, and overruled verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tactful.functions.timeparts import utc_day
from tactful.operators.ordered import numbered
from tactful.operators.reviews import latest_decisions
from tactful.sources import tables


def moderation_queue(spark: SparkSession, root: str) -> DataFrame:
    """The questions that the model flagged and no moderator has decided on, newest first."""
    flagged = tables.stored_questions(spark, root).where("origin = 'model' and target = 1")
    decided = tables.question_reviews(spark, root).where("decision is not null").select("store_id")
    waiting = flagged.join(decided, "store_id", "left_anti").select("store_id", "question_text", "ingested_at")
    return numbered(waiting, [F.desc("ingested_at"), F.desc("store_id")]).select("position", "store_id", "question_text", "ingested_at")


MODERATION_QUEUE_SQL = """
SELECT row_number() OVER (ORDER BY ingested_at DESC, store_id DESC) AS position, store_id, question_text, ingested_at
FROM stored_questions
WHERE origin = 'model' AND target = 1 AND store_id NOT IN (SELECT store_id FROM question_reviews WHERE decision IS NOT NULL)
"""


def store_repeated_texts(spark: SparkSession, root: str) -> DataFrame:
    """Texts stored more than once, by origin and label, so repeated spam can be cleared in one action."""
    groups = tables.stored_questions(spark, root).where("question_text is not null").groupBy("question_text", "origin", "target").agg(
        F.count(F.lit(1)).alias("rows"), F.min("ingested_at").alias("first_ingested"), F.max("ingested_at").alias("last_ingested"))
    # a text has a handful of groups, however often it is stored
    whole = groups.groupBy("question_text").agg(F.sum("rows").alias("text_rows")).where("text_rows > 1")
    return groups.join(whole, "question_text").select("question_text", "origin", "target", "rows", "text_rows", "first_ingested", "last_ingested")


STORE_REPEATED_TEXTS_SQL = """
WITH t AS (SELECT question_text, count(*) AS text_rows FROM stored_questions WHERE question_text IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
SELECT question_text, origin, target, count(*) AS rows, any_value(text_rows) AS text_rows, min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
FROM stored_questions JOIN t USING (question_text) GROUP BY question_text, origin, target
"""


def moderator_overrides(spark: SparkSession, root: str) -> DataFrame:
    """Per day of arrival, how often moderators published flagged questions or removed passed ones."""
    judged = tables.stored_questions(spark, root).where("origin = 'model' and target in (0, 1)")
    decided = judged.join(latest_decisions(tables.question_reviews(spark, root)), "store_id")
    count = lambda target, decision: F.count_if((F.col("target") == target) & (F.col("decision") == decision))
    return decided.groupBy(utc_day("ingested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("reviewed"), count(1, "remove").alias("flagged_removed"), count(1, "publish").alias("flagged_published"),
        count(0, "publish").alias("passed_published"), count(0, "remove").alias("passed_removed")).select(
        "day", "reviewed", "flagged_removed", "flagged_published", "passed_removed", "passed_published",
        ((F.col("flagged_published") + F.col("passed_removed")) / F.col("reviewed")).alias("override_rate"))


MODERATOR_OVERRIDES_SQL = """
WITH d AS (SELECT store_id, decision FROM question_reviews WHERE decision IN ('publish', 'remove')
           QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY reviewed_at DESC, review_id DESC) = 1),
     j AS (SELECT (ingested_at AT TIME ZONE 'UTC')::DATE AS day, target = 1 AS flagged, decision = 'remove' AS removed
           FROM stored_questions JOIN d USING (store_id) WHERE origin = 'model' AND target IN (0, 1))
SELECT day, count(*) AS reviewed, count(*) FILTER (flagged AND removed) AS flagged_removed, count(*) FILTER (flagged AND NOT removed) AS flagged_published,
       count(*) FILTER (NOT flagged AND removed) AS passed_removed, count(*) FILTER (NOT flagged AND NOT removed) AS passed_published,
       avg((flagged <> removed)::INT) AS override_rate
FROM j GROUP BY day
"""
