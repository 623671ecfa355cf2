"""Moderators' decisions on stored questions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DECISIONS = ("publish", "remove")


def latest_decisions(reviews: DataFrame, *more: str) -> DataFrame:
    """``store_id, decision, reviewed_at, review_id`` and columns ``more`` of each question's latest review that
    publishes or removes it."""
    latest = F.max(F.struct("reviewed_at", "review_id", "decision", *more)).alias("latest")
    return reviews.where(F.col("decision").isin(*DECISIONS)).groupBy("store_id").agg(latest).select("store_id", "latest.decision", "latest.reviewed_at", "latest.review_id", *(f"latest.{c}" for c in more))
