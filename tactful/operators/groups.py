"""Groups of questions that belong together because they share an id or a text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tactful.session import stored


def connected_groups(links: DataFrame) -> DataFrame:
    """``id, group`` of every end of ``links`` (two columns of one type); the group is the least id that links reach.

    Each turn hangs the larger neighbours of every id under its least one, then the id itself and its smaller
    neighbours, until only stars are left, so turns grow with the logarithm of the longest chain.
    """
    a, b = links.columns
    edges = stored(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high != low").distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least")).select("high", F.least("high", "least").alias("least"))
        large = stored(both.where("low > high").join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low")).distinct())
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = stored(small.unionByName(least.select("high", F.col("least").alias("low"))).where("high != low").distinct())
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
    return edges.select(F.col("high").alias("id"), F.col("low").alias("group")).unionByName(edges.select(F.col("low").alias("id"), F.col("low").alias("group")).distinct())


def question_groups(questions: DataFrame) -> DataFrame:
    """``qid, group_qid`` of the questions that share a text with another one, directly or through a chain of others.

    A text links each of its qids to the least one only, so a text that a third of all questions have adds one link each.
    """
    held = questions.where("question_text is not null").select("qid", "question_text").distinct()
    least = stored(held.groupBy("question_text").agg(F.min("qid").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    return connected_groups(held.join(least, "question_text").select("qid", "least")).withColumnsRenamed({"id": "qid", "group": "group_qid"})
