"""The typed store: one-time import, batch replacement, the review feed."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F


def questions(spark):
    return spark.createDataFrame([("q1", "a", 0), ("q1", "a", 0), ("q2", None, None)],
                                 "qid string, question_text string, target int")


def test_publish_replaces_a_table_in_one_step(spark, tmp_path):
    from tactful.sources import files

    final = str(tmp_path / "training")
    first = spark.createDataFrame([(1,)], "x int")
    second = spark.createDataFrame([(2,), (3,)], "x int")
    assert [r.x for r in files.publish(spark, first, final).collect()] == [1]
    assert sorted(r.x for r in files.publish(spark, second, final).collect()) == [2, 3]
    broken = second.select(F.raise_error(F.lit("lost rows")).cast("int").alias("x"))
    with pytest.raises(Exception, match="lost rows"):
        files.publish(spark, broken, final)
    assert sorted(r.x for r in files.read_published(spark, final).collect()) == [2, 3]
