"""Work folders live under the session's shared checkpoint folder."""

from __future__ import annotations

from tactful.session import checkpoint_root, materialized, work_dir


def test_work_dirs_are_under_the_checkpoint_dir(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(root.rstrip("/") + "/work/job-")


def test_materialized_keeps_rows(spark):
    df = spark.range(100).selectExpr("id", "id % 7 AS k")
    assert sorted(materialized(df).collect()) == sorted(df.collect())
