"""Retraining with moderators' decisions (all texts are made up)."""

from __future__ import annotations

import datetime as dt

from tactful.ml import flows
from tactful.operators import metrics
from tactful.operators.reviews import latest_decisions
from tactful.plans import training


def test_reviewed_texts_join_training_unless_tested(spark):
    day = lambda d: dt.datetime(2026, 3, d)
    stored = spark.createDataFrame([(1, "spam", "model"), (2, "spam", "model"), (3, "fine", "model"), (4, "tested", "model"), (5, "old", "import"), (6, None, "model"), (7, "", "model"), (8, "skipped", "model")],
                                   "store_id long, question_text string, origin string")
    reviews = spark.createDataFrame([(1, 1, day(1), "publish"), (2, 2, day(2), "remove"), (3, 3, day(3), "remove"), (4, 3, day(3), "publish"), (5, 4, day(1), "remove"), (6, 5, day(1), "remove"),
                                     (7, 6, day(1), "remove"), (8, 7, day(1), "remove"), (9, 8, day(1), None), (10, 99, day(1), "remove")], "review_id long, store_id long, reviewed_at timestamp, decision string")
    test = spark.createDataFrame([("q", "tested"), ("r", None)], "qid string, question_text string")
    found = flows.reviewed_training_rows(stored, latest_decisions(reviews), test)
    assert {(r["question_text"], r["target"]) for r in found.collect()} == {("spam", 1), ("fine", 0)}


def test_both_models_score_one_holdout(spark, root):
    before = training.text_model_path(spark, root)
    found = training.retrain_with_feedback(spark, root)
    assert found.columns == ["qid", "question_text", "target", "old_score", "new_score"]
    assert training.text_model_path(spark, root) == before
    assert found.groupBy("question_text").agg({"new_score": "min", "old_score": "min", "*": "count"}).count() == found.select("question_text", "new_score", "old_score").distinct().count()
    table = metrics.threshold_table(found, "target", "new_score")
    assert table.agg(metrics.roc_area(table)).first()[0] > 0.5
