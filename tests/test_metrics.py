"""Exact metric values on a ten-row case, and properties of the bucketed threshold table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tactful.operators import metrics
from tactful.plans import evaluation

# Ten scored rows: one score tied across classes (0.6) and one on the threshold (0.5).
POSITIVES = [0.9, 0.8, 0.6, 0.4]
NEGATIVES = [0.7, 0.6, 0.5, 0.3, 0.2, 0.1]


@pytest.fixture(scope="module")
def scored(spark):
    rows = [(1, s) for s in POSITIVES] + [(0, s) for s in NEGATIVES]
    df = spark.createDataFrame(rows, "label int, score double")
    return df.withColumn("prediction", (F.col("score") > 0.5).cast("int"))


def one(df):
    return list(df.first())


def test_confusion_and_accuracy(scored):
    assert one(metrics.confusion_counts(scored)) == [4, 2, 1, 3]
    assert one(metrics.accuracy(scored)) == pytest.approx([0.7])


def test_classification_report(scored):
    rep = {r["class"]: r for r in metrics.classification_report(scored).collect()}
    assert [rep["0"].precision, rep["0"].recall, rep["0"].f1, rep["0"].support] == pytest.approx([0.8, 0.666667, 0.727273, 6], abs=1e-6)
    assert [rep["1"].precision, rep["1"].recall, rep["1"].f1, rep["1"].support] == pytest.approx([0.6, 0.75, 0.666667, 4], abs=1e-6)
    w = rep["weighted avg"]
    assert [w.precision, w.recall, w.f1, w.support] == pytest.approx([0.72, 0.7, 0.703030, 10], abs=1e-6)


def test_running_counts(scored):
    t = metrics.threshold_table(scored, "label", "score", 1).orderBy(F.col("threshold").desc()).collect()
    assert [(r.tp, r.fp) for r in t] == [(1, 0), (2, 0), (2, 1), (3, 2), (3, 3), (4, 3), (4, 4), (4, 5), (4, 6)]
    assert [r["rank"] for r in t] == list(range(1, 10))


def test_areas(scored):
    t = metrics.threshold_table(scored, "label", "score", 1)
    roc, pr, ap = t.agg(metrics.roc_area(t), metrics.pr_area(t), metrics.average_precision(t)).first()
    assert (roc, pr, ap) == pytest.approx((0.8125, 0.792262, 0.792857), abs=1e-6)


def test_literal_forms(scored):
    hard = metrics.threshold_table(scored, "label", "prediction", 1)
    assert list(hard.agg(metrics.roc_area(hard), metrics.pr_area(hard)).first()) == pytest.approx([0.708333, 0.575], abs=1e-6)
    flipped = metrics.threshold_table(scored, "label", "score", 0)
    assert list(flipped.agg(metrics.roc_area(flipped), metrics.average_precision(flipped)).first()) == pytest.approx([0.1875, 0.481481], abs=1e-6)
    constant = metrics.threshold_table(scored.withColumn("c", F.lit(1.0)), "label", "c", 1)
    assert list(constant.agg(metrics.roc_area(constant), metrics.pr_area(constant)).first()) == pytest.approx([0.5, 0.4])


def test_many_buckets_equal_one_bucket(spark, root):
    """Forcing many range buckets gives exactly the single-bucket table."""
    scores = evaluation.stand_in_scores(spark.read.parquet(f"{root}/questions.parquet"))
    single = metrics.threshold_table(scores, rows_per_bucket=10**9).drop("rank")
    many = metrics.threshold_table(scores, max_buckets=64, rows_per_bucket=5)
    a = sorted(single.collect())
    b = sorted(many.drop("rank").collect())
    assert a == b
    ranks = [r["rank"] for r in many.orderBy(F.col("threshold").desc()).collect()]
    assert ranks == list(range(1, len(ranks) + 1))


def test_curve_area_equals_auc_and_binned_is_close(spark, root):
    roc = evaluation.roc_curve(spark, root).toPandas()
    pts = roc.sort_values("threshold", ascending=False, na_position="first")
    x, y = pts["fpr"].tolist(), pts["tpr"].tolist()
    area = sum((x[i] - x[i - 1]) * (y[i] + y[i - 1]) / 2 for i in range(1, len(x)))
    auc = evaluation.roc_auc(spark, root).first()["auc"]
    assert area == pytest.approx(auc, abs=1e-12)
    assert abs(evaluation.approx_roc_auc_binned(spark, root).first()["auc"] - auc) <= 0.01


def test_auc_is_pairwise_probability(spark, root):
    """Brute force: the chance that a positive outscores a negative, ties one half."""
    pdf = evaluation.stand_in_scores(spark.read.parquet(f"{root}/questions.parquet")).toPandas()
    pos = pdf[pdf.label == 1].score.to_numpy()
    neg = pdf[pdf.label == 0].score.to_numpy()
    import numpy as np

    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    assert evaluation.roc_auc(spark, root).first()["auc"] == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)
    assert np.isfinite(wins)


@pytest.mark.parametrize("rows_per_bucket", [10**9, 7])
def test_curve_area_of_roc_curve_is_auc(spark, root, rows_per_bucket):
    roc = evaluation.roc_curve(spark, root)
    area = metrics.curve_area(roc, "fpr", "tpr", "threshold", True, max_buckets=64, rows_per_bucket=rows_per_bucket)
    assert area.first()["area"] == pytest.approx(evaluation.roc_auc(spark, root).first()["auc"], abs=1e-12)


def test_report_with_a_class_never_predicted(spark):
    rows = spark.createDataFrame([(0, 0), (0, 0), (1, 0)], "label int, prediction int")
    rep = {r["class"]: r for r in metrics.classification_report(rows).collect()}
    assert (rep["1"].precision, rep["1"].recall, rep["1"].f1) == (0.0, 0.0, 0.0)
    assert rep["0"].recall == 1.0 and rep["macro avg"].support == 3


def test_threshold_table_with_a_dominant_score(spark):
    import random

    import pandas as pd

    rng = random.Random(5)
    rows = [(int(rng.random() < 0.3), 0.5 if i % 3 == 0 else round(rng.random(), 3)) for i in range(3000)]
    df = spark.createDataFrame(rows, "label int, score double")
    got = metrics.threshold_table(df, "label", "score", 1, max_buckets=32, rows_per_bucket=20)
    pdf = pd.DataFrame(rows, columns=["label", "score"])
    g = pdf.groupby("score").label.agg(at_pos="sum", n="size").sort_index(ascending=False)
    g["at_neg"] = g.n - g.at_pos
    g["tp"], g["fp"] = g.at_pos.cumsum(), g.at_neg.cumsum()
    want = sorted((s, int(r.tp), int(r.fp), int(r.at_pos), int(r.at_neg)) for s, r in g.iterrows())
    assert sorted((r.threshold, r.tp, r.fp, r.at_pos, r.at_neg) for r in got.collect()) == want
