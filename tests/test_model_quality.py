"""Quality laws of the word-vector and sentence-vector models on the largest tables:
with regParam 0.05 and at least 50 test positives they must clearly beat chance."""

from __future__ import annotations

from pyspark.sql import functions as F

from tactful.ml import flows
from tactful.operators import metrics, vectors
from tactful.plans.training import usable_sentence_vectors
from tactful.sources import tables
from tests.conftest import data_dir


def auc(predictions):
    scored = predictions.select(F.col("target").alias("label"), "score")
    t = metrics.threshold_table(scored, "label", "score", 1)
    return t.agg(metrics.roc_area(t)).first()[0]


def test_word_model_quality(spark):
    root = data_dir("sf0.1")
    dictionary = vectors.dictionary(tables.word_vectors(spark, root), 50)
    result = flows.train_word(spark, tables.questions(spark, root), dictionary, None, reg=0.05)
    assert result.predictions.where("target = 1").count() >= 50
    assert flows.nonzero_coefficients(result.model) > 0
    assert auc(result.predictions) > 0.8


def test_sentence_model_quality(spark):
    root = data_dir("sf0.1")
    result = flows.train_sentence(spark, usable_sentence_vectors(spark, root), None, reg=0.05)
    assert result.predictions.where("target = 1").count() >= 50
    assert flows.nonzero_coefficients(result.model) > 0
    assert auc(result.predictions) > 0.85
