"""Training flows on a purpose-made corpus: the models learn, reload identically,
and their scores are the logistic function of their own coefficients."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tactful.ml import flows
from tactful.operators import metrics
from tactful.plans import training

FILLER = ["tea", "sky", "blue", "why", "how", "cat", "road", "book", "rain", "song", "map", "lamp"]


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up questions: abrasive ones carry 'clown' or 'fool', sincere ones 'please'."""
    rng = random.Random(7)
    rows = []
    for i in range(600):
        label = 1 if i % 3 == 0 else 0
        words = rng.sample(FILLER, 5) + [rng.choice(["clown", "fool"]) if label else "please"]
        rng.shuffle(words)
        rows.append((hashlib.md5(str(i).encode()).hexdigest()[:20], " ".join(words) + "?", label))
    return spark.createDataFrame(rows, "qid string, question_text string, target int")


@pytest.fixture(scope="module")
def dictionary(spark):
    rng = np.random.default_rng(3)
    vocab = FILLER + ["clown", "fool", "please", "?"]
    rows = []
    for t in vocab:
        v = rng.normal(0, 0.1, 8)
        v[0] = 1.0 if t in ("clown", "fool") else (-1.0 if t == "please" else 0.0)
        rows.append((t, [float(x) for x in v]))
    return spark.createDataFrame(rows, "token string, vector array<double>")


def auc_of(predictions):
    scored = predictions.select(F.col("target").alias("label"), "score")
    t = metrics.threshold_table(scored, "label", "score", 1)
    return t.agg(metrics.roc_area(t)).first()[0]


def test_hashed_text_learns_and_reloads(spark, corpus, tmp_path):
    result = flows.train_hashed_text(spark, corpus, str(tmp_path), reg=0.05)
    assert flows.nonzero_coefficients(result.model) > 0
    assert auc_of(result.predictions) > 0.9
    assert result.path.endswith("-text-model")
    reloaded = PipelineModel.load(result.path)
    _, test = flows.keyed_train_test(flows.labelled_rows(corpus))
    a = flows.score(result.model, test, ["qid"]).orderBy("qid").collect()
    b = flows.score(reloaded, test, ["qid"]).orderBy("qid").collect()
    assert a == b
    report = {r["class"] for r in result.metrics["classification_report"].collect()}
    assert report == {"0", "1", "macro avg", "weighted avg"}


def test_heavy_penalty_can_learn_nothing(spark, corpus):
    result = flows.train_hashed_text(spark, corpus, None, reg=5.0)
    assert flows.nonzero_coefficients(result.model) == 0


def test_word_model_learns_and_saves_its_vectors(spark, corpus, dictionary, tmp_path):
    result = flows.train_word(spark, corpus, dictionary, str(tmp_path), reg=0.05, dim=8)
    assert flows.nonzero_coefficients(result.model) > 0
    assert auc_of(result.predictions) > 0.9
    reloaded = PipelineModel.load(result.path)
    assert reloaded.stages[2].dictionary.count() == dictionary.count()
    train, test = flows.stratified_train_test(flows.labelled_rows(corpus))
    assert train.join(test, "qid").count() == 0
    a = flows.score(result.model, test, ["qid"]).orderBy("qid").collect()
    b = flows.score(reloaded, test, ["qid"]).orderBy("qid").collect()
    assert a == b


def test_wrong_labels_are_doubted_by_models_that_never_saw_them(spark, corpus):
    """Ten labels are turned round on purpose; each fold's scores come from a model fitted on the other folds only."""
    wrong = [r["qid"] for r in corpus.orderBy("qid").limit(10).collect()]
    rows = corpus.withColumn("target", F.when(F.col("qid").isin(wrong), 1 - F.col("target")).otherwise(F.col("target")))
    rows = rows.withColumn("fold", F.conv(F.substring("qid", 1, 2), 16, 10).cast("int") % 3)
    found = flows.score_unseen(rows).withColumn("doubt", F.abs(F.col("target") - F.col("score")))
    assert found.columns == ["qid", "question_text", "target", "fold", "score", "doubt"] and found.count() == 600
    assert {r["qid"] for r in found.orderBy(F.desc("doubt")).limit(10).collect()} == set(wrong)
    held_back = flows.score_unseen(rows.withColumn("target", F.when(F.col("fold") == 0, 0).otherwise(F.col("target"))))
    own = lambda df: {r["qid"]: r["score"] for r in df.where("fold = 0").collect()}
    assert own(held_back) == pytest.approx(own(found), abs=1e-9)


def test_hashed_encoder_flow_reloads(spark, corpus, tmp_path):
    result = flows.train_hashed_encoder(spark, corpus, str(tmp_path), reg=0.05)
    reloaded = PipelineModel.load(result.path)
    _, test = flows.keyed_train_test(flows.labelled_rows(corpus))
    assert flows.score(result.model, test, ["qid"]).orderBy("qid").collect() == \
        flows.score(reloaded, test, ["qid"]).orderBy("qid").collect()


def test_scores_are_sigmoid_of_coefficients(spark, corpus):
    result = flows.train_hashed_encoder(spark, corpus, None, reg=0.01)
    lr = flows.lr_stage(result.model)
    feats = result.model.transform(corpus).select(vector_to_array("features").alias("x"),
                                                  vector_to_array("probability")[1].alias("p")).collect()
    w, b = lr.coefficients.toArray(), lr.intercept
    for r in feats[:50]:
        assert r.p == pytest.approx(1 / (1 + np.exp(-(np.dot(w, np.array(r.x)) + b))), abs=1e-9)


def test_heavy_penalty_intercept_is_log_odds(spark, corpus):
    rows = flows.labelled_rows(corpus)
    data = flows.hashed_text_stages()
    from pyspark.ml import Pipeline

    model = Pipeline(stages=[*data, flows.logistic_regression(100.0, False, max_iter=50)]).fit(rows)
    share = rows.where("target = 1").count() / rows.count()
    assert flows.lr_stage(model).intercept == pytest.approx(np.log(share / (1 - share)), abs=1e-3)


def test_legacy_pooling_pipeline_reloads(spark, corpus, dictionary, tmp_path):
    result = flows.train_word(spark, corpus, dictionary, str(tmp_path), reg=0.05, dim=8, pooling="legacy")
    reloaded = PipelineModel.load(result.path)
    assert reloaded.stages[2].getOrDefault("mode") == "legacy"
    _, test = flows.stratified_train_test(flows.labelled_rows(corpus))
    assert flows.score(result.model, test, ["qid"]).orderBy("qid").collect() == \
        flows.score(reloaded, test, ["qid"]).orderBy("qid").collect()


def test_comparing_two_models_makes_no_reports(spark, tmp_path, monkeypatch):
    """Both models score every test row of a made-up table, and only those."""
    rows = [(f"q{i}", f"{'bad' if i % 5 == 0 else 'good'} word{i % 7}", int(i % 5 == 0)) for i in range(300)]
    questions = spark.createDataFrame(rows, "qid string, question_text string, target int")
    questions.write.parquet(str(tmp_path / "questions.parquet"))
    words = [(w, [float(w == "bad")] * 50) for w in ("bad", "good")]
    spark.createDataFrame(words, "token string, vector array<float>").write.parquet(str(tmp_path / "word_vectors.parquet"))
    monkeypatch.setattr(flows, "evaluate", lambda *_: pytest.fail("a report that nobody reads"))
    _, test = flows.keyed_train_test(flows.labelled_rows(questions))
    found = training.model_agreement(spark, str(tmp_path)).collect()
    assert sum(r["rows"] for r in found) == test.count() > 0


def test_a_fit_makes_its_features_once(spark, corpus):
    """Every training text is tokenized once, although the regression reads its features several times."""
    read = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            read.add(part.num_rows)
            yield part

    rows = flows.labelled_rows(corpus)
    model = flows.fit(flows.hashed_text_stages(), rows.mapInArrow(counted, rows.schema), 0.05, False)
    assert flows.nonzero_coefficients(model) > 0
    assert read.value == 600
