"""Training jobs: the hashed-text, sentence-vector, hashed-encoder and word-vector
classifiers, plus regularisation checks.  Each training job saves its whole
pipeline under ``<work>/<yyyyMMddHHmmss>-<kind>-model`` with its evaluation
tables beside it, and returns the test predictions."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tactful.functions.keyed import keyed_hash
from tactful.ml import flows, scoring
from tactful.operators import metrics, vectors
from tactful.operators.reviews import latest_decisions
from tactful.plans import uploads
from tactful.plans.labels import leak_free_split
from tactful.plans.vocabulary import SENTENCE_DIM, WORD_DIM, word_vector_check
from tactful.session import materialized, work_dir
from tactful.sources import tables

log = logging.getLogger(__name__)

_saved_text_models: dict[tuple[str, str, float], str] = {}


def usable_sentence_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Labelled (qid, target) rows whose qid has exactly one usable 64-value vector."""
    q = tables.questions(spark, root).where(F.col("target").isin(0, 1)).select("qid", "target").distinct()
    status = vectors.sentence_vector_status(tables.question_vectors(spark, root), SENTENCE_DIM)
    return q.join(status.where(F.col("status") == "ok").select("qid", "features"), "qid")


def hashed_text_training(spark: SparkSession, root: str, reg: float = flows.LIGHT_REG) -> flows.TrainedModel:
    """Train, evaluate and save the hashed-text model; remembers the saved folder."""
    result = flows.train_hashed_text(spark, tables.questions(spark, root), work_dir(spark, "models"), reg)
    _saved_text_models[(spark.sparkContext.applicationId, root, reg)] = result.path
    return result


def text_model_path(spark: SparkSession, root: str, reg: float = flows.LIGHT_REG) -> str:
    """Folder of a hashed-text model trained on ``root`` in this application (trained once)."""
    key = (spark.sparkContext.applicationId, root, reg)
    if key not in _saved_text_models:
        hashed_text_training(spark, root, reg)
    return _saved_text_models[key]


def train_hashed_text_model(spark: SparkSession, root: str) -> DataFrame:
    """Test-row predictions of the weighted hashed-text model (regParam 0.05)."""
    return hashed_text_training(spark, root).predictions


def hashed_text_report(spark: SparkSession, root: str) -> DataFrame:
    """The test classification report of the hashed-text model."""
    return hashed_text_training(spark, root).metrics["classification_report"]


def train_sentence_model(spark: SparkSession, root: str, reg: float = flows.DEFAULT_REG) -> DataFrame:
    """Test-row predictions of the weighted sentence-vector model (default settings: 10 iterations, regParam 0.3, elasticNetParam 0.8)."""
    result = flows.train_sentence(spark, usable_sentence_vectors(spark, root), work_dir(spark, "models"), reg)
    return result.predictions


def train_sentence_model_hashed_encoder(spark: SparkSession, root: str, reg: float = flows.DEFAULT_REG) -> DataFrame:
    """Test-row predictions of the sentence flow run with the keyed-hash encoder."""
    return flows.train_hashed_encoder(spark, tables.questions(spark, root), work_dir(spark, "models"), reg).predictions


def train_learned_encoder_model(spark: SparkSession, root: str, reg: float = 0.05) -> DataFrame:
    """Test-row predictions of the sentence flow run with an encoder learned from the training texts."""
    return flows.train_learned_encoder(spark, tables.questions(spark, root), work_dir(spark, "models"), reg).predictions


def train_word_model(spark: SparkSession, root: str, reg: float = flows.DEFAULT_REG) -> DataFrame:
    """Test-row predictions of the unweighted mean-word-vector model.

    Problems in the word-vector table (malformed or repeated tokens) are counted
    and reported before any vector lookup.
    """
    problems = word_vector_check(spark, root).groupBy("problem").count().collect()
    if problems:
        log.warning("word-vector table problems before lookup: %s",
                    ", ".join(f"{r['problem']}={r['count']}" for r in problems))
    dictionary = materialized(vectors.dictionary(tables.word_vectors(spark, root), WORD_DIM))
    return flows.train_word(spark, tables.questions(spark, root), dictionary, work_dir(spark, "models"), reg).predictions


MODEL_SUMMARY = T.StructType([
    T.StructField("features", T.StringType()),
    T.StructField("weighted", T.BooleanType()),
    T.StructField("reg_param", T.DoubleType()),
    T.StructField("elastic_net_param", T.DoubleType()),
    T.StructField("max_iter", T.IntegerType()),
    T.StructField("iterations", T.IntegerType()),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("nonzero_coefficients", T.IntegerType()),
    T.StructField("num_coefficients", T.IntegerType()),
    T.StructField("learned", T.BooleanType()),
])


def _summary_row(features: str, weighted: bool, model) -> tuple:
    lr = flows.lr_stage(model)
    nnz = int(lr.coefficients.numNonzeros())
    return (features, weighted, float(lr.getOrDefault("regParam")), float(lr.getOrDefault("elasticNetParam")),
            int(lr.getOrDefault("maxIter")), int(lr.summary.totalIterations) if lr.hasSummary else None,
            float(lr.intercept), nnz, int(lr.numFeatures), nnz > 0)


def fit_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Fit elastic-net LR on the sentence vectors with the default settings
    (10 iterations, regParam 0.3, elasticNetParam 0.8), weighted and unweighted;
    one summary row per fitted model."""
    rows = usable_sentence_vectors(spark, root).select(
        "qid", "target", array_to_vector("features").alias("features"), F.col("target").cast("double").alias("label")
    )
    train, _ = flows.keyed_train_test(rows)
    out = []
    for weighted in (True, False):
        data = flows.with_training_weights(train) if weighted else train
        model = Pipeline(stages=[flows.logistic_regression(flows.DEFAULT_REG, weighted)]).fit(data)
        out.append(_summary_row("sentence_vectors", weighted, model))
    return spark.createDataFrame(out, MODEL_SUMMARY)


def model_sparsity_check(spark: SparkSession, root: str) -> DataFrame:
    """Non-zero coefficients of weighted models at the default penalty (0.3) and a light
    one (0.05), for hashed-text features and for sentence vectors."""
    text_train, _ = flows.keyed_train_test(flows.labelled_rows(tables.questions(spark, root)))
    text_feats = Pipeline(stages=flows.hashed_text_stages()).fit(text_train).transform(text_train)
    sent = usable_sentence_vectors(spark, root).select(
        "qid", "target", array_to_vector("features").alias("features"), F.col("target").cast("double").alias("label")
    )
    sent_train, _ = flows.keyed_train_test(sent)
    out = []
    for name, data in (("hashed_text", text_feats), ("sentence_vectors", sent_train)):
        weighted = flows.with_training_weights(data).persist()
        for reg in (flows.DEFAULT_REG, flows.LIGHT_REG):
            model = Pipeline(stages=[flows.logistic_regression(reg, True)]).fit(weighted)
            out.append(_summary_row(name, True, model))
        weighted.unpersist()
    return spark.createDataFrame(out, MODEL_SUMMARY)


def tune_regularization(spark: SparkSession, root: str, grid: tuple[float, ...] = (0.3, 0.1, 0.05, 0.02, 0.01)) -> DataFrame:
    """Holdout ROC AUC of the weighted hashed-text model for each regParam of ``grid``.

    Features are computed once and persisted; the model is refitted once per
    grid value and scored in the cluster.  ``chosen`` marks the best value
    (ties: the larger penalty).
    """
    train, test = flows.keyed_train_test(flows.labelled_rows(tables.questions(spark, root)))
    featurizer = Pipeline(stages=flows.hashed_text_stages()).fit(train)
    train_f = flows.with_training_weights(featurizer.transform(train)).persist()
    test_f = featurizer.transform(test).persist()
    results = []
    for reg in grid:
        lr = flows.logistic_regression(reg, True).fit(train_f)
        scored = lr.transform(test_f).select(F.col("target").alias("label"), vector_to_array("probability")[1].alias("score"))
        table = metrics.threshold_table(scored, "label", "score", 1)
        auc = table.agg(metrics.roc_area(table).alias("auc")).first()["auc"]
        results.append((float(reg), auc, int(lr.coefficients.numNonzeros())))
    train_f.unpersist()
    test_f.unpersist()
    best = max(results, key=lambda r: (r[1] if r[1] is not None else -1.0, r[0]))
    schema = "reg_param double, roc_auc double, nonzero_coefficients int, chosen boolean"
    return spark.createDataFrame([(r, a, n, r == best[0]) for r, a, n in results], schema)


def model_agreement(spark: SparkSession, root: str, reg: float = flows.LIGHT_REG) -> DataFrame:
    """How often the word-vector and hashed-text models agree on the keyed test rows."""
    q = tables.questions(spark, root)
    dictionary = materialized(vectors.dictionary(tables.word_vectors(spark, root), WORD_DIM))
    word = flows.train_word(spark, q, dictionary, None, reg)
    hashed = flows.train_hashed_text(spark, q, None, reg)
    _, test = flows.keyed_train_test(flows.labelled_rows(q))
    # one row a question still, but with no more columns than the comparison needs
    h = flows.score(hashed.model, test, ["question_text", "target"]).select("question_text", "target", F.col("prediction").alias("hashed_prediction"))
    w = flows.score(word.model, h, ["target", "hashed_prediction"])
    both = w.select(F.col("prediction").alias("word_prediction"), "hashed_prediction", "target")
    return both.groupBy("word_prediction", "hashed_prediction", "target").agg(F.count(F.lit(1)).alias("rows"))


def retrain_with_feedback(spark: SparkSession, root: str) -> DataFrame:
    """Retrain the hashed-text model with uploaded labels and moderators' decisions, and score one holdout with both models."""
    current = scoring.load_model(text_model_path(spark, root))
    decisions = latest_decisions(tables.question_reviews(spark, root))
    new, _ = flows.retrain_hashed_text(spark, uploads.merge_question_uploads(spark, root), tables.stored_questions(spark, root), decisions, current, work_dir(spark, "models"))
    return new.predictions


def find_doubtful_labels(spark: SparkSession, root: str, folds: int = 5) -> DataFrame:
    """Score every labelled question with a model that saw neither its id nor its text; ``doubt`` is how far the label is off."""
    labelled = leak_free_split(spark, root).where(F.col("target").isin(0, 1))
    scored = flows.score_unseen(labelled.select("qid", "question_text", "target", (keyed_hash(200, "group_qid") % folds).cast("int").alias("fold")))
    return scored.withColumn("doubt", F.when(F.col("target") == 1, 1 - F.col("score")).otherwise(F.col("score")))
