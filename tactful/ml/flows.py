"""Training flows: labelled rows -> keyed split -> (weighted) logistic regression
-> test predictions, in-cluster evaluation and a saved pipeline.

Flows differ only in their feature stages and split:

* hashed text:   tokens -> 16,384 binary hashed indicators; weighted; keyed 80/20 split
* sentence:      upstream 64-value sentence vectors; weighted; keyed 80/20 split
* hashed encoder: tokens -> 512 keyed-hash token counts; weighted; keyed 80/20 split
* word:          tokens -> mean word vector; unweighted; stratified keyed sample,
                 test = anti join on qid

Class weights come from the training rows only: with positive share r,
positives weigh 1 - r and negatives r.  Evaluation tables are computed by the
DataFrame operators in :mod:`tactful.operators.metrics` and written beside the
model, never collected.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from functools import cached_property

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tactful.ml.learned_vectors import learn_word_vectors
from tactful.ml.scoring import prediction_columns, score_texts, to_features
from tactful.ml.stages import WordVectorPooler, document_stage, keyed_hash_encoder_stages, tokenizer_stage
from tactful.operators import metrics, sampling
from tactful.session import materialized, stored
from tactful.sources import files

log = logging.getLogger(__name__)

# Default training settings; the L1 share of this penalty often leaves no
# coefficient standing, which the flows report.
DEFAULT_MAX_ITER = 10
DEFAULT_REG = 0.3
DEFAULT_ELASTIC_NET = 0.8
LIGHT_REG = 0.05
HASHED_TEXT_FEATURES = 16_384
HASHED_ENCODER_SIZE = 512


class TrainedModel:
    """A fitted chain and its folder, if saved; test rows are scored and evaluated when first asked for."""

    def __init__(self, model: PipelineModel, path: str | None, predict: Callable[[], DataFrame]):
        self.model, self.path, self._predict = model, path, predict

    @cached_property
    def predictions(self) -> DataFrame:
        return self._predict()

    @cached_property
    def metrics(self) -> dict[str, DataFrame]:
        return evaluate(self.predictions)


def labelled_rows(questions: DataFrame) -> DataFrame:
    """Distinct (qid, question_text, target) rows labelled 0 or 1, with a double ``label``."""
    rows = questions.where(F.col("target").isin(0, 1)).select("qid", "question_text", "target").distinct()
    return rows.withColumn("label", F.col("target").cast("double"))


def keyed_train_test(rows: DataFrame, seed: int = 100, train_fraction: float = 0.8) -> tuple[DataFrame, DataFrame]:
    split = sampling.keyed_split(rows, "qid", seed, train_fraction)
    cols = rows.columns
    return split.where("split = 'train'").select(cols), split.where("split = 'test'").select(cols)


def stratified_train_test(rows: DataFrame, seed: int = 42, fraction: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Train: a keyed per-class sample; test: the rows whose qid is not in it."""
    fractions = sampling.strata_fractions(rows, "target", fraction)
    train = sampling.stratified_keyed_sample(rows, fractions, "target", "qid", seed)
    return train, sampling.holdout(rows, train, "qid")


def with_training_weights(train: DataFrame) -> DataFrame:
    """Class weights from the training rows' positive share r: positives 1 - r, others r.

    Balanced weights need both classes.  When the training rows hold only one
    class the weights are uniform instead, a warning says so, and the fit yields
    a constant model.
    """
    r = sampling.class_ratio(train, "target", 1).first()["ratio"]
    if r is None or r <= 0.0 or r >= 1.0:
        log.warning("training rows hold a single class (positive share %s); class weights are uniform", r)
        return train.withColumn("weight", F.lit(1.0))
    return sampling.add_class_weights(train, "target", r, 1, "weight")


def logistic_regression(reg: float = DEFAULT_REG, weighted: bool = True, max_iter: int = DEFAULT_MAX_ITER,
                        elastic_net: float = DEFAULT_ELASTIC_NET) -> LogisticRegression:
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg,
                            elasticNetParam=elastic_net, standardization=True, fitIntercept=True, tol=1e-6,
                            family="binomial")
    return lr.setWeightCol("weight") if weighted else lr


def hashed_text_stages(num_features: int = HASHED_TEXT_FEATURES) -> list:
    return [document_stage(), tokenizer_stage(),
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features, binary=True)]


def hashed_encoder_stages(size: int = HASHED_ENCODER_SIZE) -> list:
    return [document_stage(), tokenizer_stage(), *keyed_hash_encoder_stages("tokens", "features", size, 0)]


def word_stages(dictionary: DataFrame, dim: int = 50, pooling: str = "mean") -> list:
    pooler = WordVectorPooler(inputCol="tokens", outputCol="features", documentCol="document", dim=dim,
                              mode=pooling).setDictionary(dictionary)
    return [document_stage(), tokenizer_stage(), pooler]


def lr_stage(model: PipelineModel) -> LogisticRegressionModel:
    return model.stages[-1]


def nonzero_coefficients(model: PipelineModel) -> int:
    return int(lr_stage(model).coefficients.numNonzeros())


def warn_if_constant(model: PipelineModel, name: str) -> None:
    if nonzero_coefficients(model) == 0:
        log.warning("%s model learned nothing: every coefficient is zero (regParam %s)", name,
                    lr_stage(model).getOrDefault("regParam"))


def score(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``score`` (class-1 probability) and integer ``prediction``."""
    return prediction_columns(model.transform(rows)).select(*keep, "score", "prediction")


def evaluate(predictions: DataFrame, label: str = "target") -> dict[str, DataFrame]:
    """Report tables of test predictions, all built in the cluster."""
    scored = predictions.select(F.col(label).alias("label"), "score", "prediction")
    table = metrics.threshold_table(scored, "label", "score", 1)
    return {
        "classification_report": metrics.classification_report(scored),
        "accuracy": metrics.accuracy(scored),
        "confusion": metrics.confusion_counts(scored),
        "roc_curve": metrics.roc_curve(table),
        "pr_curve": metrics.pr_curve(table),
        "areas": table.agg(metrics.roc_area(table).alias("roc_auc"), metrics.pr_area(table).alias("pr_auc"),
                           metrics.average_precision(table).alias("average_precision")),
    }


def model_folder(root: str, kind: str, spark: SparkSession, now: dt.datetime | None = None) -> str:
    """``<root>/<yyyyMMddHHmmss>-<kind>-model``; a later second is taken if the name is in use."""
    t = now or dt.datetime.now(dt.timezone.utc)
    while True:
        path = f"{root.rstrip('/')}/{t:%Y%m%d%H%M%S}-{kind}-model"
        if not files.exists(spark, path):
            return path
        t += dt.timedelta(seconds=1)


def save(model: PipelineModel, root: str, kind: str, spark: SparkSession) -> str:
    path = model_folder(root, kind, spark)
    model.write().save(path)
    return path


def write_metrics(tables: dict[str, DataFrame], path: str) -> None:
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{path}/{name}")


def fit(stages: list, train: DataFrame, reg: float, weighted: bool) -> PipelineModel:
    """``stages`` followed by a logistic regression fitted on the features that they make of ``train``.

    The regression reads its rows several times, so their features are made once and written without the texts.
    """
    if weighted:
        train = with_training_weights(train)
    read = ["label", *(["weight"] if weighted else [])]
    if stages:
        *before, last = stages
        train = last.transform(PipelineModel(before).transform(train).select(last.getInputCol(), *read))
    return PipelineModel([*stages, logistic_regression(reg, weighted).fit(stored(train.select("features", *read)))])


def fit_and_evaluate(spark: SparkSession, stages: list, train: DataFrame, test: DataFrame, *, reg: float,
                     weighted: bool, kind: str, model_root: str | None, keep: list[str]) -> TrainedModel:
    """Fit ``stages`` + LR on ``train``, score ``test``, evaluate and save.

    When a model folder is given, the test predictions are written beside the
    model first and every report is computed from that written table, so the
    features of the test rows are computed once and the lineage is cut.
    Without a folder, predictions and reports are made only if they are used.
    """
    model = fit(stages, train, reg, weighted)
    warn_if_constant(model, kind)
    if model_root is None:
        return TrainedModel(model, None, lambda: stored(score(model, test, keep)))
    path = save(model, model_root, kind, spark)
    written = f"{path}-metrics/predictions"
    score(model, test, keep).write.parquet(written)
    trained = TrainedModel(model, path, lambda: spark.read.parquet(written))
    write_metrics(trained.metrics, f"{path}-metrics")
    return trained


def train_hashed_text(spark: SparkSession, questions: DataFrame, model_root: str | None, reg: float = LIGHT_REG) -> TrainedModel:
    """Weighted LR on 16,384 binary hashed token indicators, keyed 80/20 split."""
    train, test = keyed_train_test(materialized(labelled_rows(questions)))
    return fit_and_evaluate(spark, hashed_text_stages(), train, test, reg=reg, weighted=True, kind="text",
                            model_root=model_root, keep=["qid", "question_text", "target"])


def train_hashed_encoder(spark: SparkSession, questions: DataFrame, model_root: str | None, reg: float = DEFAULT_REG) -> TrainedModel:
    """The sentence flow with the 512-slot keyed-hash encoder as the sentence encoder."""
    train, test = keyed_train_test(materialized(labelled_rows(questions)))
    return fit_and_evaluate(spark, hashed_encoder_stages(), train, test, reg=reg, weighted=True, kind="sentence",
                            model_root=model_root, keep=["qid", "question_text", "target"])


def train_learned_encoder(spark: SparkSession, questions: DataFrame, model_root: str | None, reg: float = DEFAULT_REG, dim: int = 64) -> TrainedModel:
    """The sentence flow with an encoder learned from the training texts: the mean of their words' learned vectors.

    The vectors are saved with the model, as part of its encoder stage.
    """
    train, test = keyed_train_test(materialized(labelled_rows(questions)))
    tokens = Pipeline(stages=[document_stage(), tokenizer_stage()]).fit(train).transform(train)
    dictionary = materialized(learn_word_vectors(tokens, dim))
    return fit_and_evaluate(spark, word_stages(dictionary, dim), train, test, reg=reg, weighted=True, kind="sentence",
                            model_root=model_root, keep=["qid", "question_text", "target"])


def train_sentence(spark: SparkSession, vectors_ok: DataFrame, model_root: str | None, reg: float = DEFAULT_REG) -> TrainedModel:
    """Weighted LR on upstream sentence vectors.

    ``vectors_ok``: qid, target and ``features`` (array) for usable rows only.
    """
    rows = to_features(vectors_ok.select("qid", "target", "features"), "features").withColumn("label", F.col("target").cast("double"))
    train, test = keyed_train_test(materialized(rows))
    return fit_and_evaluate(spark, [], train, test, reg=reg, weighted=True, kind="sentence",
                            model_root=model_root, keep=["qid", "target"])


def train_word(spark: SparkSession, questions: DataFrame, dictionary: DataFrame, model_root: str | None,
               reg: float = DEFAULT_REG, dim: int = 50, pooling: str = "mean") -> TrainedModel:
    """Unweighted LR on pooled word vectors (``pooling`` 'mean' or 'legacy');
    stratified keyed sample for training."""
    train, test = stratified_train_test(materialized(labelled_rows(questions)))
    return fit_and_evaluate(spark, word_stages(dictionary, dim, pooling), train, test, reg=reg, weighted=False, kind="word",
                            model_root=model_root, keep=["qid", "question_text", "target"])


def reviewed_training_rows(stored: DataFrame, decisions: DataFrame, test: DataFrame) -> DataFrame:
    """Texts that the model judged and moderators decided on, labelled by the latest decision on any of their copies.

    Texts of ``test`` rows stay out, so that no model is trained on a text it is tested on; null counts as empty there.
    """
    judged = stored.where("origin = 'model' and question_text is not null").select("store_id", "question_text").join(decisions, "store_id")
    latest = judged.groupBy("question_text").agg(F.max(F.struct("reviewed_at", "review_id", "decision")).alias("latest"))
    tested = test.select(F.coalesce("question_text", F.lit("")).alias("question_text")).distinct()
    target = (F.col("latest.decision") == "remove").cast("int")
    return latest.join(tested, "question_text", "left_anti").select(
        F.lit(None).cast("string").alias("qid"), "question_text", target.alias("target"), target.cast("double").alias("label"))


def retrain_hashed_text(spark: SparkSession, labelled: DataFrame, stored: DataFrame, decisions: DataFrame, current: PipelineModel, model_root: str,
                        reg: float = LIGHT_REG) -> tuple[TrainedModel, dict[str, DataFrame]]:
    """Train the hashed-text model on ``labelled`` rows and reviewed texts, and compare it with the ``current`` model.

    Returns the new model, whose predictions also hold ``old_score``, and the current model's reports on the same test
    rows.  The current model is only read; the new one gets a folder of its own with both sets of reports.
    """
    train, test = keyed_train_test(materialized(labelled_rows(labelled)))
    train = materialized(train.unionByName(reviewed_training_rows(stored, decisions, test)))
    keep = ["qid", "question_text", "target"]
    new = fit_and_evaluate(spark, hashed_text_stages(), train, test, reg=reg, weighted=True, kind="text", model_root=model_root, keep=keep)
    rows = new.predictions.select("qid", "question_text", F.col("target").alias("label"), F.col("score").alias("new_score"))
    old = materialized(score_texts(current, rows, rows.columns).withColumnRenamed("target", "prediction"))
    reports = evaluate(old, "label")
    write_metrics(reports, f"{new.path}-metrics/current-model")
    new.predictions = old.select("qid", "question_text", F.col("label").alias("target"), F.col("score").alias("old_score"), "new_score")
    return new, reports


def score_unseen(rows: DataFrame, fold: str = "fold", reg: float = LIGHT_REG) -> DataFrame:
    """Labelled ``rows`` with ``score``, the class-1 probability by a hashed-text model fitted on all other folds.

    Rows that must not teach each other's model belong in one fold.  There should be at least two folds and few.
    """
    rows = materialized(rows.withColumn("label", F.col("target").cast("double")))
    scored = rows.limit(0).withColumn("score", F.lit(0.0))
    for (held,) in sorted(rows.select(fold).distinct().collect()):
        model = fit(hashed_text_stages(), rows.where(F.col(fold) != held), reg, True)
        scored = scored.unionByName(score(model, rows.where(F.col(fold) == held), rows.columns).drop("prediction"))
    return scored.drop("label")
