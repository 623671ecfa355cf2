"""Evaluation reports over stand-in scores of the labelled questions.

The stand-in score lets the metric jobs be checked without an iterative fit:
for every question with label 0 or 1 (repeats included),
``score = (300 * label + h(7, qid) mod 700) / 1000`` and ``prediction`` is 1
when the score exceeds 0.5.  It uses the label on purpose and is not a model;
any model's scored table (``label``, ``score``, ``prediction``) feeds the same
operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tactful.functions.keyed import keyed_hash
from tactful.operators import metrics
from tactful.session import materialized
from tactful.sources import tables


def stand_in_scores(questions: DataFrame) -> DataFrame:
    """label, score and prediction for every question labelled 0 or 1."""
    labelled = questions.where(F.col("target").isin(0, 1))
    score = (F.col("target") * 300 + keyed_hash(7, "qid") % 700) / F.lit(1000.0)
    return labelled.select(
        F.col("target").alias("label"), score.alias("score"),
    ).withColumn("prediction", F.when(F.col("score") > 0.5, 1).otherwise(0))


def _scores(spark: SparkSession, root: str) -> DataFrame:
    return stand_in_scores(tables.questions(spark, root))


def _table(spark: SparkSession, root: str, positive: int = 1, score: str = "score") -> DataFrame:
    return metrics.threshold_table(_scores(spark, root), "label", score, positive)


# The stand-in scores and their cumulative counts in DuckDB.
STAND_IN_CTE = """
s AS (
  SELECT target AS label,
         (300 * target + (('0x' || substr(md5('7:' || qid), 1, 8))::BIGINT % 700)) / 1000.0::DOUBLE AS score
  FROM questions WHERE target IN (0, 1)),
s2 AS (SELECT *, CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS prediction FROM s),
g AS (SELECT score, count(*) FILTER (WHERE label = 1) AS at_pos, count(*) FILTER (WHERE label = 0) AS at_neg
      FROM s GROUP BY score),
c AS (SELECT score, at_pos, at_neg,
             (sum(at_pos) OVER (ORDER BY score DESC))::BIGINT AS tp,
             (sum(at_neg) OVER (ORDER BY score DESC))::BIGINT AS fp,
             (SELECT count(*) FILTER (WHERE label = 1) FROM s) AS P,
             (SELECT count(*) FILTER (WHERE label = 0) FROM s) AS N
      FROM g)
"""


def threshold_counts(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative true/false positives at every distinct stand-in score."""
    return _table(spark, root).select("threshold", "tp", "fp", "at_pos", "at_neg")


THRESHOLD_COUNTS_SQL = f"WITH {STAND_IN_CTE} SELECT score AS threshold, tp, fp, at_pos, at_neg FROM c"


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """Every ROC point of the stand-in scores, collinear ones kept, plus the origin."""
    return metrics.roc_curve(_table(spark, root))


ROC_CURVE_SQL = f"""WITH {STAND_IN_CTE}
SELECT NULL::DOUBLE AS threshold, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr
UNION ALL
SELECT score, CASE WHEN N = 0 THEN NULL ELSE fp / N::DOUBLE END, CASE WHEN P = 0 THEN NULL ELSE tp / P::DOUBLE END FROM c
"""


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact area under the ROC curve of the stand-in scores."""
    t = _table(spark, root)
    return t.agg(metrics.roc_area(t).alias("auc"))


ROC_AUC_SQL = f"""WITH {STAND_IN_CTE}
SELECT sum((at_neg / N::DOUBLE) * ((2 * tp - at_pos) / P::DOUBLE) / 2) AS auc FROM c
"""


def pr_curve(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall at every distinct stand-in score, plus the end point."""
    return metrics.pr_curve(_table(spark, root))


PR_CURVE_SQL = f"""WITH {STAND_IN_CTE}
SELECT score AS threshold, tp / (tp + fp)::DOUBLE AS precision,
       CASE WHEN P = 0 THEN NULL ELSE tp / P::DOUBLE END AS recall FROM c
UNION ALL SELECT NULL, 1.0, 0.0
"""


def pr_auc(spark: SparkSession, root: str) -> DataFrame:
    """Trapezoid area under the precision-recall curve of the stand-in scores."""
    t = _table(spark, root)
    return t.agg(metrics.pr_area(t).alias("area"))


PR_AUC_SQL = f"""WITH {STAND_IN_CTE},
pts AS (SELECT score, tp / P::DOUBLE AS rec, tp / (tp + fp)::DOUBLE AS prec FROM c),
seq AS (SELECT rec, prec, lag(rec, 1, 0.0) OVER (ORDER BY score DESC) AS rec0,
               coalesce(lag(prec) OVER (ORDER BY score DESC), prec) AS prec0 FROM pts)
SELECT sum((rec - rec0) * (prec + prec0) / 2) AS area FROM seq
"""


def average_precision(spark: SparkSession, root: str) -> DataFrame:
    """Average precision of the stand-in scores, without interpolation."""
    t = _table(spark, root)
    return t.agg(metrics.average_precision(t).alias("ap"))


AVERAGE_PRECISION_SQL = f"""WITH {STAND_IN_CTE}
SELECT sum((at_pos / P::DOUBLE) * (tp / (tp + fp)::DOUBLE)) AS ap FROM c
"""


def confusion_counts(spark: SparkSession, root: str) -> DataFrame:
    """tn, fp, fn, tp of the thresholded stand-in scores."""
    return metrics.confusion_counts(_scores(spark, root))


CONFUSION_COUNTS_SQL = f"""WITH {STAND_IN_CTE}
SELECT count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
       count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
       count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
       count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
FROM s2
"""


def accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Share of rows whose thresholded stand-in score equals the label."""
    return metrics.accuracy(_scores(spark, root))


ACCURACY_SQL = f"WITH {STAND_IN_CTE} SELECT avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END)::DOUBLE AS accuracy FROM s2"


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with macro and weighted averages."""
    return metrics.classification_report(_scores(spark, root))


CLASSIFICATION_REPORT_SQL = f"""WITH {STAND_IN_CTE},
k AS (SELECT count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
             count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
             count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
             count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp FROM s2),
pr AS (
  SELECT '0' AS class, coalesce(tn / nullif(tn + fn, 0)::DOUBLE, 0) AS precision,
         coalesce(tn / nullif(tn + fp, 0)::DOUBLE, 0) AS recall, tn + fp AS support FROM k
  UNION ALL
  SELECT '1', coalesce(tp / nullif(tp + fp, 0)::DOUBLE, 0), coalesce(tp / nullif(tp + fn, 0)::DOUBLE, 0), tp + fn FROM k),
cls AS (SELECT class, precision, recall,
               coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1, support FROM pr)
SELECT class, precision, recall, f1, support FROM cls
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM cls
UNION ALL SELECT 'weighted avg',
  coalesce(sum(precision * support) / nullif(sum(support), 0), 0),
  coalesce(sum(recall * support) / nullif(sum(support), 0), 0),
  coalesce(sum(f1 * support) / nullif(sum(support), 0), 0), sum(support)::BIGINT FROM cls
"""


def printed_aucs_legacy(spark: SparkSession, root: str) -> DataFrame:
    """ROC and PR areas computed with the 0/1 prediction in place of the score."""
    t = metrics.threshold_table(_scores(spark, root), "label", "prediction", 1)
    return t.agg(metrics.roc_area(t).alias("roc_auc"), metrics.pr_area(t).alias("pr_auc"))


PRINTED_AUCS_LEGACY_SQL = f"""WITH {STAND_IN_CTE},
gp AS (SELECT prediction AS score, count(*) FILTER (WHERE label = 1) AS at_pos,
              count(*) FILTER (WHERE label = 0) AS at_neg FROM s2 GROUP BY prediction),
cp AS (SELECT score, at_pos, at_neg,
              sum(at_pos) OVER (ORDER BY score DESC) AS tp, sum(at_neg) OVER (ORDER BY score DESC) AS fp,
              (SELECT count(*) FILTER (WHERE label = 1) FROM s) AS P,
              (SELECT count(*) FILTER (WHERE label = 0) FROM s) AS N FROM gp),
pts AS (SELECT score, at_pos, at_neg, tp, fp, P, N, tp / P::DOUBLE AS rec, tp / (tp + fp)::DOUBLE AS prec FROM cp),
seq AS (SELECT *, lag(rec, 1, 0.0) OVER (ORDER BY score DESC) AS rec0,
               coalesce(lag(prec) OVER (ORDER BY score DESC), prec) AS prec0 FROM pts)
SELECT sum((at_neg / N::DOUBLE) * ((2 * tp - at_pos) / P::DOUBLE) / 2) AS roc_auc,
       sum((rec - rec0) * (prec + prec0) / 2) AS pr_auc FROM seq
"""


def flipped_curves_legacy(spark: SparkSession, root: str) -> DataFrame:
    """ROC area and average precision with class 0 taken as the positive class."""
    t = _table(spark, root, positive=0)
    return t.agg(metrics.roc_area(t).alias("roc_auc"), metrics.average_precision(t).alias("ap"))


FLIPPED_CURVES_LEGACY_SQL = f"""WITH {STAND_IN_CTE},
cf AS (SELECT score, at_neg AS ap_, at_pos AS an_,
              sum(at_neg) OVER (ORDER BY score DESC) AS tp, sum(at_pos) OVER (ORDER BY score DESC) AS fp,
              N AS P, P AS N FROM c)
SELECT sum((an_ / N::DOUBLE) * ((2 * tp - ap_) / P::DOUBLE) / 2) AS roc_auc,
       sum((ap_ / P::DOUBLE) * (tp / (tp + fp)::DOUBLE)) AS ap FROM cf
"""


def approx_roc_auc_binned(spark: SparkSession, root: str) -> DataFrame:
    """ROC area from a curve reduced to at most 1,000 true points."""
    return metrics.binned_roc_area(_table(spark, root), 1000)


def curve_area(spark: SparkSession, root: str) -> DataFrame:
    """Trapezoid area under the plotted ROC and precision-recall curves, taken from their points."""

    def area(name: str, curve: DataFrame, x: str, y: str) -> DataFrame:
        points = materialized(curve)
        known = F.count_if(F.col(x).isNull() | F.col(y).isNull()) == 0
        return points.agg(F.count(F.lit(1)).alias("points"), known.alias("known")).crossJoin(metrics.curve_area(points, x, y, "threshold")).select(
            F.lit(name).alias("curve"), "points", F.when(F.col("known"), F.col("area")).alias("area"))

    return area("roc", roc_curve(spark, root), "fpr", "tpr").unionByName(area("pr", pr_curve(spark, root), "recall", "precision"))


CURVE_AREA_SQL = f"""WITH points AS (
SELECT 'roc' AS curve, threshold, fpr AS x, tpr AS y FROM ({ROC_CURVE_SQL})
UNION ALL SELECT 'pr', threshold, recall, precision FROM ({PR_CURVE_SQL})),
steps AS (SELECT *, lag(x) OVER w AS px, lag(y) OVER w AS py FROM points
          WINDOW w AS (PARTITION BY curve ORDER BY threshold DESC NULLS FIRST))
SELECT curve, count(*) AS points, CASE WHEN count(x) = count(*) AND count(y) = count(*) THEN sum((x - px) * (y + py) / 2) END AS area
FROM steps GROUP BY curve
"""
