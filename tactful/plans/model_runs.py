"""Jobs that compare training runs by the scores they gave to their test questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tactful.operators import model_runs
from tactful.sources import tables


def score_model_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Classification report and curve areas of every run, one row each."""
    return model_runs.run_metrics(tables.test_predictions(spark, root))


SCORE_MODEL_METRICS_SQL = """
WITH r AS (SELECT DISTINCT * FROM test_predictions WHERE target IN (0, 1) AND score IS NOT NULL AND NOT isnan(score)),
s AS (SELECT model, score, count(*) FILTER (target = 1) AS ap, count(*) FILTER (target = 0) AS an FROM r GROUP BY ALL),
c AS (SELECT *, sum(ap) OVER w AS tp, sum(an) OVER w AS fp, sum(ap) OVER (PARTITION BY model) AS p, sum(an) OVER (PARTITION BY model) AS n
      FROM s WINDOW w AS (PARTITION BY model ORDER BY score DESC)),
v AS (SELECT *, tp / (tp + fp) AS prec, coalesce(lag(tp / (tp + fp)) OVER (PARTITION BY model ORDER BY score DESC), tp / (tp + fp)) AS before FROM c),
a AS (SELECT model, sum(an / nullif(n, 0) * (tp - ap / 2) / nullif(p, 0)) AS roc_auc,
             CASE WHEN any_value(n) > 0 THEN sum(ap / nullif(p, 0) * (prec + before) / 2) END AS pr_auc,
             CASE WHEN any_value(n) > 0 THEN sum(ap / nullif(p, 0) * prec) END AS average_precision FROM v GROUP BY model),
k AS (SELECT model, count(*) AS rows, count(*) FILTER (target = 0) AS s0, count(*) FILTER (target = 1) AS s1,
             count(*) FILTER (target = 1 AND score > 0.5) AS tp, count(*) FILTER (target = 0 AND score > 0.5) AS fp FROM r GROUP BY model),
m AS (SELECT *, coalesce((s0 - fp) / nullif(rows - tp - fp, 0), 0) AS p0, coalesce((s0 - fp) / nullif(s0, 0), 0) AS r0,
             coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(s1, 0), 0) AS r1 FROM k),
f AS (SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1 FROM m)
SELECT model, rows, p0, r0, f0, s0, p1, r1, f1, s1, (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, (p0 * s0 + p1 * s1) / rows, (r0 * s0 + r1 * s1) / rows,
       (f0 * s0 + f1 * s1) / rows, (tp + s0 - fp) / rows, roc_auc, pr_auc, average_precision
FROM f JOIN a USING (model)
"""


def compare_model_runs(spark: SparkSession, root: str) -> DataFrame:
    """Whether each run's ROC area really differs from the previous run's."""
    return model_runs.compare_runs(tables.test_predictions(spark, root))


def calibrate_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each run's scores as true probabilities, so that a threshold means the same in every run."""
    return model_runs.calibrate_runs(tables.test_predictions(spark, root))


# At each score: the greatest value, over lower ends, of the least share of positives over upper ends.
CALIBRATE_MODEL_SCORES_SQL = """
WITH r AS (SELECT DISTINCT * FROM test_predictions WHERE target IN (0, 1) AND score IS NOT NULL AND NOT isnan(score)),
s AS (SELECT model, score, count(*) AS rows, count(*) FILTER (target = 1) AS positives FROM r GROUP BY ALL),
c AS (SELECT *, sum(rows) OVER w AS n, sum(positives) OVER w AS p FROM s WINDOW w AS (PARTITION BY model ORDER BY score)),
m AS (SELECT a.model, b.score, min((b.p - a.p + a.positives) / (b.n - a.n + a.rows)) OVER (PARTITION BY a.model, a.score ORDER BY b.score DESC) AS least
      FROM c a JOIN c b ON a.model = b.model AND a.score <= b.score)
SELECT model, score, rows, positives, max(least) AS calibrated FROM s JOIN m USING (model, score) GROUP BY ALL
"""
