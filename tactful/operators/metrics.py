"""Classification metrics and exact ROC / precision-recall curves, computed in the cluster.

Every curve metric is derived from one *threshold table*: one row per distinct
score with the label counts at that score and the cumulative counts of rows
scoring at least that much.  Building it needs a running sum in score order.
A single ``Window.orderBy`` would pull every distinct score into one task, so
the table is built in range buckets instead:

1. aggregate rows to distinct scores (a partial/final aggregation);
2. cut the score range into buckets at approximate quantiles of the distinct
   scores (a bounded list of cut points on the driver, at most ``max_buckets``);
3. total each bucket (a bounded table, at most ``max_buckets`` rows) and turn the
   totals into offsets;
4. take running sums inside each bucket and add the bucket's offset.

Areas and average precision are then plain sums over the table, because each
row also knows the cumulative counts just before it (``tp - at_pos``).
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tactful.session import materialized

ROWS_PER_BUCKET = 2_000_000


def _label_flags(label: str, positive: int) -> tuple[Column, Column]:
    is_pos = F.col(label) == F.lit(positive)
    return is_pos, ~is_pos


def threshold_table(scored: DataFrame, label: str = "label", score: str = "score", positive: int = 1,
                    max_buckets: int = 1024, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """One row per distinct score: threshold, tp, fp, at_pos, at_neg, rank, P, N.

    ``tp``/``fp`` count positive/other rows scoring >= threshold; ``rank`` is the
    1-based position of the threshold in descending order; ``P``/``N`` are the
    class totals.  Rows with a null score or label are ignored.
    """
    is_pos, is_neg = _label_flags(label, positive)
    rows = scored.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    per_score = rows.groupBy(F.col(score).cast("double").alias("threshold")).agg(
        F.count_if(is_pos).alias("at_pos"), F.count_if(is_neg).alias("at_neg")
    )
    # The aggregate feeds both the cut points and the running sums: write it once
    # to the shared checkpoint folder instead of scanning the input twice.
    per_score = materialized(per_score)

    grid = [i / max_buckets for i in range(1, max_buckets)]
    stats = per_score.agg(F.count(F.lit(1)).alias("d"), F.percentile_approx("threshold", grid, 10_000).alias("q")).first()
    distinct_scores = stats["d"] or 0
    wanted = max(1, min(max_buckets, math.ceil(distinct_scores / rows_per_bucket)))
    step = max_buckets / wanted
    cuts = sorted({stats["q"][int(round(k * step)) - 1] for k in range(1, wanted)}) if stats["q"] and wanted > 1 else []
    if cuts:
        splits = [-math.inf, *cuts, math.inf]
        bucketed = Bucketizer(splits=splits, inputCol="threshold", outputCol="_b").transform(per_score)
        # Bucket 0 holds the highest scores.
        bucketed = bucketed.withColumn("bucket", F.lit(len(splits) - 2) - F.col("_b").cast("int")).drop("_b")
    else:
        bucketed = per_score.withColumn("bucket", F.lit(0))

    totals = bucketed.groupBy("bucket").agg(
        F.sum("at_pos").alias("b_pos"), F.sum("at_neg").alias("b_neg"), F.count(F.lit(1)).alias("b_cnt")
    )
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "bucket",
        F.coalesce(F.sum("b_pos").over(before), F.lit(0)).alias("o_pos"),
        F.coalesce(F.sum("b_neg").over(before), F.lit(0)).alias("o_neg"),
        F.coalesce(F.sum("b_cnt").over(before), F.lit(0)).alias("o_cnt"),
        F.sum("b_pos").over(Window.partitionBy(F.lit(1))).alias("P"),
        F.sum("b_neg").over(Window.partitionBy(F.lit(1))).alias("N"),
    )
    running = Window.partitionBy("bucket").orderBy(F.col("threshold").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return (
        bucketed.join(F.broadcast(offsets), "bucket")
        .select(
            "threshold",
            (F.col("o_pos") + F.sum("at_pos").over(running)).cast("bigint").alias("tp"),
            (F.col("o_neg") + F.sum("at_neg").over(running)).cast("bigint").alias("fp"),
            F.col("at_pos").cast("bigint").alias("at_pos"),
            F.col("at_neg").cast("bigint").alias("at_neg"),
            (F.col("o_cnt") + F.row_number().over(Window.partitionBy("bucket").orderBy(F.col("threshold").desc()))).cast("bigint").alias("rank"),
            F.col("P").cast("bigint").alias("P"),
            F.col("N").cast("bigint").alias("N"),
        )
    )


def _ratio(a: Column, b: Column) -> Column:
    return F.try_divide(a.cast("double"), b.cast("double"))


def roc_curve(table: DataFrame) -> DataFrame:
    """threshold, fpr, tpr: the origin (null threshold) and one point per distinct score."""
    points = table.select("threshold", _ratio(F.col("fp"), F.col("N")).alias("fpr"), _ratio(F.col("tp"), F.col("P")).alias("tpr"))
    origin = table.sparkSession.range(1).select(
        F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")
    )
    return origin.unionByName(points)


def pr_curve(table: DataFrame) -> DataFrame:
    """threshold, precision, recall per distinct score, plus the end point (null, 1, 0)."""
    points = table.select(
        "threshold",
        _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        _ratio(F.col("tp"), F.col("P")).alias("recall"),
    )
    end = table.sparkSession.range(1).select(
        F.lit(None).cast("double").alias("threshold"), F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall")
    )
    return points.unionByName(end)


def roc_area(table: DataFrame) -> Column:
    """Aggregate expression: trapezoid area under the ROC curve (ties count one half)."""
    step = _ratio(F.col("at_neg"), F.col("N")) * _ratio(F.col("tp") * 2 - F.col("at_pos"), F.col("P")) / 2
    return F.when(F.count(F.lit(1)) > 0, F.sum(step))


def pr_area(table: DataFrame) -> Column:
    """Aggregate expression: trapezoid area under the precision-recall curve.

    The curve starts at (0, precision at the highest score), as MLlib's
    ``BinaryClassificationMetrics`` defines it.
    """
    prev_tp = F.col("tp") - F.col("at_pos")
    prev_fp = F.col("fp") - F.col("at_neg")
    precision = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    prev_precision = F.when(prev_tp + prev_fp > 0, _ratio(prev_tp, prev_tp + prev_fp)).otherwise(precision)
    step = _ratio(F.col("at_pos"), F.col("P")) * (precision + prev_precision) / 2
    return F.sum(step)


def average_precision(table: DataFrame) -> Column:
    """Aggregate expression: sum of recall gained times precision, no interpolation."""
    return F.sum(_ratio(F.col("at_pos"), F.col("P")) * _ratio(F.col("tp"), F.col("tp") + F.col("fp")))


def binned_roc_area(table: DataFrame, num_bins: int = 1000) -> DataFrame:
    """ROC area from at most ``num_bins`` true curve points (as MLlib's default binning).

    Keeps every g-th threshold (g = ceil(distinct / num_bins)) and the last one,
    then integrates the reduced curve.  The reduced set has at most
    ``num_bins + 1`` rows, so ordering it in one task is cheap.
    """
    d = table.agg(F.max("rank").alias("d")).select("d").scalar()
    g = F.greatest(F.lit(1), F.ceil(d / F.lit(num_bins)))
    kept = table.where((F.col("rank") % g == 0) | (F.col("rank") == d))
    pts = kept.select("rank", _ratio(F.col("fp"), F.col("N")).alias("x"), _ratio(F.col("tp"), F.col("P")).alias("y"))
    w = Window.orderBy("rank")
    area = (F.col("x") - F.lag("x", 1, 0.0).over(w)) * (F.col("y") + F.lag("y", 1, 0.0).over(w)) / 2
    return pts.select(area.alias("a")).agg(F.sum("a").alias("auc"))


def confusion_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: tn, fp, fn, tp of 0/1 predictions against 0/1 labels."""
    y, p = F.col(label), F.col(prediction)
    return scored.agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    )


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: share of rows whose prediction equals the label (null on no rows)."""
    return scored.agg(F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"))


def classification_report(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support, plus macro and weighted averages.

    An undefined ratio is 0.  Only a one-row table of confusion counts is built
    from the data; the report is arithmetic on it.
    """
    c = confusion_counts(scored, label, prediction)

    def zero(x: Column) -> Column:
        return F.coalesce(x, F.lit(0.0))

    def stats(tp: str, fp: str, fn: str, support: Column, name: str) -> DataFrame:
        precision = zero(_ratio(F.col(tp), F.col(tp) + F.col(fp)))
        recall = zero(_ratio(F.col(tp), F.col(tp) + F.col(fn)))
        return c.select(
            F.lit(name).alias("class"),
            precision.alias("precision"),
            recall.alias("recall"),
            support.cast("bigint").alias("support"),
        ).withColumn("f1", zero(_ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))))

    neg = stats("tn", "fn", "fp", F.col("tn") + F.col("fp"), "0")
    pos = stats("tp", "fp", "fn", F.col("tp") + F.col("fn"), "1")
    both = neg.unionByName(pos)
    total = F.sum("support")
    macro = both.agg(
        F.lit("macro avg").alias("class"), F.avg("precision").alias("precision"), F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"), total.alias("support"),
    )
    weighted = both.agg(
        F.lit("weighted avg").alias("class"),
        zero(_ratio(F.sum(F.col("precision") * F.col("support")), total)).alias("precision"),
        zero(_ratio(F.sum(F.col("recall") * F.col("support")), total)).alias("recall"),
        zero(_ratio(F.sum(F.col("f1") * F.col("support")), total)).alias("f1"),
        total.alias("support"),
    )
    cols = ["class", "precision", "recall", "f1", "support"]
    return both.select(cols).unionByName(macro.select(cols)).unionByName(weighted.select(cols))


def curve_area(curve: DataFrame, x: str, y: str, order: str, descending: bool = True,
               max_buckets: int = 1024, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Trapezoid area under any table of curve points taken in ``order``.

    Points with a null ``order`` value come first (a curve's start point).  Each
    segment needs the previous point; instead of ordering the whole curve in
    one task, points are cut into range buckets of ``order``, the previous point
    is found with ``lag`` inside each bucket, and each bucket's first point is
    joined to the last point of the bucket before it (one row per bucket).
    """
    key = F.col(order).cast("double")
    ordered = curve.select(
        F.when(key.isNull(), F.lit(float("-inf") if descending else float("inf"))).otherwise(-key if descending else key).alias("_k"),
        F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"),
    )
    ordered = materialized(ordered)
    stats = ordered.agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("_k", [i / max_buckets for i in range(1, max_buckets)], 10_000).alias("q")).first()
    wanted = max(1, min(max_buckets, math.ceil((stats["n"] or 0) / rows_per_bucket)))
    step = max_buckets / wanted
    cuts = sorted({stats["q"][int(round(k * step)) - 1] for k in range(1, wanted)}) if stats["q"] and wanted > 1 else []
    cuts = [c for c in cuts if math.isfinite(c)]
    if cuts:
        pts = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol="_k", outputCol="_b").setHandleInvalid("keep").transform(ordered)
        pts = pts.withColumn("_b", F.col("_b").cast("int"))
    else:
        pts = ordered.withColumn("_b", F.lit(0))
    w = Window.partitionBy("_b").orderBy("_k")
    seg = pts.withColumn("_px", F.lag("_x").over(w)).withColumn("_py", F.lag("_y").over(w))
    last = pts.groupBy("_b").agg(F.max_by(F.struct("_x", "_y"), "_k").alias("_l"))
    prev = last.select(
        F.col("_l._x").alias("_lx"), F.col("_l._y").alias("_ly"),
        F.lead("_b").over(Window.orderBy("_b")).alias("_b"),
    ).where(F.col("_b").isNotNull())
    seg = seg.join(F.broadcast(prev), "_b", "left").select(
        "_x", "_y",
        F.coalesce("_px", "_lx").alias("_px"), F.coalesce("_py", "_ly").alias("_py"),
    )
    area = (F.col("_x") - F.col("_px")) * (F.col("_y") + F.col("_py")) / 2
    return seg.agg(F.coalesce(F.sum(area), F.lit(0.0)).alias("area"))
