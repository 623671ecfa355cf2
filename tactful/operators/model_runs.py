"""Quality of many training runs at once, from one table of their test predictions."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tactful.operators import metrics
from tactful.operators.ordered import in_ranges, running_totals
from tactful.session import stored


def usable_predictions(predictions: DataFrame) -> DataFrame:
    """Different rows ``qid, model, target, score`` with a label 0 or 1 and a score."""
    sound = F.col("target").isin(0, 1) & F.col("score").isNotNull() & ~F.isnan("score")
    return predictions.where(sound).select("qid", "model", "target", "score").distinct()


def thresholds(scored: DataFrame, run: list[str]) -> DataFrame:
    """One row per run and distinct score, as in ``metrics.threshold_table``: at_pos, at_neg, tp, fp, P, N."""
    per_score = stored(scored.groupBy(*run, "score").agg(F.count_if(F.col("target") == 1).alias("at_pos"), F.count_if(F.col("target") == 0).alias("at_neg")))
    summed = running_totals(per_score, run, [F.desc("score")], ["at_pos", "at_neg"])
    return summed.withColumnsRenamed({"at_pos_through": "tp", "at_neg_through": "fp", "at_pos_total": "P", "at_neg_total": "N"})


def _ratio(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def run_metrics(predictions: DataFrame) -> DataFrame:
    """One row per model: classification report at a threshold of 0.5, accuracy, and areas under the exact curves.

    All runs are summed in one pass; a run of any size is spread over tasks.  Areas are null when a run lacks a class.
    """
    table = thresholds(usable_predictions(predictions), ["model"])
    flagged = lambda c: F.coalesce(F.sum(F.when(F.col("score") > 0.5, F.col(c))), F.lit(0))
    both = (F.first("P") > 0) & (F.first("N") > 0)
    per_run = table.groupBy("model").agg(
        F.first("P").alias("p"), F.first("N").alias("n"), flagged("at_pos").alias("tp"), flagged("at_neg").alias("fp"), F.when(both, metrics.roc_area(table)).alias("roc_auc"),
        F.when(both, metrics.pr_area(table)).alias("pr_auc"), F.when(both, metrics.average_precision(table)).alias("average_precision"))
    c = F.col
    tn, fn, rows = c("n") - c("fp"), c("p") - c("tp"), c("p") + c("n")
    report = per_run.select(
        "model", rows.alias("rows"), _ratio(tn, tn + fn).alias("precision_0"), _ratio(tn, c("n")).alias("recall_0"), c("n").alias("support_0"),
        _ratio(c("tp"), c("tp") + c("fp")).alias("precision_1"), _ratio(c("tp"), c("p")).alias("recall_1"), c("p").alias("support_1"),
        _ratio(c("tp") + tn, rows).alias("accuracy"), "roc_auc", "pr_auc", "average_precision")
    f1 = lambda k: _ratio(2 * c(f"precision_{k}") * c(f"recall_{k}"), c(f"precision_{k}") + c(f"recall_{k}"))
    report = report.withColumns({"f1_0": f1(0), "f1_1": f1(1)})
    for name in ("precision", "recall", "f1"):
        report = report.withColumn(f"macro_{name}", (c(f"{name}_0") + c(f"{name}_1")) / 2).withColumn(
            f"weighted_{name}", (c(f"{name}_0") * c("support_0") + c(f"{name}_1") * c("support_1")) / c("rows"))
    return report.select("model", "rows", *(f"{m}_{k}" for k in (0, 1) for m in ("precision", "recall", "f1", "support")),
                         *(f"{kind}_{m}" for kind in ("macro", "weighted") for m in ("precision", "recall", "f1")), "accuracy", "roc_auc", "pr_auc", "average_precision")


@F.pandas_udf(DoubleType())
def two_sided_p(z: pd.Series) -> pd.Series:
    """The chance that a standard normal value lies as far from 0 as ``z``; Spark SQL has no error function."""
    return z.map(lambda x: math.erfc(abs(x) / math.sqrt(2)), na_action="ignore")


def compare_runs(predictions: DataFrame) -> DataFrame:
    """Each run's ROC area against that of the run before it, on the questions that both scored with the same label.

    The standard error comes from placement values: how a question ranks among those of the other class in one run,
    less how it ranks in the other.  Questions with several different rows in a run are left out there.
    """
    once = usable_predictions(predictions).groupBy("model", "qid").agg(F.count(F.lit(1)).alias("n"), F.first("target").alias("target"), F.first("score").alias("score"))
    once = stored(once.where("n = 1").drop("n"))
    runs = once.select("model").distinct().withColumn("previous_model", F.lag("model").over(Window.orderBy("model"))).where("previous_model is not null")
    runs = stored(runs)
    before = once.select(F.col("model").alias("previous_model"), "qid", "target", F.col("score").alias("previous_score"))
    shared = once.join(runs, "model").join(before, ["previous_model", "qid", "target"])
    sides = F.array(F.struct(F.lit(1).alias("side"), "score"), F.struct(F.lit(-1).alias("side"), F.col("previous_score").alias("score")))
    scored = stored(shared.select("model", "qid", "target", F.inline(sides)))
    table = thresholds(scored, ["model", "side"])
    place = F.when(F.col("target") == 1, F.try_divide(F.col("N") - F.col("fp") + F.col("at_neg") / 2, F.col("N"))).otherwise(
        F.try_divide(F.col("tp") - F.col("at_pos") / 2, F.col("P")))
    placed = scored.join(table, ["model", "side", "score"]).select("model", "qid", "target", "side", place.alias("place"))
    of = lambda side: F.sum(F.when(F.col("side") == side, F.col("place")))
    per_question = placed.groupBy("model", "qid", "target").agg(of(1).alias("now"), of(-1).alias("then"))
    positive = F.col("target") == 1
    spread = lambda which: F.var_samp(F.when(which, F.col("now") - F.col("then"))) / F.count_if(which)
    stats = per_question.groupBy("model").agg(
        F.count_if(positive).alias("positives"), F.count_if(~positive).alias("negatives"), F.avg(F.when(positive, F.col("now"))).alias("roc_auc"),
        F.avg(F.when(positive, F.col("then"))).alias("previous_roc_auc"), F.sqrt(spread(positive) + spread(~positive)).alias("std_error"))
    difference = F.col("roc_auc") - F.col("previous_roc_auc")
    return runs.join(stats, "model", "left").select(
        "model", "previous_model", F.coalesce("positives", F.lit(0)).alias("positives"), F.coalesce("negatives", F.lit(0)).alias("negatives"),
        "roc_auc", "previous_roc_auc", difference.alias("difference"), "std_error", two_sided_p(F.when(F.col("std_error") > 0, difference / F.col("std_error"))).alias("p_value"))


def rising_blocks(rows: list[int], positives: list[int]) -> np.ndarray:
    """For each entry, the first entry of its block, when neighbours are joined until the share of positives rises
    from block to block."""
    blocks: list[tuple[int, int, int]] = []
    for first, (n, p) in enumerate(zip(rows, positives)):
        while blocks and blocks[-1][2] * n >= p * blocks[-1][1]:
            first, more, hits = blocks.pop()
            n, p = n + more, p + hits
        blocks.append((first, n, p))
    starts = np.array([b[0] for b in blocks], np.int64)
    return np.repeat(starts, np.diff(starts, append=len(rows)))


def _block_in_range(part: pd.DataFrame) -> pd.DataFrame:
    part = part.sort_values("_place", ignore_index=True)
    return part.assign(_block=rising_blocks(part["rows"].tolist(), part["positives"].tolist()))


def _share_of_run(blocks: pd.DataFrame) -> pd.DataFrame:
    blocks = blocks.sort_values(["_range", "_block"], ignore_index=True)
    sums = blocks.groupby(rising_blocks(blocks["rows"].tolist(), blocks["positives"].tolist()))[["positives", "rows"]].transform("sum")
    return blocks[["model", "_range", "_block"]].assign(calibrated=sums["positives"] / sums["rows"])


def calibrate_runs(predictions: DataFrame) -> DataFrame:
    """The probability behind each score of each run: ``model, score, rows, positives, calibrated``.

    ``calibrated`` is the isotonic least-squares fit: it never falls as the score rises.  Ranges of scores are fitted
    on their own first, and only their blocks are fitted together.  Shares that rise from block to block need ever
    larger blocks, so even a range of n rows made for it has in the order of n^(2/3) of them, and usual ones far fewer.
    """
    per_score = usable_predictions(predictions).groupBy("model", "score").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("target") == 1).alias("positives"))
    ranged = in_ranges(per_score, [F.col("model"), F.col("score")])
    fitted = stored(ranged.groupBy("model", "_range").applyInPandas(
        _block_in_range, "model string, score double, rows long, positives long, _range long, _place long, _block long"))
    blocks = fitted.groupBy("model", "_range", "_block").agg(F.sum("rows").alias("rows"), F.sum("positives").alias("positives"))
    shares = stored(blocks.groupBy("model").applyInPandas(_share_of_run, "model string, _range long, _block long, calibrated double"))
    return fitted.join(shares, ["model", "_range", "_block"]).select("model", "score", "rows", "positives", "calibrated")
