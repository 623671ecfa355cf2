"""Running sums in ranges, and comparisons of training runs, against plain versions."""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from tactful.operators import metrics, model_runs, ordered
from tactful.operators.groups import connected_groups


@pytest.fixture
def many_ranges(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_one_group_is_summed_by_several_tasks(spark, many_ranges):
    rows = [("big", i, i % 7) for i in range(5000)] + [("small", 1, 5), ("small", 0, 2)]
    table = spark.createDataFrame(rows, "kind string, at int, n int").repartition(5)
    assert ordered.in_ranges(table, [F.col("kind"), F.col("at")]).where("kind = 'big'").select("_range").distinct().count() > 1
    found = {(r["kind"], r["at"]): (r["n_through"], r["n_total"]) for r in ordered.running_totals(table, ["kind"], [F.col("at")], ["n"]).collect()}
    sums = list(accumulate(i % 7 for i in range(5000)))
    assert found == {("big", i): (s, sums[-1]) for i, s in enumerate(sums)} | {("small", 0): (2, 7), ("small", 1): (7, 7)}
    places = {r["at"]: r["position"] for r in ordered.numbered(table.where("kind = 'big'"), [F.desc("at")]).collect()}
    assert places == {i: 5000 - i for i in range(5000)}
    assert ordered.numbered(table.limit(0), [F.col("at")]).count() == 0


@pytest.fixture(scope="module")
def predictions(spark):
    """Scores of four runs: an honest one, a coarse one with many ties, a constant one, and one with positives only."""
    random = np.random.default_rng(3)
    rows = []
    for q in range(400):
        label = int(random.random() < 0.3)
        rows += [(f"q{q}", "m1", label, round(float(random.normal(label)), 3)), (f"q{q}", "m2", label if q % 40 else 1 - label, round(float(random.normal(label)), 0)), (f"q{q}", "m3", label, 0.5)]
        rows += [(f"q{q}", "m4", 1, float(q))] * (label + 1)
    rows += [("q1", "m1", 1, 9.0), ("q1", "m1", 0, 9.5), ("x", "m1", None, 0.1), ("y", "m1", 1, None), ("z", "m1", 1, float("nan"))]
    return spark.createDataFrame(rows, "qid string, model string, target int, score double")


def test_metrics_of_all_runs_equal_those_of_each(spark, predictions):
    found = {r["model"]: r for r in model_runs.run_metrics(predictions).collect()}
    assert found["m3"]["roc_auc"] == pytest.approx(0.5) and found["m4"]["roc_auc"] is found["m4"]["pr_auc"] is found["m4"]["average_precision"] is None
    for name in ("m1", "m2"):
        own = model_runs.usable_predictions(predictions).where(F.col("model") == name)
        table = metrics.threshold_table(own, "target", "score")
        areas = table.agg(metrics.roc_area(table).alias("roc_auc"), metrics.pr_area(table).alias("pr_auc"), metrics.average_precision(table).alias("average_precision")).first()
        for area in areas.asDict():
            assert found[name][area] == pytest.approx(areas[area], rel=1e-12)
        report = {r["class"]: r for r in metrics.classification_report(own.withColumn("prediction", (F.col("score") > 0.5).cast("int")), "target").collect()}
        for column, key in (("precision_1", ("1", "precision")), ("recall_0", ("0", "recall")), ("macro_f1", ("macro avg", "f1")), ("weighted_f1", ("weighted avg", "f1"))):
            assert found[name][column] == pytest.approx(report[key[0]][key[1]], rel=1e-12)


def test_comparison_of_runs_matches_all_pairs(predictions):
    rows = model_runs.usable_predictions(predictions).toPandas()
    rows = rows[~rows.duplicated(["model", "qid"], keep=False)]
    found = {r["model"]: r for r in model_runs.compare_runs(predictions).collect()}
    assert sorted(found) == ["m2", "m3", "m4"]
    for now, then in (("m2", "m1"), ("m3", "m2"), ("m4", "m3")):
        both = rows[rows["model"] == now].merge(rows[rows["model"] == then], on=["qid", "target"])
        beats = lambda s: (s[both["target"] == 1].to_numpy()[:, None] > s[both["target"] == 0].to_numpy()) + 0.5 * (s[both["target"] == 1].to_numpy()[:, None] == s[both["target"] == 0].to_numpy())
        a, b = beats(both["score_x"]), beats(both["score_y"])
        row = found[now]
        assert (row["previous_model"], row["positives"], row["negatives"]) == (then, *a.shape)
        if min(a.shape) == 0:
            assert row["roc_auc"] is row["difference"] is row["p_value"] is None
            continue
        d = a - b
        error = math.sqrt(d.mean(axis=1).var(ddof=1) / a.shape[0] + d.mean(axis=0).var(ddof=1) / a.shape[1])
        assert row["roc_auc"] == pytest.approx(a.mean()) and row["difference"] == pytest.approx(d.mean()) and row["std_error"] == pytest.approx(error)
        assert row["p_value"] == pytest.approx(math.erfc(abs(d.mean()) / error / math.sqrt(2)), abs=1e-9)


def test_calibration_over_many_ranges(spark, many_ranges):
    random = np.random.default_rng(5)
    rows = [(f"q{i}", "big", int(random.random() < 0.2 + 0.6 * s), s) for i, s in enumerate(random.random(3000).round(3).tolist())]
    rows += [(f"q{i}", "flat", int(i < 3), 0.5) for i in range(10)] + [("q1", "falling", 1, 0.1), ("q2", "falling", 0, 0.9)]
    found = model_runs.calibrate_runs(spark.createDataFrame(rows, "qid string, model string, target int, score double").repartition(5)).toPandas()
    assert found[found["model"] == "flat"][["rows", "positives", "calibrated"]].values.tolist() == [[10, 3, 0.3]]
    assert found[found["model"] == "falling"]["calibrated"].tolist() == [0.5, 0.5]
    big = found[found["model"] == "big"].sort_values("score")
    n, p = big["rows"].cumsum().to_numpy(), big["positives"].cumsum().to_numpy()
    share = (p[None, :] - np.r_[0, p[:-1]][:, None]) / np.maximum(n[None, :] - np.r_[0, n[:-1]][:, None], 1)  # from a to b
    want = [max(share[a, s:].min() for a in range(s + 1)) for s in range(len(big))]
    assert big["calibrated"].tolist() == pytest.approx(want, rel=1e-12)


def test_groups_of_chains(spark):
    links = [(f"a{i:03}", f"a{i + 1:03}") for i in range(40)] + [("b", f"c{i}") for i in range(50)]
    found = {r["id"]: r["group"] for r in connected_groups(spark.createDataFrame(links, "x string, y string")).collect()}
    assert found == {f"a{i:03}": "a000" for i in range(41)} | {"b": "b"} | {f"c{i}": "b" for i in range(50)}
