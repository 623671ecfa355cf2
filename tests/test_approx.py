"""Approximate jobs stay within their error bounds, checked against exact counts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from tactful.operators import vectors
from tactful.plans import question_quality, vocabulary


def test_length_quantiles_rank_bounds(spark, root):
    q = spark.read.parquet(f"{root}/questions.parquet").where("target IN (0, 1) AND question_text IS NOT NULL")
    lengths = {t: np.array([r.n for r in q.where(f"target = {t}").select(F.char_length("question_text").alias("n")).collect()])
               for t in (0, 1)}
    rows = question_quality.approx_length_quantiles(spark, root).collect()
    assert len(rows) == 6
    for r in rows:
        arr = lengths[r.target]
        n = len(arr)
        assert r.chars in set(arr.tolist())
        assert (arr < r.chars).sum() <= (r.p + 0.01) * n
        assert (arr <= r.chars).sum() >= (r.p - 0.01) * n


def test_top_tokens_bounds(spark, root):
    docs = vectors.question_tokens(spark.read.parquet(f"{root}/questions.parquet"))
    counts = {r.token: r.n for r in docs.select(F.explode("tokens").alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    got = {r.token: r.occurrences for r in vocabulary.approx_top_tokens(spark, root).collect()}
    assert len(got) == min(100, len(counts))
    for token, est in got.items():
        assert abs(est - counts[token]) <= 0.001 * total
    hundredth = sorted(counts.values(), reverse=True)[min(99, len(counts) - 1)]
    for token, n in counts.items():
        if n > hundredth + 0.002 * total:
            assert token in got
