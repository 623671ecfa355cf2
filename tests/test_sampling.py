"""Splits and samples: disjoint, complete, key-stable and independent of partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from tactful.operators import sampling


def test_keyed_split_is_disjoint_complete_and_stable(spark, root):
    q = spark.read.parquet(f"{root}/questions.parquet")
    parts = sampling.random_split(q, (0.7, 0.2, 0.1), seed=100, key="qid")
    counts = [p.count() for p in parts]
    assert sum(counts) == q.count()
    ids = [set(r.qid for r in p.select("qid").distinct().collect()) for p in parts]
    assert not (ids[0] & ids[1]) and not (ids[0] & ids[2]) and not (ids[1] & ids[2])
    again = sampling.random_split(q.repartition(13), (0.7, 0.2, 0.1), seed=100, key="qid")
    assert [sorted(p.collect(), key=repr) for p in again] == [sorted(p.collect(), key=repr) for p in parts]


def test_two_way_keyed_split_matches_the_split_column(spark, root):
    q = spark.read.parquet(f"{root}/questions.parquet")
    train, test = sampling.random_split(q, (0.8, 0.2), seed=100, key="qid")
    marked = sampling.keyed_split(q, "qid", 100, 0.8)
    assert train.count() == marked.where("split = 'train'").count()
    assert test.count() == marked.where("split = 'test'").count()


def test_stratified_sample_with_and_without_key(spark, root):
    q = spark.read.parquet(f"{root}/questions.parquet")
    keyed = sampling.stratified_sample(q, "target", {0: 0.8, 1: 0.8}, seed=42, key="qid")
    by_table = sampling.stratified_keyed_sample(q, sampling.strata_fractions(q, "target", 0.8), "target", "qid", 42)
    assert sorted(keyed.collect(), key=repr) == sorted(by_table.collect(), key=repr)
    plain = sampling.stratified_sample(q, "target", {0: 0.5, 1: 1.0}, seed=1)
    assert plain.where("target = 1").count() == q.where("target = 1").count()
    assert plain.where(F.col("target").isNull()).count() == 0


def test_class_weights_balance(spark, root):
    q = spark.read.parquet(f"{root}/questions.parquet")
    w = sampling.add_class_weights(q, "target")
    pos, other = w.agg(F.sum(F.when(F.col("target") == 1, F.col("weight"))),
                       F.sum(F.when(F.col("target") == 1, None).otherwise(F.col("weight")))).first()
    assert abs(pos - other) < 1e-6


def test_capped_rows_narrowing_is_exact(spark, root):
    q = spark.read.parquet(f"{root}/questions.parquet")
    order = [F.col("qid").asc(), F.col("question_text").asc_nulls_first(), F.col("target").asc_nulls_first()]
    for n in (1, 7, 150, 1000):
        narrowed = sampling.cap_rows(q, n, order, lead="qid").orderBy("rn").collect()
        plain = sampling.cap_rows(q, n, order).orderBy("rn").collect()
        assert narrowed == plain
        assert [r.rn for r in narrowed] == list(range(1, n + 1))


def test_order_proxy_is_monotone(spark):
    words = ["", "a", "ab", "ab\\u0000", "abc", "abcdefgh", "abcdefgz", "b", "é", "zz"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    rows = sorted(df.select("w", sampling.order_proxy("w").alias("p")).collect(), key=lambda r: r.w.encode())
    assert all(a.p <= b.p for a, b in zip(rows, rows[1:]))
