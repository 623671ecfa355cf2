"""Small exact cases: tokens, payloads, white space, NFC, pooling, hashed counts."""

from __future__ import annotations

import unicodedata

import pytest
from pyspark.sql import functions as F

from tactful.functions import text as tx
from tactful.operators import vectors


def test_tokens(spark):
    cases = {
        "Why isn't it well-known?": ["Why", "isn't", "it", "well-known", "?"],
        "¿Qué hora es?": ["¿", "Qué", "hora", "es", "?"],
        "(3.5%)": ["(", "3", ".", "5", "%", ")"],
        "   ": [],
        "e\u0301te": ["e", "\u0301", "te"],
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r.t: r.tokens for r in df.select("t", tx.tokens("t").alias("tokens")).collect()}
    for text, want in cases.items():
        assert got[text] == want
    assert got[None] == []


def test_blank_and_collapse(spark):
    df = spark.createDataFrame([("",), (" \t\n 　",), (" a  b ",), ("x",)], "t string")
    rows = df.select("t", tx.is_blank("t").alias("b"), tx.collapse_spaces("t").alias("c")).collect()
    assert [r.b for r in rows] == [True, True, False, False]
    assert rows[2].c == "a b"


def test_nfc(spark):
    decomposed = "Café"
    df = spark.createDataFrame([(decomposed,), (None,)], "t string")
    got = [r.n for r in df.select(tx.nfc(F.col("t")).alias("n")).collect()]
    assert got == [unicodedata.normalize("NFC", decomposed), None]


@pytest.fixture(scope="module")
def small_dictionary(spark):
    return spark.createDataFrame([("a", [1.0, 2.0, 3.0]), ("b", [3.0, 4.0, 6.0])], "token string, vector array<double>")


@pytest.mark.parametrize(
    "tokens,mean,legacy",
    [
        (["a"], [1, 2, 3], [1, 2, 1]),
        (["a", "b"], [2, 3, 4.5], [4, 6, 7 / 3]),
        (["b", "a"], [2, 3, 4.5], [4, 6, 5 / 3]),
        (["a", "z"], [0.5, 1, 1.5], [1, 2, 1 / 3]),
        ([], [0, 0, 0], [0, 0, 0]),
    ],
)
def test_pooling(spark, small_dictionary, tokens, mean, legacy):
    docs = spark.createDataFrame([("d", tokens)], "qid string, tokens array<string>")
    m = vectors.pool_mean(docs, small_dictionary, ["qid"], 3).first()
    g = vectors.pool_legacy(docs, small_dictionary, ["qid"], 3).first()
    assert m.doc_vector == pytest.approx(mean)
    assert g.doc_vector == pytest.approx(legacy)
    assert m.n_tokens == len(tokens)
    assert m.n_oov == tokens.count("z")


def test_hashed_counts_sum_to_token_count(spark):
    df = spark.createDataFrame([("a a b ? Why",), ("",)], "t string").withColumn("tokens", tx.tokens("t"))
    rows = vectors.with_hashed_counts(df, "tokens", "e", 512, 0).collect()
    assert [sum(r.e) for r in rows] == [5.0, 0.0]
    assert all(len(r.e) == 512 for r in rows)
    assert max(rows[0].e) >= 2.0


def test_vectors_travel_once_per_block_of_documents(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_TOKENS", 40, raising=False)
    known = {"a": [1.0, 2.0], "b": [4.0, -8.0]}
    docs = [(i, ["a", "b", "z"] * (i % 4)) for i in range(60)] + [(60, None)]
    words = spark.createDataFrame(list(known.items()), "token string, vector array<double>")
    pooled = vectors.pool_mean(spark.createDataFrame(docs, "id int, tokens array<string>"), words, ["id"], 2)
    found = {r.id: (r.doc_vector, r.n_tokens, r.n_oov) for r in pooled.collect()}
    mean = pytest.approx([5 / 3, -2.0])
    assert found == {i: (mean, len(t), len(t) // 3) if t else ([0.0, 0.0], 0, 0) for i, t in docs}
    # no row per word of a document carries a vector
    assert "ObjectHashAggregate" not in pooled._jdf.queryExecution().executedPlan().toString()
