"""The corpus pipeline, stage by stage, on a small table with planted rows."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tactful.session import stored
from tests.conftest import data_dir


def test_every_stage_takes_effect(spark):
    """Toxicity is learned from a larger table's labels; this one labels too few documents.

    The planted texts are made up: a copy of a clean document, and a passage that two others share.
    """
    root = data_dir("sf0.01")
    documents = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    toxic, clean = ({r.doc_id for r in labels.where(F.col("toxic") == x).collect()} for x in (1, 0))
    passage = " ".join(f"harbour{i} crane{i * 7}" for i in range(60))
    alone = lambda name: " ".join(f"{name}{i}" for i in range(90))
    texts = {10**9: alone("reef"), 10**9 + 1: alone("reef"), 10**9 + 2: f"{alone('moss')} {passage}", 10**9 + 3: f"{alone('fern')} {passage} {alone('clay')}"}
    like = documents.where("source is not null and lang = 'en'").limit(1).drop("doc_id", "text")
    planted = spark.createDataFrame(list(texts.items()), "doc_id long, text string").crossJoin(like).select(documents.columns)
    docs, after = stored(documents.unionByName(planted)), {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stored(stage(spark, docs, data_dir("sf0.1")))
        after[name] = docs
        if name != "packing":
            assert docs.columns == before.columns
            assert docs.select("doc_id").subtract(before.select("doc_id")).isEmpty()
    ids = {name: {r.doc_id for r in df.select("doc_id").collect()} for name, df in after.items()}
    every = {r.doc_id for r in documents.select("doc_id").collect()}
    assert len(ids["toxicity"] & toxic) < 0.2 * len(toxic & every)
    assert len(ids["toxicity"] & clean) > 0.95 * len(clean & every)
    assert set(texts) <= ids["toxicity"]
    assert set(texts) & ids["near_duplicates"] == set(texts) - {10**9 + 1}
    held = after["repeated_passages"].where(F.contains("text", F.lit("harbour30 crane210"))).collect()
    assert [r.doc_id for r in held] == [10**9 + 2]
    assert ids["packing"] == ids["mixing"]
