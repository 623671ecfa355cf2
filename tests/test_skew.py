"""Hot keys: one client sends a third of all requests in one hour, one request is
redelivered hundreds of times, one text is a third of all requests.  The jobs
must still give exactly the brute-force answer."""

from __future__ import annotations

import datetime as dt
import json
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tactful.operators import sampling, vectors
from tactful.sources.tables import QUESTIONS, SUBMISSIONS


@pytest.fixture(scope="module")
def skewed_root(spark, tmp_path_factory):
    """Made-up request log and labelled questions with extreme hot keys."""
    rng = random.Random(11)
    t0 = dt.datetime(2026, 3, 5, 10, 0, 0)
    rows, rid = [], 0
    hot_text = "Why is this the same text again?"
    for i in range(3000):
        rid += 1
        hot = i % 3 == 0
        client = "c-hot0000000" if hot else (None if i % 50 == 1 else f"c-{rng.randrange(200):012x}")
        received = t0 + dt.timedelta(minutes=(rng.randrange(50) if hot else rng.randrange(600)))
        text = hot_text if i % 3 != 2 else f"question {rng.randrange(400)}?"
        payload = json.dumps({"question_text": text}) if i % 40 else "{bad"
        copies = 400 if i == 7 else 1
        for _ in range(copies):
            rows.append((rid, received, received + dt.timedelta(seconds=5), client, payload))
    root = str(tmp_path_factory.mktemp("skewed"))
    spark.createDataFrame(rows, SUBMISSIONS).repartition(7).write.parquet(f"{root}/submissions.parquet")
    questions = [("q1", hot_text, 1), ("q2", hot_text, 0), ("q3", "question 5?", None)]
    spark.createDataFrame(questions, QUESTIONS).write.parquet(f"{root}/questions.parquet")
    return root, pd.DataFrame(rows, columns=[f.name for f in SUBMISSIONS.fields])


def requests(log: pd.DataFrame) -> pd.DataFrame:
    req = log.drop_duplicates("request_id").copy()
    req["valid"] = req.payload != "{bad"
    req["text"] = req.payload.map(lambda p: json.loads(p)["question_text"] if p != "{bad" else None)
    return req


@pytest.fixture
def early_splits(spark):
    """Settings under which a few thousand rows already count as a hot key and nothing is broadcast unasked."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    }
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_token_is_split_in_the_dictionary_join(spark, early_splits):
    token = F.when(F.col("id") % 3 > 0, "the").otherwise(F.concat(F.lit("w"), "id"))
    occurrences = spark.range(0, 9000, 1, 8).select("id", token.alias("token"))
    words = spark.createDataFrame([("the", [1.0, 2.0]), ("the", [3.0, 4.0]), ("w0", [5.0, 6.0])], "token string, vector array<double>")
    joined = vectors.lookup_join(occurrences, vectors.dictionary(words, 2), dim=2, limit_bytes=0)
    assert "skew=true" in final_plan(joined)
    assert joined.where("vector = array(2D, 3D)").count() == 6000


def test_class_fractions_are_broadcast(spark, early_splits):
    rows = spark.range(100).select(F.col("id").cast("string").alias("qid"), (F.col("id") % 2).cast("int").alias("target"))
    sample = sampling.stratified_keyed_sample(rows, sampling.strata_fractions(rows))
    assert "BroadcastHashJoin" in final_plan(sample)
