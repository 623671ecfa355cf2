"""Word vectors learned from texts, and the sentence flow that uses them."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from tactful.ml import flows
from tactful.ml.learned_vectors import company, learn_word_vectors, meetings, text_blocks
from tests.conftest import data_dir


def test_meetings_are_those_of_a_plain_count(spark):
    texts = [["a", "b", "a", "c"], ["c"], [], ["b", "b", "d", "e", "a"]]
    want = Counter()
    for tokens in texts:
        for i, token in enumerate(tokens):
            for other in tokens[i + 1:i + 3]:
                if token != other:
                    want[token, other] += 1
                    want[other, token] += 1
    found = meetings(spark.createDataFrame([(t,) for t in texts], "tokens array<string>"), near=2)
    assert {(r.token, r.other): r.n for r in found.collect()} == want


def test_company_is_summed_from_the_texts_as_from_the_table_of_meetings(spark):
    """Made-up texts in several blocks, with words that repeat nearby and a word without a vector."""
    rng = random.Random(5)
    texts = spark.createDataFrame([([rng.choice("abcdefg") for _ in range(rng.randrange(9))],) for _ in range(400)] + [(None,)], "tokens array<string>").repartition(4)
    given = {t: (float(i + 1), [float(i), 1.0 - i]) for i, t in enumerate("abcdef")}
    change = np.array([[1.0, 2.0], [0.0, 1.0]])
    want = {t: np.zeros(2) for t in given}
    for r in meetings(texts, 3).collect():
        if r.token in given and r.other in given:
            root, vector = given[r.other]
            want[r.token] += r.n * (np.array(vector) / root @ change) / given[r.token][0]
    vectors = spark.createDataFrame([(t, *v) for t, v in given.items()], "token string, root double, vector array<double>")
    blocks = text_blocks(texts)
    assert blocks.count() == 4
    found = {r.token: r.vector for r in company(blocks, vectors, 2, 3, change).collect()}
    assert found.keys() == want.keys()
    assert all(np.allclose(found[t], want[t], rtol=1e-5, atol=1e-3) for t in want)


def test_words_in_similar_company_get_similar_vectors(spark):
    """Made-up texts on two subjects."""
    rng = random.Random(2)
    subjects = [[f"{s}{i}" for i in range(12)] for s in ("sea", "car")]
    texts = [(rng.sample(subjects[i % 2], 6),) for i in range(400)]
    rows = learn_word_vectors(spark.createDataFrame(texts, "tokens array<string>"), dim=8).collect()
    vectors = {r.token: np.array(r.vector) / np.linalg.norm(r.vector) for r in rows}
    assert len(vectors) == 24
    alike = lambda a, b: np.mean([vectors[x] @ vectors[y] for x in a for y in b if x != y])
    assert min(alike(s, s) for s in subjects) > alike(*subjects) + 0.3


def test_texts_without_company_have_no_vectors(spark):
    assert learn_word_vectors(spark.createDataFrame([(["a"],), ([],), (None,)], "tokens array<string>")).count() == 0


def test_learned_encoder_beats_hashed_counts_and_is_saved_with_the_model(spark, tmp_path):
    questions = spark.read.parquet(f"{data_dir()}/questions.parquet")
    model = flows.train_learned_encoder(spark, questions, str(tmp_path), reg=0.05)
    hashed = flows.train_hashed_encoder(spark, questions, None, reg=0.05)
    area = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="target").evaluate
    assert area(model.predictions) > max(0.75, area(hashed.predictions))
    again = flows.score(PipelineModel.load(model.path), model.predictions.select("qid", "question_text", "target"), ["qid", "question_text", "target"])
    scores = lambda df: np.array([r.score for r in df.orderBy("qid", "question_text", "target").collect()])
    assert np.allclose(scores(again), scores(model.predictions), rtol=0, atol=1e-12)
