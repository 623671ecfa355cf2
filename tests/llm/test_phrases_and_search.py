"""Frequent phrases and ranked search, against plain versions (all texts are made up)."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tactful.llm import collocations, search
from tests.llm.test_text_operators import ODD, SCHEMA, documents, lowered, prose

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def phrases_by_hand(rows, most: int, least: int) -> set:
    count, total = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered(text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            count.update((lang or "und", *words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    within = defaultdict(int)
    for phrase, a in count.items():
        if len(phrase) == 4:
            for part in (phrase[:3], (phrase[0], *phrase[2:])):
                within[part] = max(within[part], a)
    ranked = defaultdict(list)
    for (lang, *words), a in count.items():
        if len(words) > 1 and a >= least and 100 * within[lang, *words] < 50 * a:
            l_r = lambda k: (count[lang, *words[:k]], count[lang, *words[k:]])
            score, k = min((1_000_000 * a * a // math.prod(l_r(k)), k) for k in range(1, len(words)))
            ranked[lang].append((-score, -a, " ".join(words).encode(), *l_r(k)))
    return {(lang, i, p.decode(), -a, left, r, total[lang], -s) for lang, found in ranked.items() for i, (s, a, p, left, r) in enumerate(sorted(found)[:most], 1)}


@pytest.mark.parametrize("small", [False, True])
def test_phrases_match_plain_counts(spark, monkeypatch, small):
    if small:
        # tables burst and leave for Spark long before the end
        monkeypatch.setattr(collocations, "BURST", 20)
        monkeypatch.setattr(collocations, "CAPACITY", 200)
    random = np.random.default_rng(5)
    common = prose(1, 25).split()
    text = lambda: " ".join(random.choice(common, 60)) + random.choice([". ", ", ", "\n", "\t"]) + "Big red  Fox jumps, big red fox. new York"
    rows = [(text(), str(random.choice(["en", "fr"]))) for _ in range(120)] + [(t, None) for t in ODD] + [(text(), None)] * 11
    table = spark.createDataFrame([(i, t, lang, "s", 1, 0.5, "x", 7) for i, (t, lang) in enumerate(rows)], SCHEMA)
    found = {tuple(r) for r in collocations.collocations(table, most=40, min_count=10).collect()}
    assert found == phrases_by_hand(rows, 40, 10)


def test_words_spelled_like_languages(spark):
    langs = ["en", "de", "es", None, "x\nen", "y\nen"]
    rows = [("en de es und. de en, es de " * (12 + i), lang) for i, lang in enumerate(langs)]
    table = spark.createDataFrame([(i, t, lang, "s", 1, 0.5, "x", 7) for i, (t, lang) in enumerate(rows)], SCHEMA)
    found = {tuple(r) for r in collocations.collocations(table).collect()}
    assert found == phrases_by_hand(rows, 2000, 10)


def test_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def ranked_by_hand(texts: dict, items: dict, k: int) -> set:
    counts = {i: Counter(TERM.findall(lowered(t or ""))) for i, t in texts.items()}
    counts = {i: c for i, c in counts.items() if c}
    n, words = len(counts), sum(c.total() for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    found = set()
    for item, text in items.items():
        score = Counter()
        for term in set(TERM.findall(lowered(text or ""))):
            w = math.floor(1000 * math.log((2 * n + 2) / (2 * df[term] + 1)))
            for i, c in counts.items():
                if c[term]:
                    score[i] += w * (10**9 * c[term] // (1000 * c[term] + 8 * (10 + 90 * c.total() * n // words)))
        best = sorted((-s, i) for i, s in score.items() if s > 0)[:k]
        found |= {(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    return found


def test_ranks_match_plain_scores(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_DOCUMENTS", 16)
    random = np.random.default_rng(6)
    words = prose(1, 300).split()
    chance = 1 / np.arange(1, 301)
    text = lambda n: " ".join(random.choice(words, n, p=chance / chance.sum()))
    texts = [*ODD, *(text(int(random.integers(1, 80))) for _ in range(300)), *[text(30)] * 15]
    items = {i: text(int(random.integers(1, 30))) for i in range(20)} | {100: None, 101: "", 102: "unheard", 103: "nul end é", 104: texts[-1]}
    asked = spark.createDataFrame([*items.items(), (0, items[0])], "item_id long, text string").withColumn("doc_id", F.lit("clash"))
    table = documents(spark, texts, repeat_last=False).repartition(3)
    for rounds in (1, 4):
        monkeypatch.setattr(search, "TERMS_AT_ONCE", 1_000_000 if rounds == 1 else 60)
        assert {tuple(r) for r in search.rank(table, asked).collect()} == ranked_by_hand(dict(enumerate(texts)), items, 10)
    assert search.rank(table.limit(0), asked).count() == 0 and search.rank(table, asked.limit(0)).count() == 0


def test_weak_pairs_bring_no_candidates():
    """Terms 0 and 1 never meet in a document, so together they add 5 at most."""
    block = search.Block(np.array([7, 8, 9]), np.array([0, 1, 2]), np.array([5, 5, 6]), np.array([0, 1, 2, 3]))
    pairs = np.array([[0, 1], [2, -1]])
    bounds = np.array([search.joint_impacts(block, p, 1)[0] for p in pairs])
    assert bounds.tolist() == [5, 6]
    assert search.best_of_block(block, bounds, pairs, 6)[0].tolist() == [2]
    assert search.best_of_block(block, bounds, pairs, 12)[0].tolist() == []
    assert search.best_of_block(block, bounds, pairs, 0)[0].tolist() == [0, 1, 2]
