"""Benchmark passages in documents, against a plain search (all texts are made up)."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tactful.llm import contamination
from tests.llm.test_text_operators import ODD, documents, lowered, prose

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def by_hand(text: str | None, items: list[tuple]) -> tuple:
    words = WORD.findall(lowered(text or ""))
    hit, held = set(), set()
    for item_id, item in items:
        asked = WORD.findall(lowered(item or ""))
        size = min(10, len(asked))
        windows = {tuple(asked[i:i + size]) for i in range(len(asked) - size + 1)} if asked else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                held.add(item_id)
    return len(words), len(hit), sorted(str(i) for i in held if i is not None)


def test_passages_match_a_plain_search(spark):
    passage = prose(1, 40)
    items = [(1, passage), (2, "Short Item!"), (10, prose(2, 12)), (3, None), (4, ""), (5, passage), (6, "one two three four"), (7, prose(3, 9)), (None, prose(4, 11)), (8, "word " * 11)]
    cut = passage.split()
    texts = [*ODD, prose(20, 30) + " " + passage.upper() + ", " + prose(21, 30), " ".join(cut[:10]), " ".join(cut[:9]), "a short-item", " ".join(cut[25:]) + " " + " ".join(cut[:12]),
             prose(2, 12) + ". " + prose(3, 9), prose(4, 11), " ".join(cut[:9]) + " other " + " ".join(cut[9:]), (" ".join(cut[3:14]) + "\n") * 3]
    table = documents(spark, texts)
    asked = spark.createDataFrame(items, "item_id long, text string").withColumn("doc_id", F.lit("clash"))
    found = contamination.assess(table, asked).collect()
    assert len(found) == len(texts) + 2
    for row in found:
        text = texts[row["doc_id"]] if row["doc_id"] is not None else "no id at all here"
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == by_hand(text, items), text


def test_nothing_to_look_for_or_in(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    table = documents(spark, ["some words", None])
    assert {r["n_hit"] for r in contamination.assess(table, none).collect()} == {0}
    assert contamination.assess(table.limit(0), none).count() == 0
