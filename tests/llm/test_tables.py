"""Nearest vectors, source mixing and the page archive, on small tables built here."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from tactful.llm import jobs, mixing, nearest, web_archive
from tactful.llm.components import connected_components


def test_nearest_match_brute_force(spark):
    random = np.random.default_rng(1)
    vectors = random.normal(size=(400, 8)).astype(np.float32)
    vectors[100:160] = vectors[7]  # many ties
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(1000, None, "x"), (1001, [0.0] * 8, "x"), (1002, [float("nan")] * 8, "x"), (1003, [1.0, None] * 4, "x"), (1004, [1.0], "x"), (1005, [float("inf")] * 8, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score string")
    found = nearest.nearest(table, F.col("vec_id") % 20 == 0, k=10, query_block=8, candidate_block=64).collect()
    exact = vectors.astype(float)
    for query in range(0, 400, 20):
        distance = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        want = [int(i) for i in np.lexsort((np.arange(400), distance)) if i != query][:10]
        own = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["vec_id"] for r in own] == want and np.allclose([r["score"] for r in own], distance[want], rtol=1e-12)
    assert len(found) == 200


def test_nearest_with_few_or_no_candidates(spark):
    schema = "vec_id long, embedding array<float>"
    two = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], schema)
    assert [(r["query_id"], r["vec_id"]) for r in nearest.nearest(two, F.col("vec_id") == 0).collect()] == [(0, 1)]
    assert nearest.nearest(spark.createDataFrame([], schema), F.lit(True)).count() == 0


def mixed(spark, rows, **options):
    table = spark.createDataFrame(rows, "doc_id long, text string, kind string, lang string, slot string, epoch string")
    return mixing.mix(table, {"kind": F.col("kind"), "lang": F.col("lang")}, **options)


def documents(kind, lang, n, words, start):
    return [(start + i, "w " * words, kind, lang, "s", "e") for i in range(n)]


def test_mix_meets_weights(spark):
    rows = documents("a", "x", 400, 10, 0) + documents("a", "y", 400, 10, 1000) + documents("b", "x", 400, 10, 2000)
    taken = mixed(spark, rows, weights={"kind": {"a": 3, "b": 1}, "lang": {"x": 2}}, budget=4000)
    words = {(r["kind"], r["lang"]): r["n"] * 10 for r in taken.groupBy("kind", "lang").agg(F.count("*").alias("n")).collect()}
    assert words == {("a", "x"): 2000, ("a", "y"): 1000, ("b", "x"): 1000}
    assert taken.columns == ["doc_id", "text", "kind", "lang", "slot", "epoch"]
    again = mixed(spark, rows[::-1], weights={"kind": {"a": 3, "b": 1}, "lang": {"x": 2}}, budget=4000)
    assert sorted(r["doc_id"] for r in taken.collect()) == sorted(r["doc_id"] for r in again.collect())


def test_siblings_take_a_shortage_before_other_families(spark):
    rows = documents("a", "x", 10, 10, 0) + documents("a", "y", 1000, 10, 1000) + documents("b", "x", 1000, 10, 5000)
    taken = mixed(spark, rows, weights={}, budget=8000, max_epochs=2)
    words = {(r["kind"], r["lang"]): r["n"] * 10 for r in taken.groupBy("kind", "lang").agg(F.count("*").alias("n")).collect()}
    assert words == {("a", "x"): 200, ("a", "y"): 3800, ("b", "x"): 4000}
    assert taken.where("kind = 'a' and lang = 'x'").groupBy("doc_id").agg(F.count("*").alias("n"), F.max("epoch").alias("e")).where("n != 2 or e != 1").count() == 0


def shared(node: dict, weights: dict, budget: float, most: int, depth: int = 0) -> dict:
    """Budgets by plain recursion; a leaf is a number of tokens."""
    def capacity(child, name, level):
        if weights[level].get(name, 1) <= 0:
            return 0
        return child * most if not isinstance(child, dict) else sum(capacity(c, n, level + 1) for n, c in child.items())

    room, given = {n: capacity(c, n, depth) for n, c in node.items()}, {}
    left, waiting = budget, {n for n in node if room[n] > 0}
    while waiting:
        whole = sum(weights[depth].get(n, 1) for n in waiting)
        share = {n: left * weights[depth].get(n, 1) / whole for n in waiting}
        full = {n for n in waiting if room[n] <= share[n]}
        given |= {n: room[n] if n in full else share[n] for n in (full or waiting)}
        left -= sum(room[n] for n in full)
        waiting = waiting - full if full else set()
    found = {}
    for name, child in node.items():
        own = given.get(name, 0)
        found |= {(name, *k): v for k, v in shared(child, weights, own, most, depth + 1).items()} if isinstance(child, dict) else {(name,): own}
    return found


def test_budgets_match_plain_recursion(spark):
    for seed in range(4):
        random = np.random.default_rng(seed)
        weights = [{n: float(random.integers(0, 4)) for n in "abcd"} for _ in range(3)]
        tree = {a: {b: {c: int(random.integers(1, 1000)) for c in "abcd"[:random.integers(1, 5)]} for b in "abcd"[:random.integers(1, 5)]} for a in "abc"}
        rows = [(a, b, c, n) for a, x in tree.items() for b, y in x.items() for c, n in y.items()]
        found = mixing.leaf_budgets(spark.createDataFrame(rows, "a string, b string, c string, tokens long"), ["a", "b", "c"], dict(zip("abc", weights, strict=True)), 9000, 2)
        budgets = {tuple(r[f"n{i}"][1:] for i in (1, 2, 3)): r["budget"] for r in found.collect()}
        want = shared(tree, weights, 9000, 2)
        assert budgets.keys() == want.keys() and all(abs(budgets[k] - want[k]) < 1e-6 for k in want), seed


def test_mix_of_odd_rows(spark):
    odd = [(1, None, None, None, None, None), (2, "", "a", "x", "s", "e"), (None, "some words", "a", None, "s", "e"), (3, "w " * 50_000, "a", "x", "s", "e"), (3, "w " * 50_000, "a", "x", "s", "e")]
    assert mixed(spark, odd, weights={}, budget=1e9, max_epochs=3).where("text like 'w%'").count() == 6
    assert mixed(spark, odd, weights={"kind": {"a": 0}}).where("text like 'w%'").count() == 0
    assert mixed(spark, [], weights={}).count() == 0


def test_archive_gives_back_every_record(spark, tmp_path):
    # made-up pages
    long = "<p>é</p>" * 300
    pages = [(1, "http://a.example/", long), (2, "http://b.example/\r\nX: 1", long), (3, None, "short"), (4, "u", "short"), (5, "u", None), (6, "u", ""), (9, "u", long), (7, "u", long + "!")]
    path = str(tmp_path / "archive")
    web_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit("clash")), path)
    records = {r["page_id"]: r for r in web_archive.read_records(spark, path).collect()}
    assert {i: r["refers_to"] for i, r in records.items()} == {1: 9, 2: 9, 3: None, 4: None, 5: None, 6: None, 7: None, 9: None}
    for page_id, url, html in pages:
        payload = (html or "").encode()
        record = records[page_id]
        head, _, rest = bytes(record["record"]).partition(b"\r\n\r\n")
        assert bytes(record["payload"]) == payload
        assert rest == (b"" if record["record_type"] == "revisit" else payload) + b"\r\n\r\n"
        assert f"Content-Length: {len(rest) - 4}".encode() in head.split(b"\r\n")
        assert (b"WARC-Target-URI" in head) == (url is not None)
    assert spark.read.parquet(f"{path}/payloads").count() == 4
    index = {r["page_id"]: r["payload_bytes"] for r in web_archive.read_index(spark, path).collect()}
    assert index == {p: len((h or "").encode()) for p, _, h in pages}


def test_archived_pages_of_a_folder(spark, tmp_path):
    """Digests of the rebuilt payloads; repeated rows give repeated records; an empty table an empty archive."""
    # made-up pages
    pages = [(1, "u", "<p>é</p>" * 300), (2, "u", "<p>é</p>" * 300), (2, "u", "<p>é</p>" * 300), (3, None, None), (4, "u", "x" * 999), (5, "u", "x" * 999)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    table.write.parquet(str(tmp_path / "pages.parquet"))
    found = sorted(tuple(r) for r in jobs.archived_pages(spark, str(tmp_path)).collect())
    want = [(i, len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest(), "revisit" if i == 1 else "response", 2 if i == 1 else None) for i, _, h in pages]
    assert found == sorted(want)
    table.limit(0).write.parquet(str(tmp_path / "none" / "pages.parquet"))
    assert jobs.archived_pages(spark, str(tmp_path / "none")).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 700)]
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame([*chain, *star, (7, 3), (3, 7)], "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 500 for i in range(500, 700)}, 3: 3, 7: 3}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
