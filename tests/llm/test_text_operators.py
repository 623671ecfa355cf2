"""Operators that read texts, against brute force and exact tokenizers, on rows built here (all texts are made up)."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tactful.llm import batches, language, line_quality, near_duplicates, packing, passages, token_counts, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, label string, row int"
WORD = re.compile("[^\x20\x09-\x0d]+")
SYLLABLES = ["ka", "mo", "ri", "tel", "us", "von", "pe", "lin", "gar", "so", "é", "ñu"]


def prose(seed: int, n: int, lead: str = "") -> str:
    random = np.random.default_rng(seed)
    return " ".join(lead + "".join(random.choice(SYLLABLES, random.integers(1, 4))) for _ in range(n))


def edited(text: str, seed: int, changes: int) -> str:
    words = text.split(" ")
    for at in np.random.default_rng(seed).integers(0, len(words), changes):
        words[at] = "changed"
    return " ".join(words)


ODD = [None, "", " \n\t ", "a", "one two three four", "x" * 30_000, "word " * 9_000, "tab\tnew\nline\x0bend\x00nul",
       "A b C d E f", "a B c D e F", "日本語 テキスト", "é é \U0001f600!", "<|endoftext|> it's, don't. 12.5%", "▁ mark ▁▁ <s> <0x0A>"]


def documents(spark, texts, repeat_last: bool = True):
    rows = [(i, t, "en", "s", 1, 0.5, "x", 7) for i, t in enumerate(texts)]
    rows += [rows[-1]] * repeat_last + [(None, "no id at all here", None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    return documents(spark, ODD)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lowered(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def shingle_set(text: str | None) -> set:
    words = WORD.findall(lowered(text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def components(texts: dict[int, str | None]) -> dict[int, int]:
    sets = {i: shingle_set(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for i in texts:
        for j in texts:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def test_near_duplicates_match_all_pairs(spark):
    base = [prose(s, n) for s, n in enumerate([8, 30, 60, 120, 400])]
    texts = [*ODD, *base, *(edited(b, 100 + k, k) for b in base for k in range(1, 7)), *(edited(base[3], s, 2) for s in range(60))]
    texts += [prose(9, 60) + " " + prose(s, 40) for s in range(40, 80)]  # a passage that all of them share
    found = near_duplicates.near_duplicates(documents(spark, texts)).collect()
    want = components(dict(enumerate(texts)))
    assert len(found) == len(texts) + 2
    for row in found:
        if row["doc_id"] is not None:
            assert (row["n_shingles"], row["component_id"]) == (len(shingle_set(texts[row["doc_id"]])), want[row["doc_id"]])
            assert row["kept"] == (row["doc_id"] == row["component_id"])
    stay = near_duplicates.deduplicate(documents(spark, texts))
    assert stay.columns == documents(spark, texts).columns
    assert Counter(r["doc_id"] for r in stay.collect()) == Counter([*set(want.values()), None])


def test_edited_copies_meet_in_their_original(spark):
    """Two copies are too different to be linked, and the original's id is in the middle."""
    original = prose(1, 200).split(" ")
    copies = []
    for k in range(400):
        words = list(original)
        for at in np.random.default_rng(k).choice(40, 5, replace=False) * 5:
            words[at] = f"edit{k}"
        copies.append(" ".join(words))
    texts = [*copies[:200], " ".join(original), *copies[200:]]
    found = near_duplicates.near_duplicates(documents(spark, texts)).where("doc_id is not null")
    assert {r["component_id"] for r in found.collect()} == {0}


def test_pairs_that_every_centre_rejects_are_found(spark, monkeypatch):
    """Pairs of near copies that share a long passage with many other texts, in one block and in several."""
    passage = prose(9, 120)
    texts = [passage + " " + prose(100 + s // 2, 60) + f" end{s}" for s in range(120)]
    want = components(dict(enumerate(texts)))
    assert len(set(want.values())) == 60
    for size in (near_duplicates.BLOCK_SHINGLES, 1000):
        monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", size)
        found = near_duplicates.near_duplicates(documents(spark, texts)).where("doc_id is not null")
        assert {r["doc_id"]: r["component_id"] for r in found.collect()} == want


def test_near_duplicates_of_nothing(empty):
    assert near_duplicates.near_duplicates(empty).collect() == []


def test_packed_ids_are_the_tokenizers(odd, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack(odd, path, longest=64).toPandas()
    assert pieces["sequence_id"].is_unique and (pieces["offset"] == 0).all()
    for doc_id, text in enumerate(ODD[:-1]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        own = pieces[pieces["doc_id"] == doc_id].sort_values("start")
        assert [i for part in own["ids"] for i in part] == ids
        assert all(n & (n - 1) == 0 and n <= 64 for n in own["length"])
        assert list(own["start"]) == [0, *np.cumsum(own["length"])[:-1]]
        assert all(zlib.crc32(np.array(part, "<u4").tobytes()) == crc for part, crc in zip(own["ids"], own["ids_crc32"], strict=True))
    assert packing.pack(empty, path).count() == 0


def test_buckets_hold_one_length(spark, odd, tmp_path):
    packing.write_buckets(packing.pack(odd, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), str(tmp_path / "b"))
    read = spark.read.parquet(str(tmp_path / "b"))
    assert read.where(F.size("ids") != F.col("length")).count() == 0 and read.count() > len(ODD)


def test_token_counts_are_the_tokenizers(odd, empty):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, models, pre_tokenizers

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    special = lambda i: model.is_control(i) or model.is_byte(i)
    # literal text that spells a special piece is ordinary text, so those pieces only serve for single bytes
    tokenizer = Tokenizer(models.Unigram([(model.id_to_piece(i), model.get_score(i) if not special(i) else -1e9) for i in range(model.get_piece_size())], 0, True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    found = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(odd, path).collect()}
    for doc_id, text in enumerate(ODD):
        if "日" not in (text or "") and "\U0001f600" not in (text or "") and "\n" not in (text or "") and "\x00" not in (text or ""):
            assert found[doc_id] == len(tokenizer.encode(text or "", add_special_tokens=False).ids), text
    assert token_counts.count_tokens(empty, path).count() == 0


def test_equal_scores_prefer_the_piece_that_starts_first():
    counter = token_counts.UnigramCounter({"a": -1.0, "b": -1.0, "c": -1.0, "ab": -2.0, "bc": -2.0, "abc": -3.0}, -3.0)
    assert counter["abc"] == 1 and counter["ab"] == 1 and counter["aé"] == 1 + len("é".encode())


def base_by_hand(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), len(repeated)


def test_counting_rules(spark, empty):
    texts = [*ODD, prose(1, 50) + "\n" + prose(1, 50) + "\n##|\n\n##|", prose(2, 7) + " " + prose(2, 7), prose(3, 200)]
    model = line_quality.LineModel()
    for row in line_quality.assess(documents(spark, texts), model).collect():
        if row["doc_id"] is not None:
            counts = tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
            assert counts == base_by_hand(texts[row["doc_id"]])
            assert row["base_failed"] == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
            assert not (row["kept"] and row["base_failed"])
    assert line_quality.assess(empty, model).count() == 0


def test_line_labels_maximise_the_score():
    random = np.random.default_rng(0)
    model = line_quality.LineModel(random.normal(size=(len(line_quality.FEATURES), 2)), random.normal(size=(2, 2)))
    for n in (1, 2, 7):
        x = random.normal(size=(n, len(line_quality.FEATURES)))
        score = lambda y: (x @ model.emit)[np.arange(n), y].sum() + sum(model.move[a, b] for a, b in zip(y, y[1:], strict=False))
        best = max((np.array([i >> k & 1 for k in range(n)]) for i in range(1 << n)), key=score)
        assert list(model.decode(x)) == list(best)


def test_quality_model_keeps_prose_and_drops_symbol_lines(spark):
    junk = lambda s: " ".join(w + "###" for w in prose(s, 40).split())
    rows = [(prose(s, 60) + ".\n" + prose(s + 500, 40) + ".", 1) for s in range(60)] + [(junk(s) + "\n" + junk(s + 500), 0) for s in range(60)]
    model = line_quality.train(spark.createDataFrame(rows, "text string, quality int"))
    kept = {r["doc_id"]: r["kept"] for r in line_quality.assess(documents(spark, [prose(900, 80) + ".", junk(901)]), model).collect()}
    assert kept[0] and not kept[1]


def test_quality_model_learns_from_the_ends_of_long_pages(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(line_quality, "fit", seen.extend)
    page = "\n".join(prose(s, 8) for s in range(70)) + "\n" + prose(0, 8)
    line_quality.train(spark.createDataFrame([(page, 1)], "text string, quality int"))
    assert [len(lines) for lines, _ in seen] == [32, 32, 7]
    assert [int(y) for _, labels in seen for y in labels] == [1] * 70 + [0]


def test_languages_of_held_out_texts(spark, empty):
    marks = {"aa": "tho", "bb": "ñi", "cc": "schu"}
    rows = [(prose(s, 30, lead), lang) for k, (lang, lead) in enumerate(marks.items()) for s in range(k * 100, k * 100 + 40)] + [(prose(1, 9), None), (None, "aa")]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    texts = [prose(700 + i, 30, lead) for i, lead in enumerate(marks.values())] + [None, "", "12 34 --"]
    found = {r["doc_id"]: r for r in language.predict(documents(spark, texts), model).collect()}
    assert [found[i]["lang_pred"] for i in range(6)] == [*marks, "und", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert (model.weights == 0).mean() > 0.5
    assert language.predict(empty, model).count() == 0
    nothing = language.train(spark.createDataFrame([], "text string, lang string"))
    assert {r["lang_pred"] for r in language.predict(documents(spark, texts), nothing).collect()} == {"und"}


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_trie_matches_within_one_edit():
    terms = ["villain", "rogue", "cad"]
    trie = toxicity.Trie()
    for t in terms:
        trie.add(t, 2.0, fuzzy=len(t) >= toxicity.FUZZY_LENGTH)
    trie.add("bru", 1.0, stem=True)
    letters = "vilanrogecdbux"
    near = {t[:i] + c + t[i + k:] for t in terms for i in range(len(t) + 1) for k in (0, 1) for c in ("", *letters)}
    for word in near | {"brutish", "bru", "br", "", "villainous", "v"}:
        want = word.startswith("bru") or word in terms or any(len(t) >= toxicity.FUZZY_LENGTH and edits(word, t) <= 1 for t in terms)
        assert (trie.match(word) is not None) == want, word


def test_long_quotations_are_told_from_abuse():
    trie = toxicity.Trie()
    trie.add("villain", 7.6, fuzzy=True)
    model = toxicity.ToxicityModel(trie)
    said = prose(1, 50) + " villain " + prose(2, 50)
    quoted = [f'They wrote "{said}" in 1900.', f"“{said}”", f"„{said}“", f"« {said} »", f"»{said}«", f"”{said}”", f'A 5" nail. "{said}"', f'“One "two" {said}”']
    plain = [said, f'"One" {said} "two"', f'"{said}', f'{said}"', f"“One” {said} “two”", f'A 5" nail, {said}, a 6" nail']
    assert (model.scores(quoted) < 0.5).all() and (model.scores(plain) > 0.5).all()


def test_toxic_texts_are_told_apart(spark, empty):
    rows = [(prose(s, 40), 0) for s in range(150)] + [(prose(s, 20) + f" you {('villain', 'rogue', 'knave')[s % 3]} " + prose(s + 900, 20), 1) for s in range(60)]
    model = toxicity.train(spark.createDataFrame([*rows, (None, 1), ("x", None)], "text string, toxic int"))
    texts = [prose(5000, 50), prose(5001, 20) + " such a villain", prose(5002, 20) + " VILLAINN " + prose(5003, 20), None, ""]
    scored = toxicity.score(documents(spark, texts), model)
    assert scored.columns == [*SCHEMA.replace(" long", "").replace(" string", "").replace(" double", "").replace(" int", "").split(", "), "toxicity"]
    found = {r["doc_id"]: r["toxicity"] for r in scored.collect()}
    assert found[0] < 0.5 <= found[1] and found[2] > found[0] and found[3] == found[4] < 0.5
    assert toxicity.score(empty, model).count() == 0
    untaught = toxicity.train(spark.createDataFrame([], "text string, toxic int"))
    assert max(r["toxicity"] for r in toxicity.score(documents(spark, texts), untaught).collect()) < 0.5


def test_misspellings_of_rare_terms_are_found(spark):
    """Each of 50 made-up insults is in 2 % of the toxic texts."""
    insults = [f"{a}{b}" for a in ("grum", "sniv", "blath", "dolt", "churl") for b in ("wick", "nozz", "fump", "bath", "dreg", "hock", "jibb", "quat", "yorb", "zeld")]
    rows = [(prose(s, 20), 0) for s in range(1000)] + [(prose(s + 1000, 20) + " " + insults[s % 50], 1) for s in range(200)]
    trie = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    for word in insults:
        assert trie.match(word)[1] == 0 and trie.match("x" + word[1:])[1] == 1, word


def test_repeated_passages_are_cut_once(spark, odd, empty):
    passage = prose(1, 70)
    texts = [prose(10, 60) + "\n" + passage + " " + prose(11, 60), "short " + passage + "\n" + prose(12, 90), prose(13, 80), prose(14, 30) + " " + passage,
             "All rights reserved.\n" + prose(15, 50), "All rights reserved.\n" + prose(16, 50)]
    found = passages.repeated_passages(documents(spark, texts)).collect()
    assert {r["doc_id"] for r in found} == {1, 3}
    assert all(r["first_doc_ids"][0] == 0 and texts[r["doc_id"]].encode()[r["start"]:r["stop"]].decode() in passage for r in found)
    left = {r["doc_id"]: r for r in passages.remove_repeats(documents(spark, texts)).collect()}
    assert [left[i]["text"] == t for i, t in enumerate(texts)] == [True, False, True, False, True, True]
    assert all(prose(12, 90) in left[1]["text"] and left[i]["row"] == 7 for i in range(6))
    assert passages.remove_repeats(odd).count() == len(ODD) + 2
    assert passages.repeated_passages(empty).count() == 0


def test_chunks_do_not_depend_on_neighbours():
    import pyarrow as pa

    text = prose(3, 300)
    alone = passages.chunks(pa.array([text], pa.large_string()))[-1]
    row, *_, digest = passages.chunks(pa.array([prose(4, 50), text, "", text], pa.large_string()))
    assert list(digest[row == 1]) == list(alone) == list(digest[row == 3])
    shifted = passages.chunks(pa.array(["inserted words " + text], pa.large_string()))[-1]
    assert len(set(alone) & set(shifted)) >= len(alone) - 3


def test_slices_cover_every_row():
    import pyarrow as pa

    texts = pa.array([*ODD, "y" * 50, None])
    seen = [(first + i, t) for first, part in batches.slices(texts, 40) for i, t in enumerate(part.to_pylist())]
    assert seen == [(i, t or "") for i, t in enumerate([*ODD, "y" * 50, None])]


def test_different_texts_under_one_id_both_stay(spark):
    """Texts that share an id, one of which has a copy elsewhere; the exact repeat of a row goes."""
    rows = [(5, prose(1, 60)), (5, prose(2, 60)), (3, prose(2, 60)), (5, prose(1, 60)), (8, None), (9, "")]
    stay = near_duplicates.deduplicate(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, stay), key=str) == sorted([(5, prose(1, 60)), (3, prose(2, 60)), (8, None), (9, "")], key=str)
