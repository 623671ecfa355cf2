"""Toxic documents by a learned lexicon, matched in spite of misspellings and judged in context.

Lexicon terms and productive word stems lie in a trie.  A Levenshtein automaton walks the trie along each
word of a text, so a term is found with one wrong, missing or extra letter.  Matches close together add up,
and matches inside quotation marks count separately, so that quoting is told from abuse.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from tactful.llm import batches
from tactful.session import stored

WORD = re.compile(r"[^\W\d_]+")
QUOTES = re.compile(r"[\"“”„«»]")
#: What may close a quotation that each mark opens.
CLOSERS = {'"': '"', "“": "”", "”": "”", "„": "“”", "«": "»", "»": "«"}
#: A mark that ends a word or sentence and starts no word, as in 5", opens nothing.
ENDING = re.compile(r"(?<=[\w.!?…]).(?!\w)")
#: Shorter terms must match exactly.
FUZZY_LENGTH = 5
#: Words whose matches a task remembers.
KNOWN_WORDS = 1_000_000
STEM_LENGTHS = (4, 5, 6, 7)
WINDOW_WORDS_APART = 200


def quotations(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Where quotations start, and how far those that started by then reach; marks without a partner quote nothing."""
    waiting: dict[str, tuple[int, str]] = {}
    pairs = []
    for found in QUOTES.finditer(text):
        mark, at = found[0], found.start()
        if mark in waiting:
            start = waiting[mark]
            pairs.append((start[0], at))
            waiting = {closer: x for closer, x in waiting.items() if x != start}
        elif not ENDING.match(text, at):
            for closer in CLOSERS[mark]:
                if closer not in waiting or waiting[closer][1] != mark:
                    waiting[closer] = at, mark
    starts, stops = np.array(sorted(pairs), int).reshape(-1, 2).T
    return starts, np.maximum.accumulate(stops)


@lru_cache(maxsize=1)
def _known_matches(lexicon: str) -> dict[str, tuple[float, int] | None]:
    """What this task has found for each word so far."""
    return {}


@dataclass
class Trie:
    """Terms of the lexicon; a stem ends in a node that accepts whatever follows.

    Node 0 is the root of all terms.  Terms that may be misspelled are also held under node 1, which keeps the
    automaton's work small however many terms there are.
    """

    next: list[dict[str, int]] = field(default_factory=lambda: [{}, {}])
    weight: list[float] = field(default_factory=lambda: [0.0, 0.0])
    stem: list[bool] = field(default_factory=lambda: [False, False])
    heads: set[tuple[int, str]] = field(default_factory=set)
    tails: set[tuple[int, str]] = field(default_factory=set)
    version: str = ""

    def add(self, term: str, weight: float, stem: bool = False, fuzzy: bool = False) -> None:
        for node in (0, 1) if fuzzy else (0,):
            for letter in term:
                if letter not in self.next[node]:
                    self.next[node][letter] = len(self.next)
                    self.next.append({})
                    self.weight.append(0.0)
                    self.stem.append(False)
                node = self.next[node][letter]
            self.weight[node], self.stem[node] = weight, stem
        if fuzzy:
            self.heads.add((len(term), term[:len(term) // 2]))
            self.tails.add((len(term), term[len(term) // 2:]))
        self.version = uuid4().hex

    def matches(self, words: set[str]) -> dict[str, tuple[float, int]]:
        """The matches of those ``words`` that have one; each word is looked up once per task."""
        known = _known_matches(self.version)
        if len(known) > KNOWN_WORDS:
            known.clear()
        for word in words - known.keys():
            known[word] = self.match(word)
        return {w: m for w in words if (m := known[w])}

    def match(self, word: str) -> tuple[float, int] | None:
        """(weight, edits) of the term or stem that ``word`` is, else of the best term one edit away."""
        node, found = 0, 0.0
        for letter in word:
            node = self.next[node].get(letter, -1)
            if node < 0:
                break
            if self.stem[node]:
                found = self.weight[node]
        if node > 0 and self.weight[node]:
            found = self.weight[node]
        if found:
            return found, 0
        # one edit leaves either the first or the second half of a term as it is
        if any((n, word[:n // 2]) in self.heads or (n, word[n // 2 - n:]) in self.tails for n in range(max(len(word) - 1, 1), len(word) + 2)):
            near = max((self.weight[n] for n in self._one_edit_away(word)), default=0.0)
            return (near, 1) if near else None
        return None

    def _one_edit_away(self, word: str) -> set[int]:
        """Nodes that the Levenshtein automaton of ``word`` reaches with one edit spent."""
        exact, edited = 1, set()
        for letter in word:
            children = self.next[exact].values() if exact >= 0 else ()
            edited.update(children)  # a letter of the term is missing in the word
            edited = {n for node in edited if (n := self.next[node].get(letter)) is not None}
            if exact >= 0:
                edited.update((exact, *children))  # an extra letter, or a wrong one
                exact = self.next[exact].get(letter, -1)
        return edited | (set(self.next[exact].values()) if exact >= 0 else set())


#: Weights of the evidence where the labels say nothing: none, exact, misspelled and quoted matches.
PRIOR = np.array([-3.0, 3.0, 1.0, 0.5])


@dataclass
class ToxicityModel:
    trie: Trie
    weights: np.ndarray = field(default_factory=PRIOR.copy)

    def evidence(self, texts: list[str]) -> np.ndarray:
        """One row per text: 1, then the densest window's weight of exact, misspelled and quoted matches."""
        texts = [t.lower() for t in texts]
        words = [WORD.findall(t) for t in texts]
        hits = self.trie.matches(set().union(*words))
        out = np.zeros((len(texts), 4))
        out[:, 0] = 1
        if hits:
            for i, found in enumerate(words):
                if not hits.keys().isdisjoint(found):
                    out[i, 1:] = self._densest(texts[i], hits)
        return out

    @staticmethod
    def _densest(text: str, hits: dict[str, tuple[float, int]]) -> np.ndarray:
        at, kind, weight = [], [], []
        starts, reach = quotations(text)
        for n, m in enumerate(WORD.finditer(text)):
            if hit := hits.get(m[0]):
                begun = np.searchsorted(starts, m.start())
                quoted = begun > 0 and reach[begun - 1] > m.start()
                at.append(n)
                kind.append(2 if quoted else int(hit[1] > 0))
                weight.append(hit[0])
        sums = np.zeros((len(at) + 1, 3))
        sums[np.arange(1, len(at) + 1), kind] = weight
        sums = np.cumsum(sums, axis=0)
        first = np.searchsorted(at, np.array(at) - WINDOW_WORDS_APART)
        return np.log1p((sums[1:] - sums[first]).max(axis=0))

    def scores(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-self.evidence(texts) @ self.weights))


def learn_lexicon(labelled: DataFrame, min_share: float = 0.004, min_documents: int = 3, min_odds: float = 30.0) -> Trie:
    """Words and stems that mark toxic texts: held by ``min_share`` of them and ``min_odds`` times as common there.

    A term must also be too one-sided for chance, so that at most about a tenth of the terms kept are flukes
    (Benjamini and Hochberg's procedure).  This matters where few texts are labelled.
    Equal texts count once.  The lexicon's size is bounded: a text of n words supports n terms at most, and each
    needs its share of the texts.
    """
    texts = labelled.groupBy(F.lower("text").alias("text")).agg(F.max("toxic").alias("toxic")).withColumn(
        "words", F.array_distinct(F.expr(r"regexp_extract_all(text, '\\p{L}+', 0)"))).drop("text")
    sizes = dict(texts.groupBy("toxic").count().collect())
    trie = Trie()
    if not sizes.get(1) or not sizes.get(0):
        return trie
    stems = F.array_distinct(F.array_compact(F.flatten(F.transform("words", lambda x: F.array(*(
        F.when(F.length(x) > n, F.concat(F.substring(x, 1, n), F.lit("*"))) for n in STEM_LENGTHS))))))
    counts = texts.select("toxic", F.explode(F.concat("words", stems)).alias("term")).groupBy("term").agg(
        F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    odds = ((F.col("bad") + 0.5) / (sizes[1] + 1)) / ((F.col("good") + 0.5) / (sizes[0] + 1))
    toxic_share = sizes[1] / (sizes[0] + sizes[1])
    both = F.col("bad") + F.col("good")
    # Chernoff's bound on the chance of so many toxic texts among those that hold the term
    log_chance = -(F.col("bad") * F.log(F.col("bad") / both / toxic_share) + F.when(F.col("good") > 0, F.col("good") * F.log(F.col("good") / both / (1 - toxic_share))).otherwise(0))
    counts = stored(counts)
    rows = counts.withColumn("odds", odds).withColumn("log_chance", log_chance).where(
        (F.col("bad") >= max(min_documents, min_share * sizes[1])) & (F.col("odds") >= min_odds)).orderBy("log_chance", "term").collect()
    allowed = np.log(0.1 * np.arange(1, len(rows) + 1) / max(counts.count(), 1))
    surest = np.flatnonzero(np.array([r["log_chance"] for r in rows]) <= allowed)
    found = {r["term"]: (r["bad"], float(np.log(r["odds"]))) for r in rows[:surest[-1] + 1 if len(surest) else 0]}
    for term, (bad, weight) in sorted(found.items()):
        if term[-1] != "*":
            trie.add(term, weight, fuzzy=len(term) >= FUZZY_LENGTH)
        elif found.get(term[:-1], (0, 0))[0] < bad and not any(
                t[-1] == "*" and len(t) > len(term) and t.startswith(term[:-1]) and n >= 0.9 * bad for t, (n, _) in found.items()) and not any(
                t[-1] != "*" and t.startswith(term[:-1]) and n >= 0.9 * bad for t, (n, _) in found.items()):
            trie.add(term[:-1], weight, stem=True)
    return trie


def fit_weights(evidence: np.ndarray, labels: np.ndarray, ridge: float = 0.01, steps: int = 30) -> np.ndarray:
    """Logistic regression by Newton steps, with a ridge penalty around ``PRIOR``."""
    w = PRIOR.copy()
    penalty = ridge * len(labels) / 100 * np.eye(len(w))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-evidence @ w))
        step = np.linalg.solve((evidence * (p * (1 - p))[:, None]).T @ evidence + penalty + 1e-6 * np.eye(len(w)), evidence.T @ (labels - p) - penalty @ (w - PRIOR))
        w += np.clip(step, -2, 2)
    return w


def train(labelled: DataFrame, max_documents: int = 20_000) -> ToxicityModel:
    """Learn from ``text`` and ``toxic`` (0 or 1; null is left out) of about ``max_documents`` whole texts at most,
    drawn by a hash of the text.  Without both classes the model holds no term and calls nothing toxic."""
    labelled = labelled.where(F.col("toxic").isin(0, 1) & F.col("text").isNotNull()).select("text", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, max_documents / max(labelled.count(), 1))
    drawn = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
    model = ToxicityModel(learn_lexicon(drawn))

    def rows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for first, texts in batches.slices(part.column(0)):
                found = model.evidence(texts.to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(1).slice(first, len(texts)), *map(pa.array, found[:, 1:].T)], names=["toxic", "a", "b", "c"])

    found = np.array(drawn.mapInArrow(rows, "toxic int, a double, b double, c double").collect(), float).reshape(-1, 4)
    if len(set(found[:, 0])) == 2:
        model.weights = fit_weights(np.column_stack([np.ones(len(found)), found[:, 1:]]), found[:, 0])
    return model


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with a column ``toxicity`` from 0 to 1, in place of any column of that name.

    Only ``text`` is looked at.  Null counts as empty, and an empty text gets the score of a text without a match.
    """
    kept = documents.drop("toxicity")
    names = [*kept.columns, "toxicity"]

    def rows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            at = part.schema.get_field_index("text")
            for first, texts in batches.slices(part.column(at)):
                yield pa.RecordBatch.from_arrays([*part.slice(first, len(texts)).columns, pa.array(model.scores(texts.to_pylist()), pa.float64())], names=names)
        _known_matches.cache_clear()  # the worker may serve other jobs next

    return kept.mapInArrow(rows, StructType([*kept.schema.fields]).add("toxicity", DoubleType()))
