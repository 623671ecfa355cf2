"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies cover every learning document.  The classifier is fitted on a bounded sample by
follow-the-regularised-leader with elastic-net penalties, and its scores are calibrated by one temperature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tactful.llm import batches

BUCKETS = 1 << 14
LONGEST_GRAM = 3
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def gram_counts(texts: pa.Array) -> Iterator[np.ndarray | None]:
    """Each text's counts of hashed n-grams of letters and word edges, None for a text without a letter."""
    lowered = pc.utf8_lower(texts)
    codes = np.frombuffer("\n".join(lowered.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.concatenate([[0], np.cumsum(pc.utf8_length(lowered).to_numpy(zero_copy_only=False) + 1)])
    codes = np.where(_letters()[codes], codes, 32).astype(np.uint32)
    gap = codes == 32
    grams, kept = [], ~gap
    mark = np.zeros(len(codes), np.uint32)
    for n in range(1, LONGEST_GRAM + 1):
        mark[:len(codes) - n + 1] = mark[:len(codes) - n + 1] * np.uint32(0x01000193) + (codes[n - 1:] + np.uint32(n)) * np.uint32(0x9E3779B1)
        grams.append((mark ^ (mark >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(32 - 14))
    for a, b in zip(starts, starts[1:], strict=False):
        here = kept[a:b - 1]
        yield sum(np.bincount(g[a:b - n][here[:max(b - n - a, 0)]], minlength=BUCKETS) for n, g in enumerate(grams, 1)) if here.any() else None


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # n-gram buckets by languages
    temperature: float = 1.0

    def features(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Buckets and their TF-IDF values of unit length."""
        at = np.flatnonzero(counts)
        values = (1 + np.log(counts[at])) * self.idf[at]
        return at, values / max(np.linalg.norm(values), 1e-12)

    def chances(self, at: np.ndarray, values: np.ndarray) -> np.ndarray:
        return softmax(values @ self.weights[at] / self.temperature)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max())
    return e / e.sum()


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """Smoothed inverse document frequency of each n-gram bucket over all ``texts`` (column ``text``)."""

    def rows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS + 1, np.int64)  # the last one counts documents
        for part in parts:
            for _, some in batches.slices(part.column(0)):
                for counts in gram_counts(some):
                    if counts is not None:
                        found[:-1] += counts > 0
                        found[-1] += 1
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(found[at])], names=["bucket", "n"])

    total = np.zeros(BUCKETS + 1)
    for bucket, n in texts.select("text").mapInArrow(rows, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return np.log((1 + total[-1]) / (1 + total[:-1])) + 1


def fit_weights(samples: list[tuple[np.ndarray, np.ndarray, int]], n_classes: int, epochs: int = 3, alpha: float = 0.5, beta: float = 1.0,
                l1: float = 0.02, l2: float = 0.01) -> np.ndarray:
    """Follow-the-regularised-leader (proximal) with per-coordinate rates; most weights end at exactly zero."""
    z, n = np.zeros((BUCKETS, n_classes)), np.zeros((BUCKETS, n_classes))
    solve = lambda z, n: np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2), 0.0)
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(samples)):
            at, values, label = samples[i]
            w = solve(z[at], n[at])
            error = softmax(values @ w)
            error[label] -= 1
            slope = values[:, None] * error
            rate = (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / alpha
            z[at] += slope - rate * w
            n[at] += slope**2
    return solve(z, n)


def train(labelled: DataFrame, per_language: int = 500) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of ``labelled``.

    The weights are fitted on about ``per_language`` documents of each language, drawn by a hash of the text and
    read whole; a fifth of them is kept aside to set the temperature.  Null languages are left out.
    """
    labelled = labelled.where(F.col("lang").isNotNull()).select("text", "lang")
    sizes = dict(labelled.groupBy("lang").count().collect())
    model = LanguageModel(sorted(sizes), inverse_frequencies(labelled), np.zeros((BUCKETS, len(sizes))))
    if not sizes:
        return model

    def rows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for first, texts in batches.slices(part.column(0)):
                counts = list(gram_counts(texts))
                at = [np.flatnonzero(c) if c is not None else [] for c in counts]
                yield pa.RecordBatch.from_arrays([
                    part.column(1).slice(first, len(texts)), pa.array(at, pa.list_(pa.int32())),
                    pa.array([c[a] if c is not None else [] for c, a in zip(counts, at, strict=True)], pa.list_(pa.int32())),
                ], names=["lang", "at", "counts"])

    share = F.lit(0)
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, F.lit(int(1e6 * min(1, per_language / n)))).otherwise(share)
    samples = []
    for lang, at, found in labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share).mapInArrow(
            rows, "lang string, at array<int>, counts array<int>").toLocalIterator():
        if at:
            counts = np.zeros(BUCKETS)
            counts[at] = found
            samples.append((*model.features(counts), model.languages.index(lang)))
    aside = samples[::5] if len(samples) >= 50 else []
    model.weights = fit_weights([s for i, s in enumerate(samples) if not aside or i % 5], len(sizes))
    if aside:
        loss = lambda t: -sum(np.log(softmax(v @ model.weights[at] / t)[y] + 1e-12) for at, v, y in aside)
        model.temperature = float(min(np.geomspace(0.05, 5, 30), key=loss))
    return model


def predict(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` of every row of ``documents``; only ``text`` is looked at.

    Text that is null or has no letter gives ``und`` with score 0, as does a model without languages.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def rows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part in parts:
            for first, texts in batches.slices(part.column(1)):
                best, scores = [], []
                for counts in gram_counts(texts):
                    chances = model.chances(*model.features(counts)) if counts is not None and model.languages else np.zeros(1)
                    best.append(model.languages[int(chances.argmax())] if chances.any() else UNKNOWN)
                    scores.append(float(chances.max()))
                yield pa.RecordBatch.from_arrays([part.column(0).slice(first, len(texts)), pa.array(best, pa.string()), pa.array(scores, pa.float64())],
                                                 names=["doc_id", "lang_pred", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "doc_id long, lang_pred string, score double")
