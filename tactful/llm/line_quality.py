"""Document quality from its lines: counting rules first, then a line labeller.

A linear-chain conditional random field marks every line as content or
boilerplate.  The document stays if content lines hold enough of its characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tactful.llm import batches

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
SYMBOLS = b"#*$%&|<>"

BASE_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RESULT = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, " \
         "base_failed boolean, n_lines long, content_share double, kept boolean"

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(SYMBOLS)] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(0x80, 0x100)]] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[list(b"!\"'(),-./:;?[]_{}")] = True

FEATURES = ("one", "log words", "symbols", "punctuation", "upper case", "digits", "repeated words", "repeated line",
            "sentence end", "short")


def base_counts(found: batches.Words) -> dict[str, np.ndarray]:
    """The counting rules' numbers, one value per text."""
    n = len(found.text_starts) - 1
    data = found.data
    inside = ~batches.IS_SPACE[data]
    per_text = lambda hit: np.add.reduceat(hit, found.text_starts[:-1], dtype=np.int64) if n else np.zeros(0, np.int64)
    begin, marks = batches.shingles(found, batches.span_hashes(data, found.starts, found.ends))
    full = found.first[found.row[begin] + 1] - begin >= batches.SHINGLE_WORDS
    begin, marks = begin[full], marks[full]
    order = np.lexsort((marks, found.row[begin]))
    same = (np.diff(marks[order]) == 0) & (np.diff(found.row[begin][order]) == 0)
    again = np.zeros(len(begin), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    cover = np.zeros(len(found.starts) + 1, np.int64)
    np.add.at(cover, begin[again], 1)
    np.add.at(cover, begin[again] + batches.SHINGLE_WORDS, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(cover[:-1]) > 0)])
    return {
        "n_words": np.diff(found.first),
        "word_chars": per_text(inside & ((data & 0xC0) != 0x80)),
        "n_symbols": per_text(_SYMBOL[data]),
        "n_repeat_words": np.diff(covered[found.first]),
    }


def line_table(found: batches.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, bytes, repeats an earlier line, features) of every line that holds a word."""
    data = found.data
    stops = np.flatnonzero(data == 10)
    starts = np.concatenate([[0], stops[:-1] + 1]) if len(stops) else stops
    word_at = np.searchsorted(found.starts, np.append(starts, len(data)))
    n_words = np.diff(word_at)
    held = np.flatnonzero(n_words)
    starts, stops, n_words, first = starts[held], stops[held], n_words[held], word_at[:-1][held]
    row = found.row[first] if len(held) else held
    seen, text, dup = set(), -1, np.zeros(len(held), bool)
    raw = data.tobytes()
    for i, (r, a, b) in enumerate(zip(row.tolist(), starts.tolist(), stops.tolist(), strict=True)):
        if r != text:
            seen, text = set(), r
        line = raw[a:b]
        dup[i] = line in seen
        seen.add(line)
    length = np.maximum(stops - starts, 1)
    share = lambda table: _between(table[data], starts, stops) / length
    hashes = batches.span_hashes(data, found.starts, found.ends, lower=True)
    repeat = np.zeros(len(hashes), bool)
    repeat[1:] = hashes[1:] == hashes[:-1]
    last = data[np.maximum(found.ends[first + n_words - 1] - 1, 0)] if len(held) else held
    return row, stops - starts, dup, np.column_stack([
        np.ones(len(held)), np.log1p(n_words) / 5, 4 * share(_SYMBOL), 4 * share(_PUNCTUATION), share(_UPPER), 4 * share(_DIGIT),
        _between(repeat, first, first + n_words) / np.maximum(n_words, 1), dup, np.isin(last, list(b".!?")), n_words < 4,
    ]) if len(held) else np.zeros((0, len(FEATURES)))


def _between(hit: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(hit)])
    return sums[stops] - sums[starts]


@dataclass
class LineModel:
    """State 1 is content.  Scores of a state are ``features @ emit``, of a step ``move[before, after]``."""

    emit: np.ndarray = field(default_factory=lambda: np.zeros((len(FEATURES), 2)))
    move: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def decode(self, features: np.ndarray) -> np.ndarray:
        """The best labels of one document's lines (Viterbi); content wins ties."""
        local = features @ self.emit
        back = np.zeros((len(local), 2), np.int8)
        best0, best1 = local[0]
        (m00, m01), (m10, m11) = self.move.tolist()
        for i, (e0, e1) in enumerate(local[1:].tolist(), 1):
            to0, to1 = (best0 + m00, best1 + m10), (best0 + m01, best1 + m11)
            back[i] = to0[1] >= to0[0], to1[1] >= to1[0]
            best0, best1 = max(to0) + e0, max(to1) + e1
        label = int(best1 >= best0)
        labels = np.zeros(len(local), np.int8)
        for i in range(len(local) - 1, -1, -1):
            labels[i] = label
            label = int(back[i, label])
        return labels


def fit(documents: list[tuple[np.ndarray, np.ndarray]], steps: int = 100, rate: float = 0.3, ridge: float = 1e-3) -> LineModel:
    """Maximum likelihood of line labels by full-batch gradient steps (Adam).

    ``documents``: (line features, line labels).  Documents are padded to a common length so that the
    forward and backward sums run over all of them at once.
    """
    model = LineModel()
    documents = [d for d in documents if len(d[0])]
    if not documents:
        model.emit[0, 1] = 1.0
        return model
    longest = max(len(y) for _, y in documents)
    x = np.zeros((len(documents), longest, len(FEATURES)))
    y = np.zeros((len(documents), longest), int)
    there = np.zeros((len(documents), longest), bool)
    for i, (f, labels) in enumerate(documents):
        x[i, :len(f)], y[i, :len(f)], there[i, :len(f)] = f, labels, True
    pair = there[:, 1:]
    target = np.eye(2)[y] * there[..., None]
    seen_emit = np.einsum("ntf,nts->fs", x, target)
    seen_move = np.einsum("nta,ntb->ab", target[:, :-1] * pair[..., None], target[:, 1:])
    total = there.sum()
    slope, size = [np.zeros_like(model.emit), np.zeros_like(model.move)], [np.zeros_like(model.emit), np.zeros_like(model.move)]
    for step in range(1, steps + 1):
        local = x @ model.emit
        ahead, behind = np.zeros_like(local), np.zeros_like(local)
        ahead[:, 0] = local[:, 0]
        for t in range(1, longest):
            ahead[:, t] = np.where(there[:, t, None], np.logaddexp(ahead[:, t - 1, :1] + model.move[0], ahead[:, t - 1, 1:] + model.move[1]) + local[:, t], ahead[:, t - 1])
            back = longest - 1 - t
            after = local[:, back + 1] + behind[:, back + 1]
            behind[:, back] = np.where(there[:, back + 1, None], np.logaddexp(model.move[:, 0] + after[:, :1], model.move[:, 1] + after[:, 1:]), 0)
        whole = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None, None]
        state = np.exp(ahead + behind - whole) * there[..., None]
        move = np.exp(ahead[:, :-1, :, None] + model.move + (local + behind)[:, 1:, None, :] - whole[..., None]) * pair[..., None, None]
        slopes = ((seen_emit - np.einsum("ntf,nts->fs", x, state)) / total - ridge * model.emit,
                  (seen_move - move.sum((0, 1))) / total - ridge * model.move)
        for k, (weights, g) in enumerate(zip((model.emit, model.move), slopes, strict=True)):
            slope[k] = 0.9 * slope[k] + 0.1 * g
            size[k] = 0.99 * size[k] + 0.01 * g * g
            weights += rate * slope[k] / (1 - 0.9**step) / (np.sqrt(size[k] / (1 - 0.99**step)) + 1e-8)
    return model


def line_samples(labelled: DataFrame, label: str = "quality") -> DataFrame:
    """Line features of documents with a 0/1 ``label``, one row per document (null labels are left out)."""

    def rows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for first, texts in batches.slices(part.column(0)):
                row, _, _, features = line_table(batches.words(texts))
                cuts = np.searchsorted(row, np.arange(len(texts) + 1))
                yield pa.RecordBatch.from_arrays(
                    [part.column(1).slice(first, len(texts)).cast(pa.int32()),
                     pa.array([features[a:b].ravel() for a, b in zip(cuts, cuts[1:], strict=False)], pa.list_(pa.float64()))],
                    names=["label", "features"])

    known = labelled.where(F.col(label).isin(0, 1)).select("text", F.col(label).cast("int"))
    return known.mapInArrow(rows, "label int, features array<double>")


def train(labelled: DataFrame, max_documents: int = 1500, max_lines: int = 32) -> LineModel:
    """Fit the labeller on at most about ``max_documents`` documents with column ``quality``.

    Lines have no labels of their own: those of a good document count as content unless they repeat an
    earlier line, those of a bad document as boilerplate.  Documents are drawn by a hash of their text, and
    longer ones are cut into sequences of ``max_lines`` lines, all of which are learned from.
    """
    n = labelled.where(F.col("quality").isin(0, 1)).count()
    share = min(1.0, max_documents / max(n, 1))
    drawn = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
    documents = []
    repeated = FEATURES.index("repeated line")
    for label, flat in line_samples(drawn).toLocalIterator():
        lines = np.array(flat).reshape(-1, len(FEATURES))
        labels = np.where(lines[:, repeated] > 0, 0, label).astype(int)
        documents += [(lines[i:i + max_lines], labels[i:i + max_lines]) for i in range(0, len(lines), max_lines)]
    return fit(documents)


def assess(documents: DataFrame, model: LineModel, min_share: float = 0.5) -> DataFrame:
    """One row per document: the counting rules, the content share and the decision.

    ``content_share`` is the share of the characters in lines with a word that content lines hold, 0 without
    such lines.  Null text counts as empty: no words, not kept.  Repeated rows are judged alike, and other
    columns are ignored.
    """

    def rows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for first, texts in batches.slices(part.column(1)):
                found = batches.words(texts)
                base = base_counts(found)
                row, size, dup, features = line_table(found)
                cuts = np.searchsorted(row, np.arange(len(texts) + 1))
                share = np.zeros(len(texts))
                for i in np.flatnonzero(np.diff(cuts)):
                    here = slice(cuts[i], cuts[i + 1])
                    share[i] = size[here] @ model.decode(features[here]) / size[here].sum()
                base["n_dup_lines"] = np.bincount(row[dup], minlength=len(texts))
                failed = (base["n_words"] < MIN_WORDS) | (100 * base["n_repeat_words"] > MAX_REPEATED_PERCENT * base["n_words"])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).slice(first, len(texts)), *(pa.array(base[c], pa.int64()) for c in BASE_COLUMNS), pa.array(failed),
                     pa.array(np.diff(cuts), pa.int64()), pa.array(share), pa.array(~failed & (share >= min_share))],
                    names=[c.split()[0] for c in RESULT.split(", ")])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, RESULT)
