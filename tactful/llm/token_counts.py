"""Exact token counts of a unigram tokenizer without building the tokens.

An Aho-Corasick automaton lists the vocabulary pieces that end at each character, and a Viterbi pass carries only
the best score and its number of pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tactful.llm import batches

WORD_MARK = "▁"
UNKNOWN_PENALTY = 10.0
#: Words whose counts a Python worker remembers.
KNOWN_WORDS = 1_000_000


class UnigramCounter(dict):
    """Word -> number of tokens, worked out when a word is first asked for.

    Ties go to the path whose last piece starts first.  A character that no single piece covers scores the lowest
    vocabulary score less ten and counts as its UTF-8 bytes.
    """

    def __init__(self, scores: dict[str, float], lowest: float) -> None:
        import ahocorasick

        super().__init__()
        self.unknown = lowest - UNKNOWN_PENALTY
        self.pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()

    def __missing__(self, word: str) -> int:
        ends: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, piece in self.pieces.iter(word):
            ends[end].append(piece)
        best, count = [0.0], [0]
        for i, found in enumerate(ends):
            found.sort(reverse=True)
            top, n = float("-inf"), 0
            for length, score in found:
                at = i + 1 - length
                if best[at] + score > top:
                    top, n = best[at] + score, count[at] + 1
            if (not found or found[-1][0] != 1) and best[i] + self.unknown > top:
                top, n = best[i] + self.unknown, count[i] + len(word[i].encode())
            best.append(top)
            count.append(n)
        self[word] = count[-1]
        return count[-1]

    def count(self, text: str) -> int:
        """Tokens of a text: spaces become word marks, one more mark opens the text, and each word stands alone."""
        if len(self) > KNOWN_WORDS:
            self.clear()
        words = text.replace(" ", WORD_MARK).split(WORD_MARK)
        if not words[0]:
            del words[0]
        return sum(map(self.__getitem__, map(WORD_MARK.__add__, words)))


def vocabulary(path: str) -> tuple[dict[str, float], float]:
    """Piece scores of a SentencePiece model file, without control and byte pieces, and its lowest score."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    every = range(model.get_piece_size())
    plain = (i for i in every if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i) or model.is_unused(i)))
    return {model.id_to_piece(i): model.get_score(i) for i in plain}, min(map(model.get_score, every))


@cache
def counter(path: str) -> UnigramCounter:
    return UnigramCounter(*vocabulary(path))


def count_tokens(documents: DataFrame, model: str) -> DataFrame:
    """``doc_id, n_tokens`` of every row; ``model`` is a SentencePiece model file that every executor can open.

    Null and empty texts have no tokens.  Only ``doc_id`` and ``text`` are looked at.
    """

    def rows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for first, texts in batches.slices(part.column(1)):
                counts = pa.array(map(counter(model).count, texts.to_pylist()), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0).slice(first, len(texts)), counts], names=["doc_id", "n_tokens"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "doc_id long, n_tokens long")
