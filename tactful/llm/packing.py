"""Training sequences without padding: every document is cut into pieces whose lengths are powers of two.

A document of n tokens gives n // 2048 full sequences and one sequence for each binary digit of the rest.  Each
piece is a sequence of its own, so attention never crosses documents, and batches are formed from the bucket of
one length.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tactful.llm import batches

SEQUENCE_TOKENS = 2048
END_ID = 1
#: Words whose ids a Python worker remembers.
KNOWN_WORDS = 1_200_000

_TAIL = re.compile(rb"(?<=[a-z])([.,])(?=\s|$)")


class WordEncoder:
    """Token ids of whole texts from remembered ids of words, four little-endian bytes each.

    Holds for tokenizers that lower-case, split at white space and start a new word between a letter and
    punctuation; texts with the opening of a special token are encoded whole.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        words = [_TAIL.sub(rb" \1", t.encode().lower()).split() if "<|" not in t else None for t in texts]
        new = list(set().union(*filter(None, words)).difference(self.known))
        self.known.update(zip(new, self._ids([w.decode() for w in new]), strict=True))
        for text, found in zip(texts, words, strict=True):
            yield next(self._ids([text])) if found is None else b"".join(map(self.known.__getitem__, found))

    def _ids(self, texts: list[str]) -> Iterator[bytes]:
        for encoded in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            yield np.array(encoded.ids, "<u4").tobytes()


@cache
def encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def piece_lengths(tokens: int, longest: int = SEQUENCE_TOKENS) -> list[int]:
    """Falling powers of two that add up to ``tokens``, none above ``longest`` (itself a power of two)."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


def pack(documents: DataFrame, tokenizer: str, longest: int = SEQUENCE_TOKENS, with_ids: bool = True) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset`` and, if asked for, ``ids``.

    ``tokenizer`` is the path of a tokenizer file that every executor can open.  A document's ids end with the end
    id; null text counts as empty, so it gives that id alone.  Repeated rows are packed each.  ``length`` is the
    bucket; a sequence holds one piece, at offset 0.
    """
    fields = ["doc_id long", "start long", "length long", "ids_crc32 long", "doc_tokens long", "sequence_id long", "offset long"]
    fields += ["ids array<int>"] * with_ids

    def rows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = TaskContext.get().partitionId() << 33
        end = np.array([END_ID], "<u4").tobytes()
        for part in parts:
            for first, texts in batches.slices(part.column(1)):
                of, numbers, ids = [], [], []
                for row, found in enumerate(encoder(tokenizer).encode(texts.to_pylist())):
                    found += end
                    start, total = 0, len(found) // 4
                    for length in piece_lengths(total, longest):
                        piece = found[4 * start:4 * (start + length)]
                        of.append(first + row)
                        numbers.append((start, length, zlib.crc32(piece), total, done, 0))
                        if with_ids:
                            ids.append(np.frombuffer(piece, "<i4"))
                        start += length
                        done += 1
                columns = [part.column(0).take(pa.array(of, pa.int64())), *map(pa.array, np.array(numbers, np.int64).reshape(-1, 6).T)]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(ids, pa.list_(pa.int32()))] * with_ids, names=[f.split()[0] for f in fields])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, ", ".join(fields))


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write packed sequences with one folder for each length, ready for batches of equal shape."""
    pieces.write.partitionBy("length").parquet(path)
