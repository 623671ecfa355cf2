"""Passages that repeat across documents, found by content-defined chunking.

A gear rolling hash over the last bytes decides before which words a text is cut, so equal passages get equal
chunks whatever was inserted before them.  Chunks are deduplicated by digest: the document with the smallest id
keeps its text, and every other document loses the runs of chunks that it shares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tactful.llm import batches
from tactful.session import materialized

#: Bytes that a cut depends on.
GEAR_BYTES = 16
#: A chunk has so many words on average.
CHUNK_WORDS = 5
#: Shorter runs of repeated chunks are common phrases and lines.
MIN_WORDS = 16

_GEAR = np.random.default_rng(16).integers(0, 1 << 16, 256, dtype=np.uint16)


def gear(data: np.ndarray) -> np.ndarray:
    """The rolling hash h = 2 h + gear[byte] in 16 bits, so over the last 16 bytes, at every byte."""
    h = _GEAR[data]
    for reach in (1, 2, 4, 8):
        h[reach:] += h[:-reach] << np.uint16(reach)
    return h


def chunks(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """(text, number in the text, first byte, end byte, words, digest) of every chunk, as arrays."""
    found = batches.words(texts, lead="\n" * GEAR_BYTES)
    place = np.arange(len(found.starts)) - found.first[found.row]
    cut = np.flatnonzero((gear(found.data)[found.starts - 1] < (1 << 16) // CHUNK_WORDS) | (place == 0))
    stop = np.append(cut[1:], len(found.starts)) if len(cut) else cut
    row, starts, ends = found.row[cut], found.starts[cut], found.ends[stop - 1]
    number = np.arange(len(cut)) - np.searchsorted(row, row)
    begin = found.text_starts[row]
    return row, number, starts - begin, ends - begin, stop - cut, batches.span_hashes(found.data, starts, ends).view(np.int64)


def _digests(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest and the largest document of each digest in a slice."""
    for part in parts:
        ids = part.column(0).fill_null(np.iinfo(np.int64).max).to_numpy()
        for first, texts in batches.slices(part.column(1)):
            row, *_, digest = chunks(texts)
            if len(digest):
                order = np.argsort(digest, kind="stable")
                heads = np.flatnonzero(np.diff(digest[order], prepend=digest[order[0]] - 1))
                owner = ids[first + row[order]]
                yield pa.RecordBatch.from_arrays([pa.array(digest[order][heads]), pa.array(np.minimum.reduceat(owner, heads)),
                                                  pa.array(np.maximum.reduceat(owner, heads))], names=["digest", "first_id", "last_id"])


def _places(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        for first, texts in batches.slices(part.column(1)):
            row, *columns = chunks(texts)
            rows = pa.array(first + row)
            yield pa.RecordBatch.from_arrays([part.column(0).take(rows), part.column(2).take(rows), *(
                pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64()), strict=True))],
                names=["doc_id", "text_key", "number", "start", "stop", "n_words", "digest"])


def repeated_passages(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, text_key, start, stop, n_words, first_doc_ids`` of every passage that documents with smaller ids hold too.

    ``start`` and ``stop`` are bytes of the UTF-8 text.  Up to a chunk at either end of a passage is left out.  Rows
    with the same ``doc_id`` are one document and do not count as repeating each other; null ids come last.  Null and
    empty texts have no passages.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64(F.col("doc_id").cast("long"), "text").alias("text_key"))
    shared = materialized(texts.select("doc_id", "text").mapInArrow(_digests, "digest long, first_id long, last_id long").groupBy("digest").agg(
        F.min("first_id").alias("first_id"), F.max("last_id").alias("last_id")).where("first_id < last_id").select("digest", "first_id"))
    places = texts.mapInArrow(_places, "doc_id long, text_key long, number int, start long, stop long, n_words int, digest long")
    repeats = places.join(shared, "digest").where(~F.col("doc_id").eqNullSafe(F.col("first_id"))).drop("digest").distinct()
    in_order = Window.partitionBy("doc_id", "text_key").orderBy("number")
    runs = repeats.withColumn("run", F.col("number") - F.row_number().over(in_order))
    return runs.groupBy("doc_id", "text_key", "run").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop"), F.sum("n_words").alias("n_words"),
        F.sort_array(F.collect_set("first_id")).alias("first_doc_ids")).where(F.col("n_words") >= min_words).drop("run")


def _cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        at = part.schema.get_field_index("text")
        texts = part.column(at).to_pylist()
        for i, spans in enumerate(part.column(part.num_columns - 1).to_pylist()):
            if spans:
                raw, kept, done = texts[i].encode(), [], 0
                for span in spans:
                    kept.append(raw[done:span["start"]])
                    done = span["stop"]
                texts[i] = b"".join([*kept, raw[done:]]).decode()
        columns = part.columns[:-1]
        columns[at] = pa.array(texts, part.column(at).type)
        yield pa.RecordBatch.from_arrays(columns, names=part.schema.names[:-1])


def remove_repeats(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` without the passages that documents with smaller ids hold too.  No row is dropped: a text that
    repeats throughout ends up empty or nearly so.  Other columns stay as they are."""
    cuts = repeated_passages(documents, min_words).groupBy(F.col("text_key").alias("__text_key")).agg(
        F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("__spans"))
    keyed = documents.withColumn("__text_key", F.xxhash64(F.col("doc_id").cast("long"), "text"))
    return keyed.join(cuts, "__text_key", "left").drop("__text_key").mapInArrow(_cut, documents.schema)
