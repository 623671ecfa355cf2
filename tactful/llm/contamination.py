"""Documents that hold passages of a benchmark, by a prefix-filtered join of shingles.

A document holds a window of an item only if it holds every shingle of the window, so it is enough to look for the
rarest one.  The shingles of all windows are counted in the documents first; windows with a shingle that no document
holds are done with.  Each other window is joined by its rarest shingle, and where the window fits into the document
around that place, its words are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tactful.llm import batches
from tactful.llm.bit_table import BitTable
from tactful.session import materialized

WINDOW_WORDS = 10


def _read(texts: pa.Array) -> tuple[batches.Words, np.ndarray]:
    found = batches.words(texts, apart=batches.IS_BREAK)
    return found, batches.span_hashes(found.data, found.starts, found.ends, lower=True)


def _spelled(found: batches.Words, first: int, stop: int) -> list[str]:
    return [found.data[a:b].tobytes().lower().decode() for a, b in zip(found.starts[first:stop], found.ends[first:stop], strict=True)]


def item_windows(items: DataFrame, window_words: int) -> DataFrame:
    """``item_id, words, size, shingles`` of every window; shingles have ``size`` words, fewer than five in short items."""

    def rows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for first, texts in batches.slices(part.column(1)):
                found, hashes = _read(texts)
                for i, (a, b) in enumerate(zip(found.first, found.first[1:], strict=False)):
                    width = min(window_words, b - a)
                    size = min(batches.SHINGLE_WORDS, width)
                    if not size:
                        continue
                    begin, marks = batches.runs(found, hashes, size)
                    at = np.searchsorted(begin, a)
                    windows = range(b - a - width + 1)
                    yield pa.RecordBatch.from_arrays([
                        part.column(0).take(pa.array([first + i] * len(windows))), pa.array([_spelled(found, a + w, a + w + width) for w in windows]), pa.array([size] * len(windows), pa.int32()),
                        pa.array([marks[at + w:at + w + width - size + 1].view(np.int64) for w in windows], pa.list_(pa.int64()))],
                        names=["item_id", "words", "size", "shingles"])

    return items.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInArrow(rows, "item_id string, words array<string>, size int, shingles array<long>")


def count_shingles(documents: DataFrame, shingles: DataFrame, sizes: list[int]) -> DataFrame:
    """``shingle, n``: how often the documents hold each of ``shingles``; those that they lack are left out."""
    table = documents.sparkSession.sparkContext.broadcast(BitTable(shingles))

    def rows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for _, texts in batches.slices(part.column(0)):
                found, hashes = _read(texts)
                marks = np.concatenate([m[table.value.holds(m)] for _, m in (batches.runs(found, hashes, s) for s in sizes)])
                values, counts = np.unique(marks, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], names=["shingle", "n"])

    seen = documents.select("text").mapInArrow(rows, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    return seen.join(shingles, "shingle", "left_semi")


def find_shingles(documents: DataFrame, shingles: DataFrame, sizes: list[int], window_words: int) -> DataFrame:
    """``doc_id, n_words, places`` of every document: where it holds one of ``shingles``, with the words around it."""
    table = documents.sparkSession.sparkContext.broadcast(BitTable(shingles))

    def rows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for first, texts in batches.slices(part.column(1)):
                found, hashes = _read(texts)
                places: list[list[dict]] = [[] for _ in range(len(texts))]
                for size in sizes:
                    begin, marks = batches.runs(found, hashes, size)
                    for k in np.flatnonzero(table.value.holds(marks)):
                        row = found.row[begin[k]]
                        start, stop = found.first[row], found.first[row + 1]
                        left, right = max(start, begin[k] + size - window_words), min(stop, begin[k] + window_words)
                        places[row].append({"shingle": marks[k].view(np.int64), "at": begin[k] - start, "first": left - start, "around": _spelled(found, left, right)})
                yield pa.RecordBatch.from_arrays([
                    part.column(0).slice(first, len(texts)), pa.array(np.diff(found.first)),
                    pa.array(places, pa.list_(pa.struct({"shingle": pa.int64(), "at": pa.int64(), "first": pa.int64(), "around": pa.list_(pa.string())})))], names=["doc_id", "n_words", "places"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        rows, "doc_id long, n_words long, places array<struct<shingle: long, at: long, first: long, around: array<string>>>")


def find_items(documents: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> tuple[DataFrame, DataFrame]:
    """(documents, passages): ``row, doc_id, n_words`` of every row of ``documents``, and ``row, start, words`` of every
    place where one holds ``window_words`` words in a row of an item, with the item's ``item_id``.

    ``start`` counts words from 0.  A word is a run of ASCII letters, digits and characters beyond ASCII, A-Z taken as
    a-z.  An item with fewer words is looked for as a whole; null and empty texts hold nothing and are not looked for.
    Repeated rows of ``documents`` each have a row of their own; items may repeat.  Other columns are ignored.
    """
    windows = materialized(item_windows(items, window_words))
    different = windows.dropDuplicates(["words"])
    sizes = [r["size"] for r in windows.select("size").distinct().collect()] or [batches.SHINGLE_WORDS]
    shingles = different.select("words", "size", F.posexplode("shingles").alias("offset", "shingle"))
    counts = count_shingles(documents, shingles.select("shingle").distinct(), sizes)
    rarest = shingles.join(counts, "shingle", "left").groupBy("words").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "shingle")).alias("rarest")).where("rarest.n > 0")
    prefixes = materialized(rarest.select("words", "rarest.offset", "rarest.shingle"))
    read = materialized(find_shingles(documents, prefixes.select("shingle"), sizes, window_words).withColumn("row", F.monotonically_increasing_id()))
    places = read.select("row", "n_words", F.explode("places").alias("place")).select("row", "n_words", "place.*")
    start = F.col("at") - F.col("offset")
    fits = (start >= F.col("first")) & (start + F.size("words") <= F.col("n_words"))
    same = F.slice("around", (start - F.col("first") + 1).cast("int"), F.size("words")) == F.col("words")
    held = places.join(prefixes, "shingle").where(F.when(fits, same)).select("row", start.alias("start"), "words")
    return read.drop("places"), held.join(windows.select("words", "item_id").distinct(), "words")


def assess(documents: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, n_words, n_hit, item_ids`` of every document: how many words lie in passages of items, and which items.

    Ids are sorted as strings; an item without one counts for ``n_hit`` only.  See ``find_items`` for odd rows.
    """
    read, held = find_items(documents, items, window_words)
    held = materialized(held)
    end = F.col("start") + F.size("words")
    before = F.max("end").over(Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1))
    spans = held.select("row", "start", end.alias("end")).distinct().withColumn("fresh", F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(before, F.lit(0)))))
    hits = spans.groupBy("row").agg(F.sum("fresh").alias("n_hit"))
    found = held.select("row", "item_id").distinct().groupBy("row").agg(F.array_sort(F.collect_list("item_id")).alias("item_ids"))
    return read.join(hits, "row", "left").join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
