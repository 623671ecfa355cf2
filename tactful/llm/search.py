"""Ranked search for a set of queries over all documents, with bounds on pairs of terms.

Documents are indexed in blocks that stay where they are.  A query's terms are taken in pairs, most common first, and
the index keeps for each pair the largest sum of both impacts that any document of a block reaches, which is often far
below the sum of both maxima.  Pairs whose bounds together cannot lift a document into the query's best ones bring no
candidates; documents found through the other pairs are looked up in them only as long as the bound lets them hope.
The best sums of a pair over all blocks give each query a score to beat before the search begins.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tactful.llm import batches
from tactful.session import materialized

#: Documents and text in a block of the index.
BLOCK_DOCUMENTS = 8192
BLOCK_BYTES = 16 << 20
#: Terms of all queries that are searched for together, a longer query apart; more queries take more rounds.
TERMS_AT_ONCE = 1_000_000


def _read(texts: pa.Array) -> tuple[batches.Words, np.ndarray]:
    found = batches.words(texts, apart=batches.IS_BREAK)
    return found, batches.span_hashes(found.data, found.starts, found.ends, lower=True)


def query_terms(queries: DataFrame) -> DataFrame:
    """``item_id, term``: the different terms of each item, as hashes."""

    def rows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for first, texts in batches.slices(part.column(1)):
                found, hashes = _read(texts)
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(first + found.row)), pa.array(hashes.view(np.int64))], names=["item_id", "term"])

    return queries.select("item_id", "text").mapInArrow(rows, queries.select("item_id", F.lit(0).cast("long").alias("term")).schema).distinct()


def postings(documents: DataFrame, terms: np.ndarray) -> DataFrame:
    """One row for each block of documents: ``ids`` and ``lengths`` of its documents, then ``term, doc, tf`` in the order of terms.

    ``terms``: the sorted hashes of the terms to index.  Documents without any word are left out.
    """
    terms = documents.sparkSession.sparkContext.broadcast(terms)
    longs = lambda x: pa.array([x], pa.list_(pa.int64()))
    ints = lambda x: pa.array([x], pa.list_(pa.int32()))

    def block(ids: list, lengths: list, found: list) -> pa.RecordBatch:
        keys, tf = (np.concatenate([f[i] for f in found]) for i in (0, 1))
        order = np.argsort(keys, kind="stable")
        return pa.RecordBatch.from_arrays([longs(np.concatenate(ids)), longs(np.concatenate(lengths)), ints((keys[order] >> 32).astype(np.int32)),
                                           ints((keys[order] & 0xFFFFFFFF).astype(np.int32)), ints(tf[order].astype(np.int32))], names=["ids", "lengths", "term", "doc", "tf"])

    def rows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, found, n, size = [], [], [], 0, 0
        for part in parts:
            for first, texts in batches.slices(part.column(1)):
                words, hashes = _read(texts)
                length = np.diff(words.first)
                held = np.flatnonzero(length)
                place = np.minimum(np.searchsorted(terms.value, hashes), len(terms.value) - 1)
                known = terms.value[place] == hashes
                doc = n + np.searchsorted(held, words.row[known])
                found.append(np.unique(place[known] << 32 | doc, return_counts=True))
                ids.append(part.column(0).slice(first, len(texts)).to_numpy()[held])
                lengths.append(length[held])
                n, size = n + len(held), size + len(words.data)
                if n >= BLOCK_DOCUMENTS or size >= BLOCK_BYTES:
                    yield block(ids, lengths, found)
                    ids, lengths, found, n, size = [], [], [], 0, 0
        if n:
            yield block(ids, lengths, found)

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    return texts.mapInArrow(rows, "ids array<long>, lengths array<long>, term array<int>, doc array<int>, tf array<int>")


@dataclass
class Statistics:
    """Of the whole corpus: documents with words, their words, and each term's weight."""

    documents: int
    words: int
    weights: np.ndarray

    def impacts(self, term: np.ndarray, doc: np.ndarray, tf: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What each posting adds to its document's score, a whole number."""
        # in Python's integers, since the product may pass 64 bits
        m = np.array([10 + 90 * n * self.documents // self.words for n in lengths.tolist()], np.int64)
        tf = tf.astype(np.int64)
        return self.weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m[doc]))


def statistics(blocks: DataFrame, n_terms: int) -> Statistics:
    """``blocks``: see ``postings``."""
    total = blocks.agg(F.sum(F.size("ids")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x))).first()
    held = np.zeros(n_terms, np.int64)

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            terms, n = np.unique(part.column(0).flatten().to_numpy(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(n)], names=["term", "n"])

    for row in blocks.select("term").mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        held[row["term"]] = row["n"]
    n = total[0] or 0
    return Statistics(n, total[1] or 0, np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in held.tolist()], np.int64))


@dataclass
class Block:
    """A block of the index in a task."""

    ids: np.ndarray
    doc: np.ndarray
    impact: np.ndarray
    starts: np.ndarray  # where each term's postings start; one more than there are terms

    def lists(self, pair: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(documents, impacts) of each term of a pair."""
        for term in pair:
            if term >= 0 and self.starts[term] < self.starts[term + 1]:
                own = slice(self.starts[term], self.starts[term + 1])
                yield self.doc[own], self.impact[own]


def joint_impacts(block: Block, pair: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest sums of the impacts of both terms, each of another document, largest first."""
    lists = list(block.lists(pair))
    sums = lists[0][1] if len(lists) == 1 else np.zeros(0, np.int64)
    if len(lists) == 2:
        (a, x), (b, y) = lists
        both, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
        sums = np.concatenate([x[i] + y[j], np.delete(x, i), np.delete(y, j)])
    if len(sums) > k:
        sums = np.partition(sums, len(sums) - k)[-k:]
    return np.sort(sums)[::-1]


def build_index(blocks: DataFrame, corpus: Statistics, pairs: np.ndarray, k: int) -> DataFrame:
    """``blocks`` with impacts in place of counts, and ``joint``: the ``k`` largest sums of each of ``pairs``, 0 where there are fewer."""
    shared = blocks.sparkSession.sparkContext.broadcast((corpus, pairs))

    def rows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus, pairs = shared.value
        for part in parts:
            for row in range(part.num_rows):
                ids, lengths, term, doc, tf = (part.column(i)[row].values.to_numpy() for i in range(5))
                starts = np.searchsorted(term, np.arange(len(corpus.weights) + 1))
                block = Block(ids, doc, corpus.impacts(term, doc, tf, lengths), starts)
                joint = np.zeros((len(pairs), k), np.int64)
                for i, pair in enumerate(pairs):
                    best = joint_impacts(block, pair, k)
                    joint[i, :len(best)] = best
                yield pa.RecordBatch.from_arrays([pa.array([x], pa.list_(t)) for x, t in (
                    (ids, pa.int64()), (doc, pa.int32()), (block.impact, pa.int64()), (starts, pa.int64()), (joint.reshape(-1), pa.int64()))],
                    names=["ids", "doc", "impact", "starts", "joint"])

    return blocks.mapInArrow(rows, "ids array<long>, doc array<int>, impact array<long>, starts array<long>, joint array<long>")


def scores_to_beat(index: DataFrame, n_pairs: int, k: int) -> np.ndarray:
    """For each pair, a score that at least ``k`` documents reach, or 0."""

    def best(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = np.zeros((n_pairs, 0), np.int64)
        for part in parts:
            for joint in part.column(0):
                top = np.sort(np.hstack([top, joint.values.to_numpy().reshape(n_pairs, k)]), axis=1)[:, -k:]
        pair, _ = np.nonzero(top)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(top[top > 0])], names=["pair", "score"])

    place = F.row_number().over(Window.partitionBy("pair").orderBy(F.desc("score")))
    least = np.zeros(n_pairs, np.int64)
    for row in index.select("joint").mapInArrow(best, "pair long, score long").withColumn("place", place).where(F.col("place") == k).collect():
        least[row["pair"]] = row["score"]
    return least


def best_of_block(block: Block, bounds: np.ndarray, pairs: list[np.ndarray], least: int) -> tuple[np.ndarray, np.ndarray]:
    """(documents, scores) of all that score at least ``least`` and more than 0; ``bounds`` has the most that each pair adds."""
    most = np.cumsum(bounds)
    weak = int(np.searchsorted(most, max(least, 1)))
    if weak == len(pairs):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    score = np.zeros(len(block.ids), np.int64)
    for pair in pairs[weak:]:
        for doc, impact in block.lists(pair):
            score[doc] += impact
    near = np.flatnonzero(score)
    for i in reversed(range(weak)):
        near = near[score[near] + most[i] >= least]
        for doc, impact in block.lists(pairs[i]):
            at = np.minimum(np.searchsorted(doc, near), len(doc) - 1)
            score[near] += np.where(doc[at] == near, impact[at], 0)
    near = near[score[near] >= max(least, 1)]
    return near, score[near]


def search(index: DataFrame, pairs: np.ndarray, queries: list[np.ndarray], least: np.ndarray, k: int) -> DataFrame:
    """``query, doc_id, score`` of at least the ``k`` best documents of each query; a query is a list of ``pairs``."""
    shared = index.sparkSession.sparkContext.broadcast((pairs, queries, least))

    def rows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, queries, least = shared.value
        least = [max(least[q], default=0) for q in queries]
        best: dict[int, list[tuple[int, int]]] = defaultdict(list)  # heaps, the worst document first
        for part in parts:
            for row in range(part.num_rows):
                ids, doc, impact, starts, joint = (part.column(i)[row].values.to_numpy() for i in range(5))
                block, bounds = Block(ids, doc, impact, starts), joint.reshape(len(pairs), k)[:, 0]
                for q, own in enumerate(queries):
                    found, scores = best_of_block(block, bounds[own], pairs[own], least[q])
                    if len(found) > k:
                        keep = np.lexsort((ids[found], -scores))[:k]
                        found, scores = found[keep], scores[keep]
                    heap = best[q]
                    for entry in zip(scores.tolist(), (-ids[found]).tolist(), strict=True):
                        (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, entry)
                    if len(heap) == k:
                        least[q] = max(least[q], heap[0][0])
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in (
            ([q for q, heap in best.items() for _ in heap], pa.int64()), ([-d for heap in best.values() for _, d in heap], pa.int64()),
            ([s for heap in best.values() for s, _ in heap], pa.int64()))], names=["query", "doc_id", "score"])

    return index.mapInArrow(rows, "query long, doc_id long, score long")


def rank(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents that score highest for each item of ``queries``, ties to the smaller ``doc_id``.

    A term is a run of ASCII letters, digits and characters beyond ASCII, A-Z taken as a-z.  With df of N documents
    holding it, a term weighs floor(1000 ln((2 N + 2) / (2 df + 1))); occurring tf times in a document of n words, it adds
    its weight times 10^9 tf div (1000 tf + 8 m), where m = 10 + 90 n N div (all words).  Documents without words do not
    count; those without an id are not ranked and do not count either.  Rows with the same ``item_id`` are one item with the terms of all; repeated
    documents are ranked one by one.  An item that finds nothing has no row.
    """
    wanted = materialized(query_terms(queries))
    rounds = -(-wanted.count() // TERMS_AT_ONCE)
    result = wanted.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    for i in range(rounds):
        asked = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(rounds)) == i).groupBy("item_id").agg(F.collect_list("term").alias("terms")).collect()
        if asked:
            result = result.unionByName(_rank(documents, {r["item_id"]: np.array(r["terms"], np.int64).view(np.uint64) for r in asked}, wanted, k))
    return result


def _rank(documents: DataFrame, asked: dict, wanted: DataFrame, k: int) -> DataFrame:
    terms = np.unique(np.concatenate(list(asked.values())))
    blocks = materialized(postings(documents, terms))
    corpus = statistics(blocks, len(terms))
    numbers: dict[tuple[int, int], int] = {}
    queries = []
    for own in asked.values():
        own = np.searchsorted(terms, own)
        own = own[np.lexsort((own, corpus.weights[own]))].tolist()
        queries.append(np.array([numbers.setdefault(p, len(numbers)) for p in zip(own[::2], [*own[1::2], -1], strict=False)]))
    pairs = np.array(list(numbers), np.int64)
    index = materialized(build_index(blocks, corpus, pairs, k))
    found = search(index, pairs, queries, scores_to_beat(index, len(pairs), k), k)
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    best = found.withColumn("rank", place).where(F.col("rank") <= k)
    names = documents.sparkSession.createDataFrame(list(enumerate(asked)), wanted.select(F.lit(0).cast("long").alias("query"), "item_id").schema)
    return best.join(names, "query").select("item_id", "rank", "doc_id", "score")
