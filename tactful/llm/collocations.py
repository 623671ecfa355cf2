"""Frequent phrases whose words belong together, counted in a trie of hash tables.

A task numbers its words and counts phrases in hash tables that hang under a shallow trie of word numbers.  A table
that grows too large bursts into one for each half of its words, and when memory runs short whole subtrees leave as
sorted runs, which Spark merges.  Runs are dealt out by a hash of the whole phrase, not by its first word, which may be
a very common one.

Words are counted first, then phrases of two words and so on.  A phrase is at most as frequent as its parts, so only
phrases whose parts are frequent are counted; tasks look these up in a filter of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tactful.llm import batches
from tactful.llm.bit_table import BitTable
from tactful.session import stored

MAX_WORDS = 3
MIN_COUNT = 10
#: Share of a phrase's occurrences in percent that lie in one longer phrase, from which on it is only a part of that phrase.
PART_PERCENT = 50
UNKNOWN = "und"
#: A word number takes so many bits, so three fit into one 64-bit key.
WORD_BITS = 21
#: Phrases in one hash table, and in all tables of a task.
BURST = 50_000
CAPACITY = 300_000
#: Words that a task numbers before it starts anew.
NUMBERED_WORDS = 400_000
#: Each language's phrases are merged in so many groups.
BUCKETS = 1024

_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_APART = _ENDS_PIECE.copy()
_APART[[0x20, 0x09]] = True


class PhraseTrie:
    """Counts of phrases; a key holds a phrase's word numbers, the first one highest, so a subtree is a range of keys."""

    def __init__(self) -> None:
        self.starts = np.zeros(1, np.int64)
        self.tables: list[dict[int, int]] = [{}]

    def add(self, keys: np.ndarray) -> None:
        keys, counts = np.unique(keys, return_counts=True)
        cuts = np.searchsorted(keys, self.starts[1:])
        for table, own, n in zip(self.tables, np.split(keys, cuts), np.split(counts, cuts), strict=True):
            own = own.tolist()
            table.update(zip(own, map(int.__add__, map(table.get, own, [0] * len(own)), n.tolist()), strict=True))
        i = 0
        while i < len(self.tables):
            if len(self.tables[i]) <= BURST or not self._burst(i):
                i += 1

    def _burst(self, i: int) -> bool:
        """Split a table between two words, the first words of its phrases if they differ."""
        table = self.tables[i]
        keys = np.sort(np.fromiter(table, np.int64, len(table)))
        for shift in (2 * WORD_BITS, WORD_BITS, 0):
            border = (keys[len(keys) // 2] >> shift) << shift
            if border > keys[0]:
                right = keys[np.searchsorted(keys, border):].tolist()
                self.tables.insert(i + 1, {k: table.pop(k) for k in right})
                self.starts = np.insert(self.starts, i + 1, border)
                return True
        return False

    def __len__(self) -> int:
        return sum(map(len, self.tables))

    def spill(self, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Take out the largest subtrees until ``most`` phrases are left; (keys, counts) in the order of keys."""
        left, taken = len(self), []
        for i in np.argsort([-len(t) for t in self.tables]):
            if left > most:
                taken.append(i)
                left -= len(self.tables[i])
        runs = [(np.fromiter(t, np.int64, len(t)), np.fromiter(t.values(), np.int64, len(t))) for t in (self.tables[i] for i in taken)]
        for i in taken:
            self.tables[i] = {}
        keys, counts = (np.concatenate([np.zeros(0, np.int64), *(r[k] for r in runs)]) for k in (0, 1))
        order = np.argsort(keys)
        return keys[order], counts[order]


class Vocabulary:
    """Numbers for the words of a task, one per language."""

    def __init__(self) -> None:
        self.numbers: dict[int, int] = {}
        self.words: list[pa.Array] = []
        self.langs: list[pa.Array] = []

    def number(self, found: batches.Words, hashes: np.ndarray, langs: pa.Array) -> np.ndarray:
        """The number of each word; ``langs`` has the language of each."""
        values, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        known = len(self.numbers)
        numbers = np.fromiter((self.numbers.setdefault(v, len(self.numbers)) for v in values.tolist()), np.int64, len(values))
        new = first[numbers >= known]
        self.words.append(pa.array([found.data[a:b].tobytes().lower().decode() for a, b in zip(found.starts[new], found.ends[new], strict=True)], pa.large_string()))
        self.langs.append(langs.take(pa.array(new)).cast(pa.large_string()))
        return numbers[inverse]

    def runs(self, keys: np.ndarray, counts: np.ndarray, size: int) -> pa.RecordBatch:
        """``lang, bucket, phrases, counts``: the phrases of each language and bucket, a line each."""
        words, langs = pa.chunked_array(self.words).combine_chunks(), pa.chunked_array(self.langs).combine_chunks()
        self.words, self.langs = [words], [langs]
        hashes = np.fromiter(self.numbers, np.uint64, len(self.numbers))
        numbers = [keys >> (WORD_BITS * k) & ((1 << WORD_BITS) - 1) for k in reversed(range(size))]
        bucket = np.zeros(len(keys), np.uint64)
        for n in numbers:
            bucket = batches.mix(bucket + hashes[n])
        bucket = (bucket % np.uint64(BUCKETS)).astype(np.int64)
        lang = langs.take(pa.array(numbers[0])).dictionary_encode()
        group = lang.indices.to_numpy() * BUCKETS + bucket
        order = np.argsort(group, kind="stable")
        starts = np.flatnonzero(np.diff(group[order], prepend=-1))
        offsets = pa.array(np.append(starts, len(order)), pa.int32())
        phrases = pc.binary_join_element_wise(*(words.take(pa.array(n[order])) for n in numbers), pa.scalar(" ", pa.large_string())).cast(pa.string())
        first = pa.array(order[starts])
        return pa.RecordBatch.from_arrays([
            lang.dictionary.take(lang.indices.take(first)).cast(pa.string()), pa.array(bucket[order[starts]]),
            pc.binary_join(pa.ListArray.from_arrays(offsets, phrases), "\n"), pa.ListArray.from_arrays(offsets, pa.array(counts[order], pa.int32()))],
            names=["lang", "bucket", "phrases", "counts"])


def _pieces(texts: pa.Array, langs: pa.Array) -> tuple[batches.Words, np.ndarray, pa.Array]:
    """(words, with pieces in place of texts; hashes, other ones in every language; languages)."""
    found = batches.words(texts, apart=_APART)
    piece = np.cumsum(_ENDS_PIECE[found.data])[found.starts]
    first = np.flatnonzero(np.diff(piece, prepend=-1))
    codes = langs.dictionary_encode()
    tongue = batches.words(codes.dictionary.cast(pa.large_string()))
    # mixed once more, since a word may be spelled like a language: "de" in en is not "en" in de
    salt = batches.mix(batches.span_hashes(tongue.data, tongue.text_starts[:-1], tongue.text_starts[1:] - 1))
    row = found.row
    found.row, found.first = np.repeat(np.arange(len(first)), np.diff(first, append=len(piece))), np.append(first, len(piece))
    hashes = batches.span_hashes(found.data, found.starts, found.ends, lower=True)
    return found, batches.mix(hashes ^ salt[codes.indices.to_numpy()[row]]), langs.take(pa.array(row))


def count_phrases(documents: DataFrame, size: int, parts: BitTable | None) -> DataFrame:
    """``lang, phrase, n`` of all phrases of ``size`` words whose two longest parts are in ``parts``."""
    parts = documents.sparkSession.sparkContext.broadcast(parts)

    def rows(batches_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, vocabulary = PhraseTrie(), Vocabulary()
        for part in batches_:
            for first, texts in batches.slices(part.column(0)):
                found, hashes, langs = _pieces(texts, part.column(1).slice(first, len(texts)))
                if not len(hashes):
                    continue
                if len(vocabulary.numbers) > NUMBERED_WORDS or len(vocabulary.numbers) + len(hashes) >= 1 << WORD_BITS:
                    yield vocabulary.runs(*trie.spill(0), size)
                    trie, vocabulary = PhraseTrie(), Vocabulary()
                numbers = vocabulary.number(found, hashes, langs)
                begin, _ = batches.runs(found, hashes, size)
                if parts.value is not None:
                    frequent = np.zeros(len(hashes), bool)
                    at, marks = batches.runs(found, hashes, size - 1)
                    frequent[at] = parts.value.holds(marks)
                    begin = begin[frequent[begin] & frequent[begin + 1]]
                keys = np.zeros(len(begin), np.int64)
                for k in range(size):
                    keys = keys << WORD_BITS | numbers[begin + k]
                trie.add(keys)
                if len(trie) > CAPACITY:
                    yield vocabulary.runs(*trie.spill(CAPACITY // 2), size)
        if len(trie):
            yield vocabulary.runs(*trie.spill(0), size)

    runs = documents.mapInArrow(rows, "lang string, bucket long, phrases string, counts array<int>").repartition("lang", "bucket")
    counts = runs.select("lang", "bucket", F.inline(F.arrays_zip(F.split("phrases", "\n").alias("phrase"), F.col("counts").alias("n"))))
    return counts.groupBy("lang", "bucket", "phrase").agg(F.sum("n").alias("n")).drop("bucket")


def _marks(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        found, hashes, _ = _pieces(part.column(1).cast(pa.large_string()), part.column(0))
        for size in range(1, batches.SHINGLE_WORDS):
            begin, marks = batches.runs(found, hashes, size)
            whole = np.diff(found.first)[found.row[begin]] == size
            yield pa.RecordBatch.from_arrays([pa.array(marks[whole].view(np.int64))], names=["mark"])


def frequent_phrases(documents: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """(phrases, totals): ``lang, size, phrase, n`` of every phrase of up to ``max_words`` words, three at most, that
    occurs ``min_count`` times or more in its language, and ``lang, n`` with all words of each language."""
    texts = documents.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"))
    words = stored(count_phrases(texts, 1, None))
    levels = [words.where(F.col("n") >= min_count)]
    for size in range(2, max_words + 1):
        parts = BitTable(levels[-1].select("lang", "phrase").mapInArrow(_marks, "mark long"))
        levels.append(stored(count_phrases(texts, size, parts).where(F.col("n") >= min_count)))
    phrases = levels[0].withColumn("size", F.lit(1))
    for size, level in enumerate(levels[1:], 2):
        phrases = phrases.unionByName(level.withColumn("size", F.lit(size)))
    return phrases, words.groupBy("lang").agg(F.sum("n").alias("n"))


def collocations(documents: DataFrame, most: int = 2000, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``most`` phrases that occur more often than their parts suggest.

    A phrase of two or more words occurs ``a`` times within pieces between ``. , ; : ! ?`` and line ends.  It is cut where
    the parts, which occur ``l`` and ``r`` times, explain it best; ``score`` is a million times a * a / (l * r), rounded
    down.  Phrases that mostly occur within one longer phrase are left out.  ``n`` counts the language's words.
    A-Z count as a-z.  A null ``lang`` is ``und``; null texts are empty; repeated rows count each time.
    """
    phrases, totals = frequent_phrases(documents, max_words, min_count)
    words = F.split("phrase", " ")
    part = lambda first, length: F.array_join(F.slice("words", first, length), " ")
    found = phrases.where("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"), words.alias("words"))
    cuts = found.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("right"))
    count = lambda side, name: phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
    cuts = cuts.join(count("left", "l"), ["lang", "left"]).join(count("right", "r"), ["lang", "right"])
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    cuts = cuts.withColumn("squared", exact("a") * exact("a") * F.lit(1_000_000).cast("decimal(7,0)")).withColumn("expected", exact("l") * exact("r"))
    scored = cuts.withColumn("score", F.expr("squared div expected")).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))

    longer = found.where("size > 2").select("lang", "a", "size", "words", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
    longer = longer.withColumn("first", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
    whole = longer.groupBy("lang", part(F.col("first"), F.col("length")).alias("phrase")).agg(F.max("a").alias("within"))
    own = scored.join(whole, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("within") < PART_PERCENT * F.col("a"), F.lit(True)))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase"))
    ranked = own.withColumn("rank", rank).where(F.col("rank") <= most)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")
