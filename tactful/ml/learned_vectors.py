"""Word vectors learned from the texts themselves.

Words that stand near the same words get similar vectors.  How often two words meet, in proportion to how often each
meets any word, is a symmetric matrix whose leading eigenvectors place the words.  Its entries grow with the pairs of
words, so it is never built: each pass multiplies it with a few columns by summing, straight from the texts, the vectors
that stand near a word.  Neither the vocabulary nor the texts pass through the driver, only sums of ``dim`` by ``dim``
values do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tactful.session import stored

#: Two words meet if at most so many steps apart.
NEAR = 10
#: Rarer words get no vector.
LEAST_COUNT = 3
#: Multiplications; more changed the quality of trained models by less than 0.01 of ROC area.
PASSES = 4
#: Tokens of the texts whose words are looked up together.
BLOCK_TOKENS = 1_000_000


def meetings(texts: DataFrame, near: int = NEAR) -> DataFrame:
    """``token, other, n``: how often two different words of ``tokens`` meet, each pair in both directions.

    This is the matrix behind the vectors, for looking into them; it has a row for every pair of words.
    """
    at = texts.select("tokens", F.posexplode("tokens").alias("place", "token"))
    after = at.select("token", F.explode(F.slice("tokens", F.col("place") + 2, near)).alias("other")).where("token != other")
    counts = after.groupBy("token", "other").agg(F.count("*").alias("n"))
    return counts.unionByName(counts.select(F.col("other").alias("token"), F.col("token").alias("other"), "n")).groupBy("token", "other").agg(F.sum("n").alias("n"))


def _matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dim)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The rows of a matrix as lists."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), pa.array(values.reshape(-1), kind))


def _blocks(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts put together up to ``BLOCK_TOKENS``: their different words, and for each token which of them it is."""
    held, size = [], 0

    def block() -> pa.RecordBatch:
        tokens = pa.chunked_array(held).combine_chunks()
        coded = tokens.flatten().dictionary_encode()
        one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        sizes = pc.list_value_length(tokens).cast(pa.int32())
        return pa.RecordBatch.from_arrays([one(coded.dictionary), one(coded.indices.cast(pa.int32())), one(sizes)], names=["words", "places", "sizes"])

    for part in parts:
        held.append(part.column("tokens"))
        size += len(part.column("tokens").flatten())
        if size >= BLOCK_TOKENS:
            yield block()
            held, size = [], 0
    if size:
        yield block()


def text_blocks(texts: DataFrame) -> DataFrame:
    """The ``tokens`` of ``texts`` in numbered blocks, as :func:`company` reads them."""
    made = texts.where(F.size("tokens") > 1).select("tokens").mapInArrow(_blocks, "words array<string>, places array<int>, sizes array<int>")
    return stored(made.withColumn("block", F.monotonically_increasing_id()))


def _near(places: np.ndarray, sizes: np.ndarray, vectors: np.ndarray, near: int) -> np.ndarray:
    """For each word the sum of the vectors of other words near its occurrences."""
    ends = np.repeat(np.cumsum(sizes), sizes)
    at = np.arange(len(places))
    first, last = np.maximum(ends - np.repeat(sizes, sizes), at - near), np.minimum(ends, at + near + 1)
    itself = np.bincount(places, minlength=len(vectors))
    for step in range(1, near + 1):  # a word doesn't meet itself
        again = (places[:-step] == places[step:]) & (at[step:] < ends[:-step])
        itself += 2 * np.bincount(places[:-step][again], minlength=len(vectors))
    sums = np.empty_like(vectors)
    for i, column in enumerate(np.ascontiguousarray(vectors.T)):
        through = np.append(0.0, np.cumsum(column[places]))
        sums[:, i] = np.bincount(places, through[last] - through[first], len(vectors)) - itself * column
    return sums


def company(blocks: DataFrame, vectors: DataFrame, dim: int, near: int = NEAR, change: np.ndarray | None = None) -> DataFrame:
    """``token, root, vector``: for each word of ``vectors`` the sum of the vectors of the words that it meets, divided by its ``root``.

    The vectors summed are those given, divided by their own ``root`` and multiplied by ``change``.  Each block of texts
    gets the vector of each of its words once.
    """
    change = np.eye(dim) if change is None else change

    def block(texts: pa.Table, found: pa.Table) -> pa.Table:
        if not texts.num_rows or not found.num_rows:
            return pa.Table.from_arrays([pa.array([], t) for t in kinds], names=["token", "root", "vector"])
        words, places, sizes = (texts[c].combine_chunks().flatten() for c in ("words", "places", "sizes"))
        root, token = found["root"].to_numpy(), found["token"].combine_chunks()
        row = pc.index_in(token, value_set=words).to_numpy()
        known = np.zeros((len(words), dim))
        known[row] = _matrix(found["vector"], dim) / root[:, None] @ change
        sums = _near(places.to_numpy(), sizes.to_numpy(), known, near)[row] / root[:, None]
        return pa.Table.from_arrays([token, pa.array(root), _lists(sums, pa.float32())], names=["token", "root", "vector"])

    kinds = [pa.string(), pa.float64(), pa.list_(pa.float32())]
    found = blocks.select(F.col("block").alias("for"), F.explode("words").alias("token")).join(vectors.select("token", "root", "vector"), "token")
    sums = blocks.groupBy("block").cogroup(found.groupBy("for")).applyInArrow(block, "token string, root double, vector array<float>")
    total = Summarizer.sum(array_to_vector("vector"))
    return sums.groupBy("token", "root").agg(total.alias("sum")).select("token", "root", vector_to_array("sum", "float32").alias("vector"))


def _axes(vectors: DataFrame, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """(lengths, directions) of the main axes of ``vectors``, longest first."""
    def products(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim, dim))
        for part in parts:
            rows = _matrix(pa.chunked_array([part.column("vector")]), dim)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([_lists(total.reshape(1, -1), pa.float64())], names=["products"])

    made = vectors.select("vector").mapInArrow(products, "products array<double>")
    squares, directions = np.linalg.eigh(made.agg(Summarizer.sum(array_to_vector("products"))).first()[0].toArray().reshape(dim, dim))
    squares, directions = squares[::-1], directions[:, ::-1]
    largest = directions[np.abs(directions).argmax(axis=0), np.arange(dim)]
    return np.sqrt(np.maximum(squares, 0)), directions * np.sign(largest)


def learn_word_vectors(texts: DataFrame, dim: int = 64, near: int = NEAR, least_count: int = LEAST_COUNT, seed: int = 7) -> DataFrame:
    """``token, vector`` of the words found ``least_count`` times or more in the distinct ``tokens`` of ``texts``.

    Repeated texts count once.  Words that meet no other have no vector; without two words that meet, the result has no
    rows.  Vectors have length 1.
    """
    texts = stored(texts.select("tokens").distinct())
    counts = texts.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)
    blocks = text_blocks(texts)
    met = company(blocks, counts.select("token", F.lit(1.0).alias("root"), F.array(F.lit(1.0)).alias("vector")), 1, near)
    start = F.transform(F.sequence(F.lit(1), F.lit(dim)), lambda i: (F.pmod(F.xxhash64(F.lit(seed), "token", i), F.lit(2001)) / 1000 - 1) * F.col("root"))
    vectors = stored(met.where(F.col("vector")[0] > 0).select("token", F.sqrt(F.col("vector")[0].cast("double")).alias("root")).withColumn("vector", start))
    if vectors.isEmpty():
        return vectors.select("token", F.col("vector").cast("array<double>"))
    for _ in range(PASSES):
        lengths, directions = _axes(vectors, dim)
        kept = lengths > 1e-5 * lengths[0]
        vectors = stored(company(blocks, vectors, dim, near, directions * np.where(kept, 1 / np.where(kept, lengths, 1), 0)))
    _, directions = _axes(vectors, dim)

    def turned(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = _matrix(pa.chunked_array([part.column("vector")]), dim) @ directions
            rows /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-300)
            yield pa.RecordBatch.from_arrays([part.column("token"), _lists(rows, pa.float32())], names=["token", "vector"])

    return vectors.mapInArrow(turned, "token string, vector array<float>").select("token", F.col("vector").cast("array<double>"))
