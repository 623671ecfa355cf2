"""Tokens, word-vector lookup and pooling, hashed sentence vectors, sentence-vector checks.

Scale notes:

* Word-vector dictionaries have a bounded vocabulary.  ``lookup_join`` counts
  the dictionary first and broadcasts it only when its estimated size is under
  a limit; otherwise it is written once and joined by a shuffle, where adaptive
  skew handling splits the hot tokens ("?", "the").
* Vectors are far larger than tokens, so they never travel once per occurrence.
  Documents are dealt into blocks of a bounded number of tokens, and each block
  gets the vector of every word in it once.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tactful.functions import text as tx
from tactful.functions.keyed import keyed_hash
from tactful.session import materialized, stored

log = logging.getLogger(__name__)

DOC_KEY = ["qid", "question_text"]
BROADCAST_LIMIT_BYTES = 256 * 1024 * 1024
#: Tokens of the documents that are looked up together, on average.
BLOCK_TOKENS = 500_000


def question_tokens(questions: DataFrame, key: list[str] = DOC_KEY) -> DataFrame:
    """Distinct documents with ``tokens`` and ``n_tokens`` (null text counts as empty)."""
    docs = questions.select(*key).distinct()
    return docs.withColumn("tokens", tx.tokens("question_text")).withColumn("n_tokens", F.size("tokens"))


def document_key(key: list[str] = DOC_KEY) -> Column:
    """A digest that stands for a document's columns, so that its tokens need not carry the text."""
    return F.sha2(F.to_json(F.struct(*key)), 256)


def full_vector(col: Column | str, dim: int, finite: bool = False) -> Column:
    """True when an array holds exactly ``dim`` non-null (and, if asked, finite) values."""
    c = F.col(col) if isinstance(col, str) else col
    if finite:
        ok = F.forall(c, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    else:
        ok = F.forall(c, lambda x: x.isNotNull())
    return c.isNotNull() & (F.size(c) == dim) & ok


def dictionary(word_vectors: DataFrame, dim: int = 50) -> DataFrame:
    """Usable dictionary: token -> vector (array<double>).

    Only rows with exactly ``dim`` non-null values count; a token listed more
    than once takes the element-wise mean of its rows.
    """
    usable = word_vectors.where(F.col("token").isNotNull() & full_vector("vector", dim))
    return usable.groupBy("token").agg(Summarizer.mean(array_to_vector("vector")).alias("_v")).select(
        "token", vector_to_array("_v").alias("vector")
    )


def known_tokens(word_vectors: DataFrame, dim: int = 50) -> DataFrame:
    """The distinct tokens that have at least one usable vector row."""
    return word_vectors.where(F.col("token").isNotNull() & full_vector("vector", dim)).select("token").distinct()


def lookup_join(left: DataFrame, dict_df: DataFrame, on: str = "token", how: str = "left",
                limit_bytes: int = BROADCAST_LIMIT_BYTES, dim: int = 50) -> DataFrame:
    """Join ``left`` to a dictionary, broadcasting the dictionary only when it is
    proven small: its rows times (``dim`` doubles + overhead), plus the key bytes,
    measured in one aggregation, must stay under ``limit_bytes``."""
    stats = dict_df.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.octet_length(on)).alias("key_bytes")).first()
    rows = stats["rows"] or 0
    estimate = rows * (dim * 8 + 48) + (stats["key_bytes"] or 0)
    if estimate <= limit_bytes:
        return left.join(F.broadcast(dict_df), on, how)
    log.info("dictionary of %d rows (~%d bytes) is joined with a shuffle", rows, estimate)
    # Adaptive execution splits a hot key only if no aggregate stands between the shuffle and the join.
    return left.join(materialized(dict_df), on, how)


def _looked_up(docs: DataFrame, dict_df: DataFrame, work: Callable[[np.ndarray, np.ndarray, np.ndarray], list[pa.Array]], outputs: str,
               dim: int, tokens_col: str) -> DataFrame:
    """``docs`` with the columns ``outputs``, which ``work`` makes of a block of documents.

    ``work`` gets the number of tokens of each document, for each token the row of its vector, and the vectors, of which
    the last is zeros for unknown tokens.
    """
    docs = stored(docs.withColumn("_block", F.xxhash64(F.monotonically_increasing_id())))
    tokens = docs.agg(F.sum(F.size(tokens_col).cast("long"))).first()[0] or 0
    docs = docs.withColumn("_block", F.pmod("_block", F.lit(max(tokens, 0) // BLOCK_TOKENS + 1)))
    found = docs.select(F.col("_block").alias("_for"), F.explode(tokens_col).alias("token")).distinct().join(dict_df.select("token", "vector"), "token")

    def block(rows: pa.Table, words: pa.Table) -> pa.Table:
        tokens = rows[tokens_col].combine_chunks()
        names, known = pa.array([], pa.string()), np.zeros((0, dim))
        if words.num_rows:  # without known words the table may lack its columns
            names = words["token"].combine_chunks()
            known = words["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)
        at = pc.fill_null(pc.index_in(tokens.flatten(), value_set=names), len(names)).to_numpy(zero_copy_only=False)
        sizes = pc.fill_null(pc.list_value_length(tokens), 0).to_numpy(zero_copy_only=False)
        rows = rows.drop_columns("_block")
        made = work(sizes, at, np.concatenate([known, np.zeros((1, dim))]))
        return pa.Table.from_arrays([*rows.columns, *made], names=[*rows.column_names, *schema.names[len(rows.columns):]])

    schema = T.StructType([*docs.drop("_block").schema.fields, *T.StructType.fromDDL(outputs).fields])
    return docs.groupBy("_block").cogroup(found.groupBy("_for")).applyInArrow(block, schema)


def _lists(values: np.ndarray) -> pa.Array:
    """The rows of a matrix as lists."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), pa.array(values.reshape(-1).astype(np.float64, copy=False)))


def token_vectors(questions: DataFrame, word_vectors: DataFrame, dim: int = 50) -> DataFrame:
    """One row per token occurrence: qid, question_text, pos, token, vector, is_oov.

    Unknown tokens get ``dim`` zeros and ``is_oov``; documents without tokens
    give no rows.
    """
    def work(sizes: np.ndarray, at: np.ndarray, known: np.ndarray) -> list[pa.Array]:
        ends = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
        return [pa.ListArray.from_arrays(ends, _lists(known[at])), pa.ListArray.from_arrays(ends, pa.array(at == len(known) - 1))]

    docs = question_tokens(questions).select(*DOC_KEY, "tokens")
    found = _looked_up(docs, dictionary(word_vectors, dim), work, "vectors array<array<double>>, unknown array<boolean>", dim, "tokens")
    each = F.posexplode(F.arrays_zip("tokens", "vectors", "unknown")).alias("pos", "each")
    return found.select(*DOC_KEY, each).select(
        *DOC_KEY, "pos", F.col("each.tokens").alias("token"), F.col("each.vectors").alias("vector"), F.col("each.unknown").alias("is_oov"))


def pool_mean(docs: DataFrame, dict_df: DataFrame, key: list[str], dim: int = 50,
              tokens_col: str = "tokens") -> DataFrame:
    """Mean of token vectors per document (unknown tokens count as zeros).

    ``docs`` has the key columns and a token array.  Output: key, doc_vector
    (array<double>), n_tokens, n_oov.
    """
    def work(sizes: np.ndarray, at: np.ndarray, known: np.ndarray) -> list[pa.Array]:
        doc = np.repeat(np.arange(len(sizes)), sizes)
        sums = np.stack([np.bincount(doc, column[at], len(sizes)) for column in np.ascontiguousarray(known.T)], axis=1)
        unknown = np.bincount(doc[at == len(known) - 1], minlength=len(sizes))
        return [_lists(sums / np.maximum(sizes, 1)[:, None]), pa.array(sizes, pa.int32()), pa.array(unknown, pa.int32())]

    pooled = _looked_up(docs.select(*dict.fromkeys([*key, tokens_col])), dict_df, work, "doc_vector array<double>, n_tokens int, n_oov int", dim, tokens_col)
    return pooled.select(*key, "doc_vector", "n_tokens", "n_oov")


def pool_legacy(docs: DataFrame, dict_df: DataFrame, key: list[str], dim: int = 50,
                tokens_col: str = "tokens") -> DataFrame:
    """The legacy pooled vector of older word models.

    Components 0..dim-2 are plain sums of the token vectors.  The last one
    starts at 0 and, token by token in text order, adds the token's last value
    and divides the total by ``dim``; unrolled, token t of n contributes
    ``v_t[dim-1] / dim**(n - t + 1)``.  No tokens gives zeros.
    """
    def work(sizes: np.ndarray, at: np.ndarray, known: np.ndarray) -> list[pa.Array]:
        doc = np.repeat(np.arange(len(sizes)), sizes)
        *plain, last = np.ascontiguousarray(known.T)
        left = np.cumsum(sizes)[doc] - np.arange(len(at))
        sums = [np.bincount(doc, column[at], len(sizes)) for column in plain]
        return [_lists(np.stack([*sums, np.bincount(doc, last[at] * float(dim) ** -left, len(sizes))], axis=1))]

    pooled = _looked_up(docs.select(*dict.fromkeys([*key, tokens_col])), dict_df, work, "doc_vector array<double>", dim, tokens_col)
    return pooled.select(*key, "doc_vector")


def bucket_ids(tokens: Column, size: int = 512, seed: int = 0) -> Column:
    """h(seed, t) mod size of every token t, as strings ("0" .. str(size - 1))."""
    return F.transform(tokens, lambda t: (keyed_hash(seed, t) % size).cast("string"))


def bucket_counter(input_col: str, output_col: str, size: int = 512) -> CountVectorizerModel:
    """Counts bucket-id strings into a vector of ``size`` slots (slot j counts "j").

    A fixed vocabulary "0" .. str(size - 1) in index order makes MLlib's native
    count vectoriser an exact per-slot counter.
    """
    return CountVectorizerModel.from_vocabulary([str(j) for j in range(size)], inputCol=input_col,
                                                outputCol=output_col, minTF=1.0, binary=False)


def with_hashed_counts(df: DataFrame, tokens: str, out: str, size: int = 512, seed: int = 0) -> DataFrame:
    """Add ``out`` (array<double>): slot j counts the tokens t with h(seed, t) mod size = j."""
    ids = df.withColumn("_bucket_ids", bucket_ids(F.col(tokens), size, seed))
    counted = bucket_counter("_bucket_ids", "_bucket_vec", size).transform(ids)
    return counted.withColumn(out, vector_to_array("_bucket_vec")).drop("_bucket_ids", "_bucket_vec")


def sentence_vector_status(question_vectors: DataFrame, dim: int = 64) -> DataFrame:
    """Per qid of the vector table: rows, status ('null', 'conflict', 'bad_length', 'ok')
    and ``features`` (the embedding when status is 'ok')."""
    per_qid = question_vectors.groupBy("qid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("embedding").alias("distinct_embeddings"),
        F.max("embedding").alias("embedding"),
    )
    status = (
        F.when(F.col("distinct_embeddings") == 0, "null")
        .when(F.col("distinct_embeddings") > 1, "conflict")
        .when(~full_vector("embedding", dim), "bad_length")
        .otherwise("ok")
    )
    return per_qid.withColumn("status", status).withColumn(
        "features", F.when(F.col("status") == "ok", F.col("embedding"))
    )
