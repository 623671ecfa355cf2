"""Exact nearest neighbours by a block matrix join.

Vectors are packed into blocks, and every block of queries meets every block of candidates in one tile.  A tile
multiplies 8-bit codes first.  The rounding error of each vector is known, so the products bound every distance from
both sides; only pairs that can still be among the nearest are measured in double precision.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 8192


def usable(vector: Column) -> Column:
    """Not null, without null or non-finite components, and not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(8-bit codes, step of each vector, length of its rounding error)."""
    step = np.abs(vectors).max(axis=1) / 127
    codes = np.rint(vectors / step[:, None]).astype(np.int8)
    return codes, step, np.linalg.norm(vectors - codes * step[:, None], axis=1)


def tile(queries: np.ndarray, query_ids: np.ndarray, candidates: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, int, float]]:
    """(query, candidate, distance) of each query's ``k`` nearest candidates other than itself, ties to the smaller id."""
    (q, q_step, q_error), (c, c_step, c_error) = encode(queries), encode(candidates)
    # products of 8-bit codes are whole numbers below 2**24 for up to 1,000 components, so single precision holds them
    products = (q.astype(np.float32) @ c.astype(np.float32).T).astype(np.float64) * q_step[:, None] * c_step
    squares = lambda codes, step: (codes.astype(np.float64) ** 2).sum(axis=1) * step**2
    rough = np.sqrt(np.maximum(squares(q, q_step)[:, None] + squares(c, c_step) - 2 * products, 0))
    slack = q_error[:, None] + c_error + 1e-6 * (1 + rough)
    for i, own in enumerate(query_ids):
        other = ids != own
        most = (rough[i] + slack[i])[other]
        if not len(most):
            continue
        bound = np.partition(most, k - 1)[k - 1] if len(most) > k else np.inf
        near = np.flatnonzero(other & (rough[i] - slack[i] <= bound))
        exact = np.sqrt(((candidates[near] - queries[i]) ** 2).sum(axis=1))
        for distance, found in heapq.nsmallest(k, zip(exact.tolist(), ids[near].tolist(), strict=True)):
            yield int(own), found, distance


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, query_block: int = QUERY_BLOCK, candidate_block: int = CANDIDATE_BLOCK) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` nearest rows of ``vectors`` by Euclidean distance.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` marks the queries.  A query never finds rows with its own
    id.  Vectors that are null, zero, of another dimension than most, or hold null or non-finite components take no
    part.  Other columns are ignored.
    """
    sound = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("query"))
    sound = sound.where(usable(F.col("vector")) & F.col("vec_id").isNotNull())
    sizes = sound.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.count_if("query").alias("queries")).orderBy(F.desc("n"), "size").first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sound = sound.where(F.size("vector") == sizes["size"])
    across, down = -(-sizes["n"] // candidate_block), max(1, -(-sizes["queries"] // query_block))
    block = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = sound.select(block(across, 1).alias("column"), every(down).alias("row"), "vec_id", "vector")
    queries = sound.where("query").select(every(across).alias("column"), block(down, 2).alias("row"), "vec_id", "vector")

    def measure(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = tile(np.stack(left["vector"]), left["vec_id"].to_numpy(), np.stack(right["vector"]), right["vec_id"].to_numpy(), k) if len(left) and len(right) else ()
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    tiles = queries.groupBy("row", "column").cogroup(candidates.groupBy("row", "column")).applyInPandas(measure, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return tiles.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
