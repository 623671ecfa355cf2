"""Connected components of a graph of links."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tactful.session import stored

#: A task joins so many links at a time, which takes about 100 MB.
LINKS_AT_ONCE = 1_000_000


def _stars(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from every node to the smallest one that the given links reach."""
    ids, codes = np.unique(np.concatenate([high, low]), return_inverse=True)
    a, b = codes[:len(high)], codes[len(high):]
    root = np.arange(len(ids))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    held = np.flatnonzero(root != np.arange(len(ids)))
    return ids[held], ids[root[held]]


def _joined(at_once: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        star = lambda: pa.RecordBatch.from_arrays([pa.array(x) for x in _stars(*(np.concatenate([p.column(i).to_numpy() for p in held]) for i in (0, 1)))], names=["high", "low"])
        for part in parts:
            if held and size + part.num_rows > at_once:
                yield star()
                held, size = [], 0
            held.append(part)
            size += part.num_rows
        if held:
            yield star()

    return rows


def _turn(edges: DataFrame) -> DataFrame:
    """Hang the larger neighbours of every node under its smallest one, then the node itself and its smaller neighbours."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("least")).select(F.col("high").alias("node"), F.least("high", "least").alias("least"))
    large = stored(both.where("low > high").join(least, F.col("high") == F.col("node")).select(F.col("low").alias("high"), F.col("least").alias("low")).distinct())
    least = large.groupBy("high").agg(F.min("low").alias("least"))
    small = large.join(least.withColumnRenamed("high", "node"), F.col("high") == F.col("node")).where("low != least").select(
        F.col("low").alias("high"), F.col("least").alias("low"))
    return small.unionByName(least.select("high", F.col("least").alias("low"))).where("high != low").distinct()


def connected_components(links: DataFrame, at_once: int = LINKS_AT_ONCE) -> DataFrame:
    """``id, component`` of every end of ``links`` (two columns of longs); the component is the smallest id reached.

    Every task first joins the links that it holds, ``at_once`` at a time.  As long as more than that are left, they are
    shuffled in turns until nothing but stars remains; the turns grow with the logarithm of the longest path.
    """
    a, b = links.columns
    edges = stored(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high != low"))
    state = None
    while True:
        size = edges.count()
        edges = stored(edges.coalesce(size // at_once + 1).mapInArrow(_joined(at_once), "high long, low long"))
        if size <= at_once:
            break
        edges = stored(_turn(edges))
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
    return stored(edges.select(F.col("high").alias("id"), F.col("low").alias("component")).unionByName(
        edges.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()))
