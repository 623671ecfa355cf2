"""Keyed hashing: repeatable pseudo-randomness that ignores partitioning.

``h(seed, key)`` is the first eight hex digits of ``md5('<seed>:<key>')`` read
as an unsigned 32-bit integer and ``u(seed, key) = h / 2**32``.  Because the
value depends only on the key, a split or sample made with it is the same
whatever the file order, the partitioning or the engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def _col(key: Column | str) -> Column:
    return F.col(key) if isinstance(key, str) else key


def keyed_hash(seed: int | str, key: Column | str) -> Column:
    """h(seed, key): an integer in [0, 2**32)."""
    text = F.concat(F.lit(f"{seed}:"), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def keyed_uniform(seed: int | str, key: Column | str) -> Column:
    """u(seed, key): a double in [0, 1)."""
    return keyed_hash(seed, key) / F.lit(TWO_POW_32)
