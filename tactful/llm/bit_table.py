"""A filter of fixed size over hashes, built by Spark and sent to every task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 8 MB, however many hashes there are; the more there are, the more others it lets through.
BITS = 26
_PAGE_BITS = 15


class BitTable:
    """Which values the low bits of the hashes take, one bit each.  It lets every one of the hashes through and some others."""

    def __init__(self, hashes: DataFrame) -> None:
        """``hashes``: one column of longs."""
        place = F.col(hashes.columns[0]).bitwiseAND((1 << BITS) - 1)
        pages = hashes.groupBy(F.shiftright(place, _PAGE_BITS).alias("page")).agg(F.bitmap_construct_agg(place.bitwiseAND((1 << _PAGE_BITS) - 1)).alias("bits"))
        table = np.zeros((1 << BITS - _PAGE_BITS, 1 << _PAGE_BITS - 3), np.uint8)
        for page in pages.collect():
            table[page["page"]] = np.frombuffer(page["bits"], np.uint8)
        self.table = table.reshape(-1)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each of ``hashes`` gets through."""
        place = hashes & np.uint64((1 << BITS) - 1)
        return (self.table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
