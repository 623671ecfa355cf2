"""Row numbers and running sums over a whole table in order, without a task that sorts everything.

Rows are dealt into ranges of the order, sorted within their range and written once.  Each range then needs only what
the ranges before it add up to, which is one short row a range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tactful.session import stored

_PLACE_BITS = 33


def in_ranges(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` with ``_range`` and ``_place``, from 0, in the order."""
    at = F.monotonically_increasing_id()  # the task in the high bits, the row in the low ones
    ranged = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", at))
    return ranged.withColumn("_range", F.shiftright("_at", _PLACE_BITS)).withColumn("_place", F.col("_at").bitwiseAND((1 << _PLACE_BITS) - 1)).drop("_at")


def numbered(rows: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``rows`` with their positions from 1 in the order, without gaps; ``order`` should leave no ties."""
    ranged = in_ranges(rows, order)
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return ranged.join(offsets, "_range").withColumn(name, F.col("_before") + F.col("_place") + 1).drop("_range", "_place", "_before")


def running_totals(rows: DataFrame, group: list[str], order: list[Column], values: list[str]) -> DataFrame:
    """``rows`` with, for each of ``values``, ``<value>_through`` (the sum up to and with the row, in the order, within its
    group) and ``<value>_total`` (the group's sum).  A group that spans many ranges is summed by as many tasks."""
    ranged = in_ranges(rows, [*map(F.col, group), *order])
    sums = ranged.groupBy("_range", *group).agg(*(F.sum(v).alias(f"_{v}") for v in values))
    whole = Window.partitionBy(*group)
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_range", *group, *(F.coalesce(F.sum(f"_{v}").over(before), F.lit(0)).alias(f"_{v}_before") for v in values),
                          *(F.sum(f"_{v}").over(whole).alias(f"{v}_total") for v in values))
    here = Window.partitionBy("_range", *group).orderBy("_place")
    through = {f"{v}_through": F.col(f"_{v}_before") + F.sum(v).over(here) for v in values}
    return ranged.join(offsets, ["_range", *group]).withColumns(through).drop("_range", "_place", *(f"_{v}_before" for v in values))
