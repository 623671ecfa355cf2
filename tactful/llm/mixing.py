"""Mixing sources to target weights by a budget that flows down a tree, such as domain, language and source.

A node's token budget is shared among its children by weight.  A child that cannot use its share, because its
documents would repeat too often, takes what it can; its siblings take the rest, and only what a whole family
cannot use goes to the families beside it.  Each leaf then takes whole epochs of its documents and a prefix of one
more epoch in seeded order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tactful.session import materialized

MAX_EPOCHS = 4
#: Each leaf's documents are summed in so many ranges of the seeded order; only the range that holds the end of the
#: prefix is sorted.
SLOTS = 4096
#: The plan, one short row a leaf, goes to every task up to so many leaves; beyond, it is joined by a shuffle.
BROADCAST_LEAVES = 100_000


def token_count(text: Column) -> Column:
    """Words of a text, the measure of the budget."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\s]++")), F.lit(0)).cast("long")


def share_budget(children: DataFrame, parent: list[str]) -> DataFrame:
    """Split each parent's ``budget`` among its children by ``weight``, none above its ``capacity``.

    Children are filled in the order of capacity per weight; once one can take its share, so can all after it.
    """
    family = Window.partitionBy(*parent)
    in_order = family.orderBy(F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).asc_nulls_last(), "node")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    after = in_order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0))
    full = (F.col("weight") > 0) & (F.col("capacity") * F.sum("weight").over(after) <= F.col("weight") * left)
    rest = F.greatest(F.col("budget") - F.sum(F.when(F.col("full"), F.col("capacity")).otherwise(0)).over(family), F.lit(0))
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(family)
    return children.withColumn("full", full).withColumn("budget", F.when(F.col("full"), F.col("capacity")).when(
        open_weight > 0, F.least("capacity", F.col("weight") * rest / open_weight)).otherwise(0.0)).drop("full")


def _weight(value: Column, known: Mapping[str, float]) -> Column:
    weight = F.lit(1.0)
    for name, w in known.items():
        weight = F.when(value == name, F.lit(float(w))).otherwise(weight)
    return weight


def leaf_budgets(supply: DataFrame, tree: list[str], weights: Mapping[str, Mapping[str, float]], budget: float | None, max_epochs: int) -> DataFrame:
    """``supply`` (the tree's columns and ``tokens``, one row per leaf) with each leaf's ``budget``.

    A node can take what its leaves can; a leaf that has weight 0, or lies below such a node, can take nothing.
    """
    level = supply.agg(F.lit(budget).cast("double").alias("b"), F.sum("tokens").cast("double").alias("t")).select(
        F.coalesce("b", "t", F.lit(0.0)).alias("budget"), F.lit(0).alias("n0"))
    open_ = F.least(*(_weight(F.col(c).cast("string"), weights.get(c, {})) for c in tree), F.lit(1.0)) > 0
    supply = supply.withColumn("most", F.when(open_, F.col("tokens") * float(max_epochs)).otherwise(0.0))
    for depth, name in enumerate(tree, 1):
        up, down = [f"n{i}" for i in range(depth)], [f"n{i}" for i in range(depth + 1)]
        keys = [F.lit(0).alias("n0"), *(F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")).alias(f"n{i}") for i, c in enumerate(tree[:depth], 1))]
        nodes = supply.groupBy(*keys).agg(F.sum("most").alias("capacity"), F.first(F.col(name).cast("string")).alias("node"))
        level = share_budget(nodes.withColumn("weight", _weight(F.col("node"), weights.get(name, {}))).join(level, up), up).select(*down, "budget")
    return level


def mix(documents: DataFrame, tree: Mapping[str, Column], weights: Mapping[str, Mapping[str, float]], budget: float | None = None,
        max_epochs: int = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """Rows of ``documents`` taken to meet the target weights, with ``epoch`` from 0; a document may come once an epoch.

    ``tree``: the levels from the top, each with its value for a document (null is a value of its own).
    ``weights``: by level, the weight of a value among its siblings, 1 if not named; weight 0 takes nothing.
    ``budget``: words to take in all, by default as many as there are; less comes out if every leaf has reached
    ``max_epochs``.  Each leaf stays below its budget by less than one document; rows of the same id and text are taken
    together.  Texts without words are taken with the prefix they lie in.  An ``epoch`` column of the input is replaced, others stay as they are.
    """
    names = list(tree)
    keys = {f"n{i}": F.coalesce(F.concat(F.lit("="), tree[c].cast("string")), F.lit("")) for i, c in enumerate(names, 1)}
    place = F.xxhash64(F.lit(seed), F.col("doc_id").cast("string"), "text")
    rows = documents.select(F.struct(*(documents[c] for c in documents.columns if c != "epoch")).alias("row"), place.alias("place"),
                            F.shiftrightunsigned(place, 52).cast("int").alias("slot"),
                            *(c.alias(k) for k, c in keys.items()), *(tree[c].cast("string").alias(f"v{i}") for i, c in enumerate(names, 1)))
    leaf = list(keys)
    tokens = F.sum(token_count(F.col("row.text"))).alias("tokens")
    slots = materialized(rows.groupBy(*leaf, *(f"v{i}" for i in range(1, len(names) + 1)), "slot").agg(tokens))
    supply = slots.groupBy(*(F.col(f"v{i}").alias(c) for i, c in enumerate(names, 1))).agg(F.sum("tokens").alias("tokens"))
    budgets = leaf_budgets(supply, names, weights, budget, max_epochs).drop("n0")
    up_to = Window.partitionBy(*leaf).orderBy("slot")
    sums = slots.withColumn("through", F.sum("tokens").over(up_to)).withColumn("supply", F.sum("tokens").over(Window.partitionBy(*leaf)))
    ends = sums.join(budgets, leaf).withColumn("epochs", F.when(F.col("supply") > 0, F.floor(F.col("budget") / F.col("supply") + 1e-9)).otherwise(0).cast("int"))
    ends = ends.withColumn("prefix", F.greatest(F.col("budget") - F.col("epochs") * F.col("supply"), F.lit(0.0)) + 1e-6)
    over = F.col("through") > F.col("prefix")
    plan = materialized(ends.groupBy(*leaf).agg(
        F.first("epochs").alias("epochs"), F.first("prefix").alias("prefix"), F.coalesce(F.min(F.when(over, F.col("slot"))), F.lit(SLOTS)).alias("end_slot"),
        F.coalesce(F.max(F.when(~over, F.col("through"))), F.lit(0)).alias("before")))
    few = plan.count() <= BROADCAST_LEAVES
    at_leaf = lambda table: F.broadcast(table) if few else table
    edge = rows.join(at_leaf(plan.withColumnRenamed("end_slot", "slot")), [*leaf, "slot"]).groupBy(*leaf, "prefix", "before", "place").agg(tokens)
    running = F.sum("tokens").over(Window.partitionBy(*leaf).orderBy("place"))
    cuts = edge.withColumn("through", F.col("before") + running).where("through <= prefix").groupBy(*leaf).agg(F.max("place").alias("last_place"))
    plan = materialized(plan.join(cuts, leaf, "left").select(*leaf, "epochs", "end_slot", "last_place"))
    in_prefix = F.expr("slot < end_slot or slot = end_slot and coalesce(place <= last_place, false)")
    taken = rows.join(at_leaf(plan), leaf).withColumn("copies", F.col("epochs") + in_prefix.cast("int")).where("copies > 0")
    return taken.select("row.*", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("epoch"))
