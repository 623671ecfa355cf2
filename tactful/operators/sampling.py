"""Class statistics, class weights, keyed splits and samples.

All randomness is keyed: a row's fate depends on ``u(seed, key)`` only, so the
result is the same whatever the partitioning, and rows sharing a key always
land on the same side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tactful.functions.keyed import keyed_uniform


def class_counts(df: DataFrame, label: str = "target") -> DataFrame:
    """One row per distinct label value, null included; ``n`` counts non-null labels."""
    return df.groupBy(label).agg(F.count(label).alias("n"))


def class_ratio(df: DataFrame, label: str = "target", positive: int = 1) -> DataFrame:
    """One row: positives, total (every row) and their ratio (null on an empty table)."""
    return df.agg(
        F.count_if(F.col(label) == positive).alias("positives"),
        F.count(F.lit(1)).alias("total"),
    ).withColumn("ratio", F.try_divide(F.col("positives").cast("double"), F.col("total")))


def positive_share(df: DataFrame, label: str = "target", positive: int = 1) -> Column:
    """The positive share of ``df`` as a scalar-subquery column, computed once."""
    return class_ratio(df, label, positive).select("ratio").scalar()


def add_class_weights(df: DataFrame, label: str = "target", ratio: float | Column | None = None,
                      positive: int = 1, weight_col: str = "weight") -> DataFrame:
    """Weight rows so that positives and all other rows carry equal total weight.

    With positive share r, positives weigh 1 - r and every other row r.  The
    share is computed over ``df`` unless supplied.
    """
    r = positive_share(df, label, positive) if ratio is None else (ratio if isinstance(ratio, Column) else F.lit(float(ratio)))
    return df.withColumn(weight_col, F.when(F.col(label) == positive, F.lit(1.0) - r).otherwise(r))


def strata_fractions(df: DataFrame, label: str = "target", fraction: float = 0.8) -> DataFrame:
    """The distinct non-null classes, each with the same sampling fraction."""
    return (
        df.select(label).where(F.col(label).isNotNull()).distinct()
        .withColumn("fraction", F.lit(float(fraction)))
    )


def keyed_split(df: DataFrame, key: str = "qid", seed: int = 100, train_fraction: float = 0.8) -> DataFrame:
    """Add ``u = u(seed, key)`` and ``split`` ('train' below the fraction, else 'test')."""
    return df.withColumn("u", keyed_uniform(seed, key)).withColumn(
        "split", F.when(F.col("u") >= F.lit(train_fraction), F.lit("test")).otherwise(F.lit("train"))
    )


def stratified_keyed_sample(df: DataFrame, fractions: DataFrame, label: str = "target",
                            key: str = "qid", seed: int = 42) -> DataFrame:
    """Keep each labelled row when u(seed, key) is below its class's fraction.

    ``fractions`` has one row per class (``label``, ``fraction``), so it is
    broadcast and the rows are never shuffled by their class.
    """
    labelled = df.where(F.col(label).isNotNull())
    return (
        labelled.join(F.broadcast(fractions.select(label, "fraction")), label, "inner")
        .where(keyed_uniform(seed, key) < F.col("fraction"))
        .select(*df.columns)
    )


def holdout(df: DataFrame, train: DataFrame, key: str = "qid") -> DataFrame:
    """Rows of ``df`` whose key does not occur in ``train`` (an anti join)."""
    return df.join(train.select(key).distinct(), key, "left_anti")


def order_proxy(col: str) -> Column:
    """A bigint that never decreases as a string increases in byte order: the first
    seven UTF-8 bytes read as a big-endian number (shorter strings padded with 0)."""
    prefix = F.rpad(F.hex(F.substring(F.col(col).cast("binary"), 1, 7)), 14, "0")
    return F.conv(prefix, 16, 10).cast("bigint")


def cap_rows(df: DataFrame, n: int, order_by: list[Column] | None = None, lead: str | None = None,
             accuracy: int = 10_000) -> DataFrame:
    """The first ``n`` rows in a repeatable order, numbered from 1 as ``rn``.

    A plain ``orderBy().limit(n)`` merges every task's local top ``n`` in one
    task, which grows with the number of tasks.  When ``lead`` names the first
    (ascending, non-null) sort column, candidates are narrowed first: a
    distributed quantile sketch of an order-preserving proxy of ``lead`` gives a
    cut-off holding about ``2n`` rows, a count confirms it holds at least ``n``
    (otherwise the wider set is kept), and the exact top-``n`` is taken from the
    candidates only.  Every row before the cut-off is a candidate, so the result
    is exact.  Without an order this is a plain ``limit`` (any ``n`` rows, no ``rn``).
    """
    if not order_by:
        return df.limit(n)
    candidates = df
    if lead is not None:
        keyed = df.withColumn("_proxy", order_proxy(lead))
        size = keyed.count()
        for _ in range(3):
            if size <= 4 * n:
                break
            q = min(1.0, 2.0 * n / size + 2.0 / accuracy)
            cut = keyed.agg(F.percentile_approx("_proxy", q, accuracy)).first()[0]
            narrowed = keyed.where(F.col("_proxy") <= cut)
            m = narrowed.count()
            if m < n or m >= size:
                break
            keyed, size = narrowed, m
        candidates = keyed.drop("_proxy")
    top = candidates.orderBy(*order_by).limit(n)
    return top.withColumn("rn", F.row_number().over(Window.orderBy(*order_by)))


def random_split(df: DataFrame, weights: tuple[float, ...] = (0.8, 0.2), seed: int = 100,
                 key: str | None = None) -> list[DataFrame]:
    """Disjoint parts of roughly the given relative sizes.

    With a ``key`` part i takes the rows whose u(seed, key) falls in its range
    of [0, 1), so the split ignores partitioning and keeps each key's rows
    together; without one it is Spark's ``randomSplit``.
    """
    if key is None:
        return df.randomSplit(list(weights), seed)
    total = float(sum(weights))
    bounds, acc = [], 0.0
    for w in weights:
        bounds.append((acc / total, (acc + w) / total))
        acc += w
    u = keyed_uniform(seed, key)
    parts = []
    for i, (lo, hi) in enumerate(bounds):
        cond = (u >= lo) & ((u < hi) if i < len(bounds) - 1 else F.lit(True))
        parts.append(df.where(cond))
    return parts


def stratified_sample(df: DataFrame, label: str, fractions: dict | DataFrame, seed: int = 42,
                      key: str | None = None) -> DataFrame:
    """Keep each labelled row with its class's probability.

    ``fractions`` is a class -> fraction mapping or a (label, fraction) table.
    With a ``key`` the choice is u(seed, key) < fraction (repeatable, key-stable);
    without one it is Spark's ``sampleBy``.  Rows with a null label are dropped.
    """
    labelled = df.where(F.col(label).isNotNull())
    if key is None:
        mapping = fractions if isinstance(fractions, dict) else {r[label]: r["fraction"] for r in fractions.collect()}
        return labelled.stat.sampleBy(label, mapping, seed)
    table = fractions if isinstance(fractions, DataFrame) else df.sparkSession.createDataFrame(
        list(fractions.items()), [label, "fraction"])
    return stratified_keyed_sample(labelled, table, label, key, seed)
