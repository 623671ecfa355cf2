"""Near-duplicate documents by one-permutation MinHash.

Every shingle is hashed once; the smallest hash in each of 320 bins is the signature, and empty bins borrow from
others in a random order of its own (optimal densification).  Five bins make a band.  Documents that agree in a band
share a bucket, and each bucket yields a star: one centre linked to every member.  Each link is confirmed on the full
shingle sets.  Buckets that this leaves in several components get a second star, around the member that shares most
buckets.

Members that are still apart mostly share one long passage and little else.  Two of them can only be similar if they
share one of the shingles that each puts first, and shingles that many of them hold come last.  So buckets are dealt
anew by these shingles, and only members that meet again are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tactful.llm import batches
from tactful.llm.bit_table import BitTable
from tactful.llm.components import connected_components
from tactful.session import materialized, stored

SIMILARITY_PERCENT = 75
BAND_BINS = 5
BANDS = 64
BINS = BANDS * BAND_BINS
#: A bucket's centre comes from one of so many orders of all documents, so buckets of the same documents mostly agree on it.
ORDERS = 4
#: About so many shingles of a bucket form a block; a task compares two blocks.
BLOCK_SHINGLES = 200_000
#: Shingles of so many sets are common.
COMMON_SETS = 10
#: Pairs that agree in fewer bins are not compared any further.  A similar pair agrees in 240 on average, and in fewer
#: than this with a chance of about 1 in 10^9.
LIKELY_BINS = 192

_ORDER_FLIPS = [0, 0x2A6D5B3C71E94F15, 0x5592A4C38E16B0EA, 0x7FFFFFFFFFFFFFFF]
_EDGES = np.array([(i << 64) // BINS for i in range(BINS)], np.uint64)
#: When bin i is empty, it tries the others in the order of row i.
_PROBES = np.random.default_rng(3).permuted(np.tile(np.arange(BINS, dtype=np.uint16), (BINS, 1)), axis=1)
_BAND_CODES = np.random.default_rng(5).integers(1, 2**63, (BANDS, BAND_BINS), dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Each text's distinct five-word shingles as sorted hashes, A-Z taken as a-z; a shorter text is one shingle."""
    found = batches.words(texts)
    begin, marks = batches.shingles(found, batches.span_hashes(found.data, found.starts, found.ends, lower=True))
    return [np.unique(part) for part in np.split(marks, np.searchsorted(begin, found.first[1:-1]))]


def set_ids(sets: list[np.ndarray]) -> pa.Array:
    """A 64-bit hash of each whole set."""
    total = lambda s: batches.mix(np.array([s.sum(dtype=np.uint64), batches.mix(s ^ _BAND_CODES[0, 0]).sum(dtype=np.uint64), len(s)], np.uint64))
    sums = np.array([total(s) for s in sets], np.uint64).reshape(-1, 3)
    return pa.array(batches.mix((sums * _BAND_CODES[1, :3]).sum(axis=1, dtype=np.uint64)).view(np.int64))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The densified bins of each non-empty set, one row per set."""
    table = np.zeros((len(sets), BINS), np.uint64)
    for i, marks in enumerate(sets):
        at = np.searchsorted(marks, _EDGES)
        held = np.flatnonzero(at < np.append(at[1:], len(marks)))
        donor = held[_PROBES[:, held].argmin(axis=1)]
        donor[held] = held
        table[i] = marks[at[donor]]
    return table


def _sketch(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        for first, texts in batches.slices(part.column(2)):
            sets = shingle_sets(texts)
            held = [i for i, s in enumerate(sets) if len(s)]
            bands = np.zeros((0, BANDS), np.uint64)
            if held:
                bins = signatures([sets[i] for i in held]).reshape(-1, BANDS, BAND_BINS)
                bands = batches.mix((batches.mix(bins) * _BAND_CODES).sum(axis=2, dtype=np.uint64))
            rows = dict(zip(held, bands.view(np.int64), strict=True))
            yield pa.RecordBatch.from_arrays([
                *(part.column(i).slice(first, len(texts)) for i in (0, 1)), pa.array(map(len, sets), pa.int64()), set_ids(sets),
                pa.array([rows.get(i, []) for i in range(len(sets))], pa.list_(pa.int64()))], names=["doc_id", "text_key", "n_shingles", "id", "bands"])


def full_sets(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``id, shingles, bins`` of the texts whose ``text_key`` is in ``wanted``; texts do not leave their task.
    ``bins`` has the last byte of every bin of the signature."""
    table = texts.sparkSession.sparkContext.broadcast(BitTable(wanted))

    def rows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            part = part.filter(pa.array(table.value.holds(part.column(0).to_numpy().view(np.uint64))))
            for first, some in batches.slices(part.column(1)):
                sets = shingle_sets(some)
                bins = [signatures([s]).astype(np.uint8).tobytes() if len(s) else b"" for s in sets]
                yield pa.RecordBatch.from_arrays([part.column(0).slice(first, len(some)), set_ids(sets), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())), pa.array(bins, pa.binary())],
                                                 names=["text_key", "id", "shingles", "bins"])

    found = texts.select("text_key", "text").mapInArrow(rows, "text_key long, id long, shingles array<long>, bins binary")
    return found.join(wanted, "text_key", "left_semi").drop("text_key")


def _bins(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, BINS)


def _likely(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs that agree in enough bins."""
    for part in parts:
        agree = (_bins(part.column(2)) == _bins(part.column(3))).sum(axis=1)
        yield part.select([0, 1]).filter(pa.array(agree >= LIKELY_BINS))


def _promising(members: pa.Table) -> pa.Table:
    """``bucket, id`` of the members that agree in enough bins with one of another component."""
    bins, group = _bins(members["bins"]), members["component"].to_numpy()
    names, counts = np.unique(group, return_counts=True)
    found = np.zeros(len(group), bool)
    for i in np.flatnonzero(group != names[counts.argmax()]):
        near = (group != group[i]) & ((bins == bins[i]).sum(axis=1) >= LIKELY_BINS)
        found |= near
        found[i] |= near.any()
    return members.select(["bucket", "id"]).filter(pa.array(found))


def _confirmed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose sets are similar enough."""
    for part in parts:
        keep = []
        for left, right in zip(part.column(2), part.column(3), strict=True):
            a, b = left.values.to_numpy(), right.values.to_numpy()
            shared = len(a) + len(b) - len(np.union1d(a, b))
            keep.append(100 * shared >= SIMILARITY_PERCENT * (len(a) + len(b) - shared))
        yield pa.RecordBatch.from_arrays([part.column(0), part.column(1)], names=["centre", "member"]).filter(pa.array(keep, pa.bool_()))


def _compared(members: pa.Table) -> pa.Table:
    """Links that join the components of ``members``, after comparing every two members of different ones."""
    ids, group = members["id"].to_numpy(), members["component"].to_numpy().copy()
    sets = members["shingles"].combine_chunks()
    sizes = sets.value_lengths().to_numpy()
    starts = np.cumsum(sizes) - sizes
    codes = np.unique(sets.flatten().to_numpy(), return_inverse=True)[1]
    names, counts = np.unique(group, return_counts=True)
    links = []
    # of two members in different components, one at least is outside the largest
    for i in np.flatnonzero(group != names[counts.argmax()]):
        apart = group != group[i]
        if not apart.any():
            break
        own = np.zeros(codes.max() + 1, bool)
        own[codes[starts[i]:starts[i] + sizes[i]]] = True
        shared = np.add.reduceat(own[codes], starts, dtype=np.int64)
        near = np.flatnonzero(apart & (100 * shared >= SIMILARITY_PERCENT * (sizes + sizes[i] - shared)))
        joined, first = np.unique(group[near], return_index=True)
        links += [(ids[i], ids[j]) for j in near[first]]
        group[np.isin(group, joined)] = group[i]
    return pa.table([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["centre", "member"])


def leading_shingles(own: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, int]:
    """(leading shingles, how many of them to be found by) of a set; those marked as ``common`` come last.

    Of two similar sets, the smaller one shares 6/7 of its shingles at least and the larger one 3/4.  So if both are in
    the same order, one of the first shingles of the smaller set is among the first ones of the larger set.
    """
    n, share = len(own), SIMILARITY_PERCENT
    ordered = np.concatenate([own[~common], own[common]])
    return ordered[:n + (-share * n // 100) + 1], n + (-2 * share * n // (100 + share)) + 1


def _dealt(sets: DataFrame) -> DataFrame:
    """``bucket, id, n_shingles, leads``: each of ``sets`` once for each of its leading shingles."""
    counts = sets.select(F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("n"))
    common = sets.sparkSession.sparkContext.broadcast(BitTable(counts.where(F.col("n") >= COMMON_SETS).select("shingle")))

    def rows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            buckets, leads = [np.zeros(0, np.int64)], [np.zeros(0, bool)]
            for held in part.column(1):
                shingles = held.values.to_numpy()
                marks, own = leading_shingles(shingles, common.value.holds(shingles.view(np.uint64)))
                buckets.append(marks)
                leads.append(np.arange(len(marks)) < own)
            row = pa.array(np.repeat(np.arange(part.num_rows), [len(b) for b in buckets[1:]]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(buckets)), part.column(0).take(row), part.column(1).value_lengths().take(row).cast(pa.int64()),
                                              pa.array(np.concatenate(leads))], names=["bucket", "id", "n_shingles", "leads"])

    return sets.select("id", "shingles").mapInArrow(rows, "bucket long, id long, n_shingles long, leads boolean")


def _bucket_members(sets: DataFrame) -> DataFrame:
    """``bucket, id, n_shingles`` of the buckets that several sets share, and of a few others."""
    shared = sets.select(F.explode("bands").alias("bucket")).groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    table = sets.sparkSession.sparkContext.broadcast(BitTable(shared))

    def rows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            buckets = part.column(2).flatten()
            held = np.flatnonzero(table.value.holds(buckets.to_numpy().view(np.uint64)))
            row = pa.array(np.repeat(np.arange(part.num_rows), part.column(2).value_lengths())[held])
            yield pa.RecordBatch.from_arrays([buckets.take(pa.array(held)), part.column(0).take(row), part.column(1).take(row)], names=["bucket", "id", "n_shingles"])

    return sets.select("id", "n_shingles", "bands").mapInArrow(rows, "bucket long, id long, n_shingles long")


def _confirm(candidates: DataFrame, full: DataFrame) -> DataFrame:
    """The close candidates that are similar enough by their shingles in ``full``."""
    both = lambda pairs, what: pairs.join(full.select(F.col("id").alias("centre"), F.col(what).alias("a")), "centre").join(
        full.select(F.col("id").alias("member"), F.col(what).alias("b")), "member").select("centre", "member", "a", "b")
    likely = stored(both(candidates.where("close"), "bins").mapInArrow(_likely, "centre long, member long"))
    return both(likely, "shingles").mapInArrow(_confirmed, "centre long, member long")


def _close() -> Column:
    """Sets whose sizes differ too much cannot be similar."""
    return 100 * F.least("centre_size", "n_shingles") >= SIMILARITY_PERCENT * F.greatest("centre_size", "n_shingles")


def _in_components(members: DataFrame, groups: DataFrame) -> DataFrame:
    return members.drop("component").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))


def _unsettled(members: DataFrame, at_least: int) -> DataFrame:
    """The members of buckets that hold several components and ``at_least`` so many members, with their number of
    ``blocks``.  Of buckets with the same members one is enough."""
    open_ = members.groupBy("bucket").agg(
        F.count("*").alias("n"), F.min("component").alias("least"), F.max("component").alias("most"), F.max("leads").alias("led"), F.bit_xor(F.xxhash64("id")).alias("whole"),
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks")).where((F.col("n") >= at_least) & F.expr("least != most and led"))
    return members.join(open_.groupBy("n", "whole").agg(F.min("bucket").alias("bucket"), F.first("blocks").alias("blocks")).select("bucket", "blocks"), "bucket")


def _cells(members: DataFrame) -> DataFrame:
    """``members`` once for each pair of blocks that they belong to."""
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    return members.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "bucket", F.least("block", "other").alias("row"), F.greatest("block", "other").alias("column"), "id", "component")


def linked_components(sets: DataFrame, texts: DataFrame) -> DataFrame:
    """``id, component`` of all sets that links reach; ``sets`` has ``id, text_key, n_shingles, bands`` of different sets.

    The first centre of a bucket is the smallest id after flipping some of its bits; which bits depends on the bucket's
    order.
    """
    members = stored(_bucket_members(sets))
    flips = F.element_at(F.array(*map(F.lit, _ORDER_FLIPS)), F.pmod("bucket", F.lit(ORDERS)).cast("int") + 1)
    stars = stored(members.groupBy("bucket").agg(F.min(F.struct(F.col("id").bitwiseXOR(flips).alias("least"), "n_shingles")).alias("first"), F.count("*").alias("n")).where("n > 1").select(
        "bucket", F.col("first.least").bitwiseXOR(flips).alias("centre"), F.col("first.n_shingles").alias("centre_size"), "n"))
    candidates = stored(members.join(stars.drop("n"), "bucket").where("id != centre").select("centre", F.col("id").alias("member"), _close().alias("close")).distinct())
    wanted = candidates.select(F.col("centre").alias("id")).union(candidates.select("member")).distinct()
    full = stored(full_sets(texts, stored(sets.select("id", "text_key").join(wanted, "id", "left_semi").select("text_key"))))
    links = materialized(_confirm(candidates, full))
    groups = connected_components(links)

    # a bucket in several components has a member apart from its centre
    end = lambda name: groups.select(F.col("id").alias(name), F.col("component").alias(f"{name}_component"))
    apart = candidates.join(end("centre"), "centre", "left").join(end("member"), "member", "left").where(
        F.coalesce("centre_component", "centre") != F.coalesce("member_component", "member")).select("centre").distinct()
    buckets = stars.where("n > 2").join(apart, "centre", "left_semi").select("bucket")
    rest = _in_components(members.join(buckets, "bucket").withColumn("leads", F.lit(True)), groups)
    for deal in (True, False):
        rest = stored(_unsettled(rest, 2))
        if rest.isEmpty():
            return groups
        popular = rest.groupBy("id").agg(F.count("*").alias("n_buckets"))
        centres = stored(rest.join(popular, "id").groupBy("bucket").agg(F.max(F.struct("n_buckets", "id", "n_shingles", "component")).alias("first")).select(
            "bucket", F.col("first.id").alias("centre"), F.col("first.n_shingles").alias("centre_size"), F.col("first.component").alias("centre_component")))
        drawn = rest.join(centres, "bucket")
        pairs = drawn.where("component != centre_component").select("centre", F.col("id").alias("member"), _close().alias("close")).distinct()
        links = materialized(links.union(_confirm(pairs, full)))
        groups = connected_components(links)
        rest = _unsettled(_in_components(rest.drop("blocks"), groups), 3)
        if deal:
            apart = stored(full.join(rest.select("id").distinct(), "id", "left_semi"))
            rest = _in_components(_dealt(apart), groups)
    # buckets around one centre hold much the same members, so these travel once for all of them
    around = rest.join(centres.select("bucket", "centre"), "bucket").select(F.col("centre").alias("bucket"), "id", "n_shingles", "component").distinct()
    rest = stored(_unsettled(around.withColumn("leads", F.lit(True)), 2))
    if rest.isEmpty():
        return groups
    promising = _cells(rest).join(full.select("id", "bins"), "id").groupBy("bucket", "row", "column").applyInArrow(_promising, "bucket long, id long").distinct()
    rest = stored(_unsettled(rest.drop("blocks").join(promising, ["bucket", "id"], "left_semi"), 2))
    more = _cells(rest).join(full.select("id", "shingles"), "id").groupBy("bucket", "row", "column").applyInArrow(_compared, "centre long, member long")
    return connected_components(links.union(more))


def _judged(documents: DataFrame) -> DataFrame:
    """``doc_id, text_key, n_shingles, first`` of every row; ``first`` has the smallest ``doc_id, text_key`` of its component."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), _text_key().alias("text_key"), "text")
    sketches = stored(texts.mapInArrow(_sketch, "doc_id long, text_key long, n_shingles long, id long, bands array<long>"))
    sets = stored(sketches.where("n_shingles > 0 and doc_id is not null").groupBy("id").agg(
        F.min(F.struct("doc_id", "text_key")).alias("first"), F.any_value("n_shingles").alias("n_shingles"), F.any_value("bands").alias("bands")).select(
        "id", "first", "first.text_key", "n_shingles", "bands"))
    groups = linked_components(sets.select("id", "text_key", "n_shingles", "bands"), texts)
    linked = stored(sets.select("id", "first").join(groups, "id"))
    firsts = stored(linked.groupBy("component").agg(F.min("first").alias("component_first")))
    named = sets.select("id", "first").join(linked.join(firsts, "component").select("id", "component_first"), "id", "left")
    named = stored(named.select("id", F.coalesce("component_first", "first").alias("first")))
    held = F.col("n_shingles") > 0
    return sketches.drop("bands").join(named, "id", "left").select(
        "doc_id", "text_key", "n_shingles", F.when(held & F.col("doc_id").isNotNull(), F.col("first")).otherwise(F.struct("doc_id", "text_key")).alias("first"))


def _text_key() -> Column:
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every document.

    Documents are linked at a Jaccard similarity of 0.75 or more; a component is all that links reach, named by its
    smallest ``doc_id``, whose document is kept.  Null and empty texts have no shingles and are linked with nothing.
    Repeated rows count once for links and all come back; a null ``doc_id`` is a component of its own.  Different texts
    under one ``doc_id`` are different documents.  Sets are told apart by 64-bit hashes.
    """
    return _judged(documents).select("doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"),
                                     F.col("first.doc_id").eqNullSafe(F.col("doc_id")).alias("kept"))


def deduplicate(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each near-duplicate component; rows without a ``doc_id`` all stay.

    Rows are told apart by ``doc_id`` and text, so a text stays even if its id belongs to another text as well.
    """
    kept = stored(_judged(documents).where("doc_id is not null and text_key = first.text_key").select(F.col("text_key").alias("__text_key")).distinct())
    stay = documents.where("doc_id is not null").withColumn("__text_key", _text_key()).join(kept, "__text_key", "left_semi")
    return stay.dropDuplicates(["__text_key"]).select(documents.columns).unionByName(documents.where("doc_id is null"))
