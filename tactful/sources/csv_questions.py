"""Labelled questions as a CSV export: header ``qid,question_text,target``.

Fields may be quoted; quoted fields may hold commas, line breaks and doubled
quotes.  The schema is declared, never inferred.  A label that is not an
integer (``yes``, ``N/A``) reads as null while the rest of the row is kept; an
unquoted empty field reads as null and a quoted empty field as empty text, so
writing with :func:`write_questions_csv` and reading back is exact.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tactful.session import materialized, stored
from tactful.sources import files
from tactful.sources.tables import QUESTIONS

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# The parser yields the null marker only for unquoted empty fields; a NUL
# marker keeps quoted empty text ("") apart from it.
_READ_OPTIONS = {"mode": "PERMISSIVE", "nullValue": "\u0000", "emptyValue": ""}


def read_questions(spark: SparkSession, path: str) -> DataFrame:
    """Read a labelled-question CSV file or folder with the fixed schema.

    Multi-line records make a file unsplittable, so each file is one task;
    exports should be written as many files (Spark's writer does that).
    :func:`index_questions` splits a single large one.
    """
    return spark.read.schema(QUESTIONS).options(multiLine="true", **_READ_OPTIONS, **CSV_OPTIONS).csv(path)


def write_questions_csv(questions: DataFrame, path: str) -> None:
    """Write labelled questions as CSV files that :func:`read_questions` reads back exactly."""
    questions.select("qid", "question_text", "target").write.options(**CSV_OPTIONS).csv(path)


def write_ordered_csv(questions: DataFrame, path: str) -> None:
    """Write labelled questions in the order of ``qid, question_text, target`` as one CSV file in the new folder ``path``.

    Rows are dealt into ranges of the order.  Once the sizes of the ranges are known, each is written at its own place in the
    file, by a task of its own.  That takes a disk that all tasks have mounted; in other stores a single task writes.
    """
    spark, order = questions.sparkSession, ["qid", "question_text", "target"]
    quoted = lambda c: F.concat(F.lit('"'), F.replace(F.col(c), F.lit('"'), F.lit('""')), F.lit('"'))
    record = F.concat_ws(",", *(F.coalesce(v, F.lit("")) for v in (quoted("qid"), quoted("question_text"), F.col("target").cast("string"))))
    records = questions.select(*order, record.alias("value"))
    folder = files.mounted_path(spark, path)
    if folder is None:
        header = spark.range(1).select(*(F.lit(None).cast(t).alias(c) for c, t in records.drop("value").dtypes), F.lit(",".join(order)).alias("value"))
        # the null qid puts the header first
        header.unionByName(records).repartition(1).sortWithinPartitions(*order).select("value").write.text(path)
        return
    # the last column lets many copies of one row lie in several ranges
    ranges = records.withColumn("_copy", F.monotonically_increasing_id()).repartitionByRange(*order, "_copy").sortWithinPartitions(*order)
    line = F.concat("value", F.lit("\n")).cast("binary").alias("line")
    ranges = materialized(ranges.select(line)).select(F.spark_partition_id().alias("range"), "line")
    os.makedirs(folder)
    file = f"{folder}/questions.csv"
    with open(file, "wb") as out:
        end = out.write(f"{','.join(order)}\n".encode())
    places = {}
    for number, size in sorted(ranges.groupBy("range").agg(F.sum(F.octet_length("line"))).collect()):
        places[number], end = end, end + size

    def write(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(file, "r+b") as out:
            for i, part in enumerate(p for p in parts if p.num_rows):
                if i == 0:
                    out.seek(places[part.column("range")[0].as_py()])
                out.writelines(part.column("line").to_pylist())
        yield from ()

    ranges.mapInArrow(write, "range int").collect()


def _runs(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches, cut so that each holds lines of one byte range only."""
    for part in parts:
        cuts = [0, *(np.flatnonzero(np.diff(part.column("split").to_numpy())) + 1).tolist(), part.num_rows]
        for begin, end in zip(cuts, cuts[1:], strict=False):
            if end > begin:
                yield part.slice(begin, end - begin)


def _shape(run: pa.RecordBatch, quotes: int) -> tuple[np.ndarray, np.ndarray, int]:
    """(bytes of each line, whether a record starts there, quotes seen in the end) after so many ``quotes``."""
    value = run.column("value")
    seen = quotes + np.cumsum(pc.count_substring(value, '"').to_numpy(), dtype=np.int64)
    starts = np.concatenate([[quotes], seen[:-1]]) % 2 == 0
    return pc.binary_length(value).to_numpy().astype(np.int64) + 1, starts, int(seen[-1])


def _measured(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What a byte range adds up to; ``starts`` counts its records if it begins outside quotes."""
    totals = {}
    for run in _runs(parts):
        sums = totals.setdefault(run.column("split")[0].as_py(), [0, 0, 0, 0])
        sizes, starts, sums[2] = _shape(run, sums[2])
        sums[0] += len(sizes)
        sums[1] += int(sizes.sum())
        sums[3] += int(starts.sum())
    columns = [list(totals), *([t[i] for t in totals.values()] for i in range(4))]
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["split", "lines", "bytes", "quotes", "starts"])


def _pieces(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records, or the pieces of those that a range or a batch cuts."""
    split = None
    for run in _runs(parts):
        if run.column("split")[0].as_py() != split:
            split, line, byte, quotes, seq = (run.column(c)[0].as_py() for c in ("split", "lines_before", "bytes_before", "quotes_before", "records_before"))
        sizes, starts, quotes = _shape(run, quotes)
        first = np.flatnonzero(starts | (np.arange(len(starts)) == 0))
        whole = starts[first]
        whole[-1] &= quotes % 2 == 0
        lines = pa.ListArray.from_arrays(pa.array(np.append(first, len(starts)), pa.int32()), run.column("value"))
        yield pa.RecordBatch.from_arrays([
            pa.array(seq + np.cumsum(starts)[first] - 1), pa.array(byte + (np.cumsum(sizes) - sizes)[first]), pa.array(line + first + 1),
            pa.array(whole), pc.binary_join(lines, "\n")], names=["seq", "first_byte", "first_line", "whole", "record"])
        line, byte, seq = line + len(sizes), byte + int(sizes.sum()), seq + int(starts.sum())


def index_questions(spark: SparkSession, path: str) -> DataFrame:
    """``seq, first_byte, first_line, qid, question_text, target`` of every record of one CSV file, read by many tasks.

    ``seq`` counts records from 1 after the header; ``first_byte`` (from 0) and ``first_line`` (from 1) say where a
    record starts.  Lines end in LF, and a quoted field may hold more of them.  Whether a byte range begins inside
    quotes follows from the number of quotes before it, so each range is first measured and then read from there; only
    records that a cut goes through are put together by a shuffle.  A blank line outside quotes is a record of nulls.
    Values are those of :func:`read_questions`.  ``path`` is a file or a folder with a single one.
    """
    lines = spark.read.text(path, lineSep="\n")
    if len(lines.inputFiles()) != 1:
        raise ValueError(f"{path} does not hold exactly one file")
    lines = lines.select(F.col("_metadata.file_block_start").alias("split"), "value")
    measured = stored(lines.mapInArrow(_measured, "split long, lines long, bytes long, quotes long, starts long"))
    # one short row for each byte range, so a single task can add them up and every task can hold them
    before = Window.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    sum_before = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    ranges = measured.select("split", "lines", "starts", *(sum_before(c).alias(f"{c}_before") for c in ("lines", "bytes", "quotes")))
    records = F.when(F.col("quotes_before") % 2 == 0, F.col("starts")).otherwise(F.col("lines") - F.col("starts"))
    ranges = ranges.withColumn("records", records).withColumn("records_before", sum_before("records")).drop("lines", "starts", "records")
    pieces = stored(lines.join(F.broadcast(ranges), "split").mapInArrow(
        _pieces, "seq long, first_byte long, first_line long, whole boolean, record string"))
    in_order = F.sort_array(F.collect_list(F.struct("first_byte", "record")))
    cut = pieces.where("not whole").groupBy("seq").agg(
        F.min("first_byte").alias("first_byte"), F.min("first_line").alias("first_line"), F.array_join(in_order["record"], "\n").alias("record"))
    found = pieces.where("whole").drop("whole").unionByName(cut).where("seq > 0")
    fields = F.from_csv("record", QUESTIONS.simpleString()[7:-1].replace(":", " "), {**_READ_OPTIONS, **CSV_OPTIONS, "header": "false"})
    return found.withColumn("fields", fields).select("seq", "first_byte", "first_line", "fields.*")
