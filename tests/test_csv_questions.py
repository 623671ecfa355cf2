"""The labelled-question CSV reader on a small made-up export."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tactful.session import materialized
from tactful.sources import csv_questions, files
from tactful.sources.csv_questions import index_questions, read_questions, write_ordered_csv, write_questions_csv
from tests.conftest import data_dir

# A made-up export with quoting, a multi-line field, empty text, a junk label and padding.
EXPORT = (
    'qid,question_text,target\n'
    'q1,Why is the sky blue?,0\n'
    'q2,"Tea, or coffee?",0\n'
    'q3,"Who said ""clown""?",1\n'
    'q4,"First line\nsecond line?",0\n'
    'q5,,0\n'
    'q6,¿Qué hora es?,0\n'
    'q7,Bad label?,yes\n'
    'q8,  padded  ,1\n'
)


def test_reads_eight_rows(spark, tmp_path):
    f = tmp_path / "questions.csv"
    f.write_text(EXPORT, encoding="utf-8")
    rows = {r.qid: r for r in read_questions(spark, str(f)).collect()}
    assert len(rows) == 8
    assert rows["q2"].question_text == "Tea, or coffee?"
    assert rows["q3"].question_text == 'Who said "clown"?'
    assert rows["q4"].question_text == "First line\nsecond line?"
    assert rows["q5"].question_text is None
    assert rows["q7"].target is None and rows["q7"].question_text == "Bad label?"
    assert rows["q8"].question_text == "  padded  "


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_round_trip(spark, scale, tmp_path):
    q = spark.read.parquet(f"{data_dir(scale)}/questions.parquet")
    write_questions_csv(q, str(tmp_path / "out"))
    back = read_questions(spark, str(tmp_path / "out"))
    assert sorted(back.collect(), key=repr) == sorted(q.collect(), key=repr)


@pytest.mark.parametrize("size", [9, 16, 23, 31, 1000])
def test_one_file_is_read_alike_wherever_it_is_cut(spark, tmp_path, size):
    """Cuts fall inside quotes, characters and line ends; one text covers several ranges."""
    long_text = "\n".join(f'line ""{i}"", é' for i in range(12))
    export = EXPORT + f'q9,"{long_text}",1\n"q10","",\n"q11","\n\n",0\n'
    f = tmp_path / "questions.csv"
    f.write_bytes(export.encode())
    settings = {"spark.sql.files.maxPartitionBytes": str(size), "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        assert size == 1000 or spark.read.text(str(f)).rdd.getNumPartitions() > 5
        rows = index_questions(spark, str(f)).orderBy("seq").collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert [r.seq for r in rows] == list(range(1, 12))
    assert [tuple(r)[3:] for r in rows] == [tuple(r) for r in read_questions(spark, str(f)).collect()]
    for r in rows:
        rest = export.encode()[r.first_byte:]
        assert rest.lstrip(b'"').startswith(r.qid.encode())
        assert export.encode()[:r.first_byte].count(b"\n") == r.first_line - 1


def test_several_files_have_no_common_index(spark, tmp_path):
    for name in "ab":
        (tmp_path / f"{name}.csv").write_text(EXPORT, encoding="utf-8")
    with pytest.raises(ValueError, match="exactly one file"):
        index_questions(spark, str(tmp_path))


@pytest.mark.parametrize("mounted", [True, False])
def test_one_ordered_file_is_written_by_many_tasks(spark, tmp_path, monkeypatch, mounted):
    """A made-up table with nulls, quotes, line breaks and many copies of one row; no task gets most of its rows."""
    rows = [(f"q{i:04}", [None, "", 'a "b",\nü', "c"][i % 4], [None, 0, 1][i % 3]) for i in range(2000)] + [("q1000", "again", 1)] * 2000
    questions = spark.createDataFrame(rows, "qid string, question_text string, target int").repartition(5)
    if not mounted:
        monkeypatch.setattr(files, "mounted_path", lambda *_: None)
    dealt = []
    keep = lambda df: dealt.append(materialized(df)) or dealt[-1]
    monkeypatch.setattr(csv_questions, "materialized", keep)
    joined = "spark.sql.adaptive.coalescePartitions.enabled"  # would join so few rows into one task
    before = spark.conf.get(joined)
    spark.conf.set(joined, "false")
    try:
        write_ordered_csv(questions, str(tmp_path / "out"))
    finally:
        spark.conf.set(joined, before)
    (written,) = [f for f in (tmp_path / "out").iterdir() if f.name[0] not in "._"]
    text = lambda t: "" if t is None else '"' + t.replace('"', '""') + '"'
    in_order = sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or "", r[2] is not None, r[2] or 0))
    lines = [f"{text(q)},{text(t)},{'' if n is None else n}\n" for q, t, n in in_order]
    assert written.read_bytes().decode() == "qid,question_text,target\n" + "".join(lines)
    if mounted:
        sizes = dealt[0].groupBy(F.spark_partition_id()).count().collect()
        assert max(n for _, n in sizes) < len(rows) / 2
