"""Upload parsing against Python's csv module, line-end laws, a CSV round trip and merging."""

from __future__ import annotations

import csv
import datetime as dt
import io

import pytest

from tactful.operators import uploads
from tactful.plans import uploads as upload_jobs
from tests.conftest import data_dir

SCHEMA = "file_id bigint, path string, uploaded_at timestamp, body string"

# A made-up label file with quoting, a multi-line field, empty text, a junk label and padding.
BODY = (
    'qid,question_text,target\n'
    'q1,Why is the sky blue?,0\n'
    'q2,"Tea, or coffee?",0\n'
    'q3,"Who said ""clown""?",1\n'
    'q4,"First line\nsecond line?",0\n'
    'q5,,0\n'
    'q6,¿Qué hora es?,0\n'
    'q7,Bad label?,yes\n'
    'q8,  padded  ,1'
)


def brute_force(body):
    recs = list(csv.reader(io.StringIO(body, newline="")))[1:]
    out = []
    for i, r in enumerate(recs, 1):
        r = [(x if x != "" else None) for x in (r + [None] * 3)[:3]]
        out.append((i, *r))
    return out


def parse(spark, bodies):
    t = dt.datetime(2026, 3, 2)
    df = spark.createDataFrame([(i, f"p{i}", t, b) for i, b in enumerate(bodies)], SCHEMA)
    return uploads.parse_label_files(df)


def test_small_file_exact(spark):
    rows = parse(spark, [BODY]).orderBy("record_no").collect()
    assert [(r.record_no, r.qid, r.question_text, r.target_raw) for r in rows] == brute_force(BODY)
    assert [r.target for r in rows] == [0, 0, 1, 0, 0, 0, None, 1]
    assert rows[3].question_text == "First line\nsecond line?"
    assert rows[7].question_text == "  padded  "


def test_crlf_equals_lf(spark):
    crlf = BODY.replace("\n", "\r\n").replace('First line\r\nsecond', 'First line\nsecond')
    a = parse(spark, [BODY]).drop("file_id", "path").collect()
    b = parse(spark, [crlf + "\r\n"]).drop("file_id", "path").collect()
    assert a == b


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tables_match_csv_module(spark, scale):
    files = spark.read.parquet(f"{data_dir(scale)}/question_files.parquet")
    got = sorted((r.file_id, r.record_no, r.qid, r.question_text, r.target_raw)
                 for r in uploads.parse_label_files(files).collect())
    want = sorted((r.file_id, *rec) for r in files.collect() for rec in brute_force(r.body))
    assert got == want


def test_csv_round_trip(spark, tmp_path):
    rows = parse(spark, [BODY]).select("qid", "question_text", "target_raw")
    out = str(tmp_path / "csv")
    opts = dict(header=True, quote='"', escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    rows.write.options(**opts).csv(out)
    back = spark.read.schema("qid string, question_text string, target_raw string").options(multiLine=True, **opts).csv(out)
    assert sorted(back.collect()) == sorted(rows.collect())


def test_merge_latest_upload_wins(spark):
    t0, t1 = dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 3)
    base = spark.createDataFrame([("a", "old a", 0), ("a", "old a", 0), ("b", "old b", 1), ("c", "old c", 0)],
                                 "qid string, question_text string, target int")
    files = spark.createDataFrame([
        (1, "f1", t0, "qid,question_text,target\na,first,1\nb,junk,yes\n"),
        (2, "f2", t1, "qid,question_text,target\na,second,0\nc,,1\n"),
    ], SCHEMA)
    records = uploads.parse_label_files(files)
    merged = sorted(tuple(r) for r in uploads.merge_uploads(base, records).collect())
    assert merged == [("a", "second", 0, "upload", 2), ("b", "old b", 1, "base", None), ("c", "old c", 0, "base", None)]
    again = uploads.merge_uploads(uploads.merge_uploads(base, records).select("qid", "question_text", "target"), records)
    assert sorted(tuple(r) for r in again.collect()) == merged


def test_merge_job_tables(spark, root):
    merged = upload_jobs.merge_question_uploads(spark, root)
    assert merged.groupBy("qid").count().where("count > 1").join(
        merged.where("source = 'upload'").select("qid"), "qid").count() == 0
    relabels = upload_jobs.upload_relabels(spark, root).collect()
    assert all(r.new_target not in r.old_targets or len(r.old_targets) > 1 for r in relabels)
    dup = upload_jobs.upload_file_duplicates(spark, root).collect()
    assert all(r.copies == len(r.other_file_ids) + 1 for r in dup)
