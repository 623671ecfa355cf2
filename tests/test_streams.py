"""Streams equal their batch counterparts, and restarts or replays add no rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from tactful.plans import streams, uploads
from tactful.plans.training import text_model_path
from tactful.sources.tables import QUESTION_REVIEWS
from tactful.streaming import jobs
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


def drop_last_commit(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def replay_first_batch(checkpoint):
    """Forget that the first micro-batch, which holds all the data, ended; the next start runs it again."""
    for log, keep in (("commits", -1), ("offsets", 0)):
        for name in os.listdir(os.path.join(checkpoint, log)):
            number = name.strip(".").removesuffix(".crc")
            if number.isdigit() and int(number) > keep:
                os.remove(os.path.join(checkpoint, log, name))


def test_upload_stream_equals_batch_and_restart_adds_nothing(spark, small, tmp_path):
    base = str(tmp_path)
    out = streams.question_upload_stream(spark, small, base)
    batch = uploads.load_question_uploads(spark, small)
    assert sorted(out.collect()) == sorted(batch.collect())
    drop_last_commit(f"{base}/checkpoint")
    jobs.start_upload_ingest(spark, small, f"{base}/records", f"{base}/checkpoint",
                             glob="question_files.parquet").awaitTermination()
    assert spark.read.parquet(f"{base}/records").count() == batch.count()


def test_published_questions_follow_decisions_in_any_order(spark, tmp_path):
    """The reviews are made up: files arrive out of order, one micro-batch each."""
    reviews, base = str(tmp_path / "reviews"), str(tmp_path)
    day = lambda n: dt.datetime(2026, 3, n, tzinfo=dt.timezone.utc)
    arrivals = [[(1, 10, day(2), "m-01", "publish"), (2, 11, day(5), None, "remove"), (3, 12, day(2), "m-02", "publish"), (4, 99, day(2), "m-02", "publish")],
                [(5, 10, day(3), "m-03", "remove"), (6, 11, day(4), "m-01", "publish"), (7, 12, day(9), "m-01", None), (8, 13, day(2), None, "publish")],
                [(9, 10, day(3), "m-04", "publish"), (10, 13, day(1), "m-01", "remove")]]
    stored = spark.createDataFrame([(10, "a"), (11, "b"), (12, "a"), (13, None), (14, "c")], "store_id long, question_text string")
    follow = lambda: jobs.start_publication(spark, reviews, stored, f"{base}/decisions", f"{base}/checkpoint", files_per_batch=1).awaitTermination()
    published = lambda: {r["store_id"]: (r["question_text"], r["moderator"]) for r in jobs.published_questions(spark, f"{base}/decisions").collect()}
    seen = []
    for rows in arrivals:
        spark.createDataFrame(rows, QUESTION_REVIEWS).coalesce(1).write.mode("append").parquet(reviews)
        follow()
        seen.append(published())
    assert seen == [{10: ("a", "m-01"), 12: ("a", "m-02")}, {12: ("a", "m-02"), 13: (None, None)}, {10: ("a", "m-04"), 12: ("a", "m-02"), 13: (None, None)}]
    replay_first_batch(f"{base}/checkpoint")
    follow()
    assert published() == seen[-1]


def write_chunks(spark, small, folder, name, order, chunks=4, key="request_id"):
    """The table split into ``chunks`` Parquet files in ``order``, as files arriving over time."""
    rows = spark.read.parquet(f"{small}/{name}.parquet").withColumn("_i", F.row_number().over(Window.orderBy(order, key)))
    n = rows.count()
    for k in range(chunks):
        part = rows.where((F.col("_i") > k * n // chunks) & (F.col("_i") <= (k + 1) * n // chunks)).drop("_i")
        part.coalesce(1).write.parquet(f"{folder}/part-{k}")
    return [f"{folder}/part-{k}" for k in range(chunks)]


def test_streams_read_tables_of_several_files(spark, small, tmp_path):
    root = str(tmp_path / "root")
    for name in ("submissions", "question_files", "questions"):
        spark.read.parquet(f"{small}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    model = text_model_path(spark, small)
    for job, more in ((streams.hourly_submissions_stream, {}), (streams.question_upload_stream, {}), (streams.moderate_submission_stream, {"model_path": model})):
        one, many = (job(spark, r, **more) for r in (small, root))
        keep = [c for c in one.columns if c != "qid" or job is streams.question_upload_stream]
        assert sorted(one.select(keep).collect(), key=repr) == sorted(many.select(keep).collect(), key=repr)


def test_upload_ingest_does_not_depend_on_micro_batches(spark, tmp_path):
    odd = data_dir("odd")
    src = str(tmp_path / "src")
    write_chunks(spark, odd, src, "question_files", "uploaded_at", chunks=3, key="file_id")
    out = str(tmp_path / "records")
    jobs.start_upload_ingest(spark, f"{src}/*", out, str(tmp_path / "ckpt"), files_per_batch=1).awaitTermination()
    got = spark.read.parquet(out)
    assert got.select("batch_id").distinct().count() > 1
    want = uploads.load_question_uploads(spark, odd)
    assert sorted(got.drop("batch_id").collect()) == sorted(want.collect())
