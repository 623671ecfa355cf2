"""Streaming jobs run to completion over the tables in ``root``.

Each job starts its stream on the table's file with a fresh checkpoint, lets it
process everything available, and returns the table it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tactful.ml import scoring
from tactful.plans.submission_log import DUCKDB_PARSED
from tactful.plans.training import text_model_path
from tactful.plans.uploads import LOAD_QUESTION_UPLOADS_SQL
from tactful.session import work_dir
from tactful.sources import files
from tactful.sources import store as typed_store
from tactful.sources.tables import stored_questions, table_path
from tactful.streaming import jobs


def table_source(spark: SparkSession, root: str, name: str) -> dict[str, str]:
    """Where a stream finds the files of a table, be it a folder of part files or one file."""
    path = table_path(root, name)
    return {"source": path} if files.is_folder(spark, path) else {"source": root, "glob": f"{name}.parquet"}


def moderate_submission_stream(spark: SparkSession, root: str, work: str | None = None,
                               model_path: str | None = None) -> DataFrame:
    """Stream the submissions through a saved text model into the store (and rejects).

    Called again with the same ``work`` it goes on from its checkpoint.
    """
    base = work or work_dir(spark, "moderation")
    model = scoring.load_model(model_path or text_model_path(spark, root))
    q = jobs.start_moderation(spark, model=model, store=f"{base}/store", rejects=f"{base}/rejects",
                              checkpoint=f"{base}/checkpoint", **table_source(spark, root, "submissions"))
    q.awaitTermination()
    rows = typed_store.read_store(spark, f"{base}/store")
    return rows.select("request_id", "qid", "question_text", "score", "target", "origin", "ingested_at")


# The final records equal the batch parse of every uploaded file.
QUESTION_UPLOAD_STREAM_SQL = LOAD_QUESTION_UPLOADS_SQL


def question_upload_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream the uploaded label files into a parsed-records table, each file once."""
    base = work or work_dir(spark, "upload-ingest")
    q = jobs.start_upload_ingest(spark, out=f"{base}/records", checkpoint=f"{base}/checkpoint",
                                 **table_source(spark, root, "question_files"))
    q.awaitTermination()
    rows = spark.read.parquet(f"{base}/records")
    return rows.select("file_id", "path", "uploaded_at", F.col("record_no").cast("int"), "qid", "question_text",
                       "target_raw", F.col("target").cast("int"))


# The final hourly counts equal a batch count over distinct requests.
HOURLY_SUBMISSIONS_STREAM_SQL = f"""WITH {DUCKDB_PARSED}
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', received_at))) AS hour_start, count(*) AS requests,
       count(*) FILTER (WHERE reason IS NULL) AS valid, count(*) FILTER (WHERE reason IS NOT NULL) AS invalid
FROM req GROUP BY 1
"""


def hourly_submissions_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream running hourly request counts (valid and invalid) with a 7-hour lateness allowance."""
    base = work or work_dir(spark, "hourly-counts")
    q = jobs.start_hourly_counts(spark, out=f"{base}/counts", checkpoint=f"{base}/checkpoint",
                                 **table_source(spark, root, "submissions"))
    q.awaitTermination()
    return jobs.hourly_counts_result(spark, f"{base}/counts")


def publish_reviewed_questions(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream moderators' decisions into the table of published questions; a later removal takes a question down again."""
    base = work or work_dir(spark, "publication")
    q = jobs.start_publication(spark, stored_questions=stored_questions(spark, root), out=f"{base}/decisions", checkpoint=f"{base}/checkpoint",
                               **table_source(spark, root, "question_reviews"))
    q.awaitTermination()
    return jobs.published_questions(spark, f"{base}/decisions")


PUBLISH_REVIEWED_QUESTIONS_SQL = """
SELECT store_id, question_text, reviewed_at, moderator
FROM stored_questions JOIN question_reviews USING (store_id)
WHERE decision IN ('publish', 'remove')
QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY reviewed_at DESC, review_id DESC) = 1 AND decision = 'publish'
"""
