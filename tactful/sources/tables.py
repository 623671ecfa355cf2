"""Declared schemas of the input tables and a reader that never infers types.

Every table is read as ``<root>/<name>.parquet`` with its schema stated up
front, so a file written with a drifting schema fails loudly instead of
silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUESTIONS = T.StructType([
    T.StructField("qid", T.StringType()),
    T.StructField("question_text", T.StringType()),
    T.StructField("target", T.IntegerType()),
])

QUESTION_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("uploaded_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

SUBMISSIONS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("payload", T.StringType()),
])

LEGACY_STORE = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("qid", T.StringType()),
    T.StructField("question_text", T.StringType()),
    T.StructField("target", T.StringType()),
])

QUESTION_VECTORS = T.StructType([
    T.StructField("qid", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

WORD_VECTORS = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("vector", T.ArrayType(T.FloatType())),
])

STORED_QUESTIONS = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("qid", T.StringType()),
    T.StructField("question_text", T.StringType()),
    T.StructField("target", T.IntegerType()),
    T.StructField("origin", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

QUESTION_REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("reviewed_at", T.TimestampType()),
    T.StructField("moderator", T.StringType()),
    T.StructField("decision", T.StringType()),
])

TEST_PREDICTIONS = T.StructType([
    T.StructField("qid", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("target", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
])

SCHEMAS = {
    "questions": QUESTIONS,
    "question_files": QUESTION_FILES,
    "submissions": SUBMISSIONS,
    "question_store": LEGACY_STORE,
    "question_vectors": QUESTION_VECTORS,
    "word_vectors": WORD_VECTORS,
    "stored_questions": STORED_QUESTIONS,
    "question_reviews": QUESTION_REVIEWS,
    "test_predictions": TEST_PREDICTIONS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def questions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "questions")


def question_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "question_files")


def submissions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "submissions")


def legacy_store(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "question_store")


def question_vectors(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "question_vectors")


def word_vectors(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "word_vectors")


def stored_questions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stored_questions")


def question_reviews(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "question_reviews")


def test_predictions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "test_predictions")


def read_word_vectors_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a word-vector dictionary in GloVe text form (``token v1 v2 ... vd`` per line)
    as ``token STRING, vector ARRAY<FLOAT>``; lines split across all tasks."""
    parts = F.split(F.col("value"), " ")
    lines = spark.read.text(path).where(F.length(F.trim("value")) > 0)
    return lines.select(
        F.element_at(parts, 1).alias("token"),
        F.transform(F.slice(parts, 2, F.size(parts) - 1), lambda x: x.cast("float")).alias("vector"),
    )
