"""The streaming jobs.  Each ``start_*`` function returns the running query;
``trigger_once=True`` processes what is available and stops (batch-style runs,
tests), otherwise the query keeps polling the source folder."""

from __future__ import annotations

from concurrent.futures import Future

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tactful.functions.payload import with_payload_fields
from tactful.functions.timeparts import utc_hour_start
from tactful.ml import scoring
from tactful.operators import submissions as subs
from tactful.operators import uploads
from tactful.operators.reviews import latest_decisions
from tactful.session import materialized
from tactful.sources import files
from tactful.sources import store as typed_store
from tactful.sources.tables import QUESTION_FILES, QUESTION_REVIEWS, SUBMISSIONS


def read_folder(spark: SparkSession, folder: str, schema, glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """A streaming scan of Parquet files in ``folder`` with a declared schema."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _start(df: DataFrame, fn, checkpoint: str, trigger_once: bool, mode: str = "append") -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _not_yet_written(batch: DataFrame, written: DataFrame, key: str, time: str) -> DataFrame:
    """Rows of ``batch`` whose request no other micro-batch has written.

    Copies of a request share ``received_at``, which ``written`` holds as ``time``, so only the batch's own time
    range is read.
    """
    first, last = batch.agg(F.min("received_at"), F.max("received_at")).first()
    seen = written.where((F.col("batch_key") != key) & F.col(time).between(first, last)).select("request_id")
    return batch.join(seen, "request_id", "left_anti")


def start_moderation(spark: SparkSession, source: str, model: PipelineModel, store: str, rejects: str,
                     checkpoint: str, writer: str | None = None, glob: str | None = None, trigger_once: bool = True,
                     files_per_batch: int | None = None) -> StreamingQuery:
    """Classify arriving submissions; store every valid request once; quarantine invalid ones.

    Rows may arrive in any order and however late.  Redelivered copies are dropped within a micro-batch and against
    what earlier ones wrote.  Micro-batch ``b`` overwrites the partitions ``<writer>-<b>`` of store and rejects, so a
    replay replaces its own rows.  ``writer`` is by default the id that the checkpoint keeps for the stream.
    """
    arriving = read_folder(spark, source, SUBMISSIONS, glob, files_per_batch)
    started = Future()

    def process(batch: DataFrame, batch_id: int) -> None:
        key = f"{writer or started.result()}-{batch_id}"
        parsed = subs.parse_submissions(batch.dropDuplicates(["request_id"])).persist()
        invalid, valid = parsed.where(~F.col("is_valid")), parsed.where("is_valid")
        if files.exists(spark, rejects):
            invalid = _not_yet_written(invalid, spark.read.parquet(rejects), key, "received_at")
        invalid.select(*subs.LOG_COLUMNS, "reason").write.mode("overwrite").parquet(f"{rejects}/batch_key={key}")
        valid = _not_yet_written(valid, typed_store.read_store(spark, store), key, "ingested_at")
        scored = scoring.score_texts(model, valid, ["request_id", "received_at", "client_id", "question_text"])
        # written at once: the store is read above and may not be overwritten while it is read
        scoring.append_scored(materialized(scored), store, key)
        parsed.unpersist()

    query = _start(arriving, process, checkpoint, trigger_once)
    started.set_result(str(query.id))
    return query


def start_upload_ingest(spark: SparkSession, source: str, out: str, checkpoint: str, glob: str | None = None,
                        trigger_once: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Parse newly uploaded label files into a records table, each file_id once.

    Micro-batch ``b`` writes partition ``batch_id=b`` (overwrite, so a replay is
    harmless).  file_ids already ingested by earlier micro-batches are skipped
    by an anti join that reads only the ``file_id`` column of the table.
    """
    arriving = read_folder(spark, source, QUESTION_FILES, glob, files_per_batch)

    def process(batch: DataFrame, batch_id: int) -> None:
        new = batch.dropDuplicates(["file_id"])
        if files.exists(spark, out):
            seen = spark.read.parquet(out).where(F.col("batch_id") != batch_id).select("file_id").distinct()
            new = new.join(seen, "file_id", "left_anti")
        uploads.parse_label_files(new).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return _start(arriving, process, checkpoint, trigger_once)


def start_hourly_counts(spark: SparkSession, source: str, out: str, checkpoint: str, glob: str | None = None,
                        trigger_once: bool = True, files_per_batch: int | None = None,
                        lateness: str = "7 hours") -> StreamingQuery:
    """Running per-hour counts of distinct requests, valid and invalid.

    The watermark on ``received_at`` accepts rows up to ``lateness`` behind the
    newest one seen; copies are dropped by request_id within that horizon.
    Each micro-batch writes the hours it updated to partition ``batch_id=b``;
    :func:`hourly_counts_result` keeps each hour's latest row.
    """
    arriving = read_folder(spark, source, SUBMISSIONS, glob, files_per_batch)
    once = arriving.withWatermark("received_at", lateness).dropDuplicatesWithinWatermark(["request_id"])
    parsed = with_payload_fields(once, "payload")
    counts = parsed.groupBy(F.window("received_at", "1 hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if("is_valid").alias("valid"),
        F.count_if(~F.col("is_valid")).alias("invalid"),
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.select(F.col("window.start").alias("hour_start"), "requests", "valid", "invalid").write.mode(
            "overwrite"
        ).parquet(f"{out}/batch_id={batch_id}")

    return _start(counts, process, checkpoint, trigger_once, mode="update")


def hourly_counts_result(spark: SparkSession, out: str) -> DataFrame:
    """The current hourly counts: for each hour, the row of the latest micro-batch."""
    rows = spark.read.parquet(out)
    latest = rows.groupBy("hour_start").agg(F.max_by(F.struct("requests", "valid", "invalid"), "batch_id").alias("c"))
    return latest.select(utc_hour_start("hour_start").alias("hour_start"), "c.requests", "c.valid", "c.invalid")


def start_publication(spark: SparkSession, source: str, stored_questions: DataFrame, out: str, checkpoint: str, glob: str | None = None,
                      trigger_once: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Follow moderators' decisions on ``stored_questions`` as they arrive.

    Each micro-batch writes one row per question it decides on, text included, to partition ``batch_id=b`` (overwrite,
    so a replay is harmless); :func:`published_questions` reads what is published now.  Reviews may arrive in any order.
    """
    arriving = read_folder(spark, source, QUESTION_REVIEWS, glob, files_per_batch)
    texts = stored_questions.select("store_id", "question_text")

    def process(batch: DataFrame, batch_id: int) -> None:
        latest_decisions(batch, "moderator").join(texts, "store_id").write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return _start(arriving, process, checkpoint, trigger_once)


def published_questions(spark: SparkSession, out: str) -> DataFrame:
    """The questions whose latest decision publishes them, with that decision's time and moderator."""
    latest = latest_decisions(spark.read.parquet(out), "question_text", "moderator")
    return latest.where("decision = 'publish'").select("store_id", "question_text", "reviewed_at", "moderator")
