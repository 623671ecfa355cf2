"""Jobs over the question store: migration of the legacy export, volumes, the
review feed, reconciliation with the training data and the one-time import."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tactful.functions.timeparts import utc_day
from tactful.operators import legacy_store
from tactful.session import work_dir
from tactful.sources import store as typed_store
from tactful.sources import tables

log = logging.getLogger(__name__)

# DuckDB: the legacy export with origin, insert time and integer label.
DUCKDB_MIGRATED = r"""
m AS (
  SELECT _id AS store_id, qid,
         CASE WHEN regexp_full_match(qid, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
              THEN 'model' ELSE 'import' END AS origin,
         question_text AS raw_text, target AS target_raw,
         CASE WHEN target = '1' THEN 1 WHEN target = '0' THEN 0 END AS target,
         to_timestamp(('0x' || substr(_id, 1, 8))::BIGINT) AS ingested_at
  FROM question_store)
"""


def migrate_legacy_store(spark: SparkSession, root: str) -> DataFrame:
    """Write the legacy export as the typed store and return it read back.

    The number of rows whose label text is unreadable is logged.
    """
    out = work_dir(spark, "typed-store")
    legacy_store.migrate(tables.legacy_store(spark, root)).write.partitionBy("origin").parquet(out)
    typed = spark.read.parquet(out)
    unreadable = typed.where(~F.col("label_ok")).count()
    log.warning("typed store written to %s; %d rows have an unreadable label", out, unreadable)
    return typed.select("store_id", "qid", "question_text", "target", "target_raw", "origin", "ingested_at", "label_ok")


MIGRATE_LEGACY_STORE_SQL = f"""WITH {DUCKDB_MIGRATED}
SELECT store_id, qid, CASE WHEN origin = 'import' AND raw_text = '' THEN NULL ELSE raw_text END AS question_text,
       target, target_raw, origin, ingested_at, target IS NOT NULL AS label_ok
FROM m
"""


def store_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Rows per UTC day, origin and stored label text."""
    m = legacy_store.migrate(tables.legacy_store(spark, root))
    return m.groupBy(utc_day("ingested_at").alias("day"), "origin", F.col("target_raw").alias("target")).agg(
        F.count(F.lit(1)).alias("rows")
    )


STORE_DAILY_VOLUME_SQL = f"""WITH {DUCKDB_MIGRATED}
SELECT (ingested_at AT TIME ZONE 'UTC')::DATE AS day, origin, target_raw AS target, count(*) AS rows FROM m GROUP BY ALL
"""


def flagged_share_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day, the share of model-stored questions the model flagged."""
    m = legacy_store.migrate(tables.legacy_store(spark, root)).where(F.col("origin") == "model")
    return m.groupBy(utc_day("ingested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("target_raw") == "1").alias("flagged")
    ).withColumn("share", F.col("flagged") / F.col("rows"))


FLAGGED_SHARE_BY_DAY_SQL = f"""WITH {DUCKDB_MIGRATED}
SELECT (ingested_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS rows,
       count(*) FILTER (WHERE target_raw = '1') AS flagged,
       (count(*) FILTER (WHERE target_raw = '1')) / count(*)::DOUBLE AS share
FROM m WHERE origin = 'model' GROUP BY ALL
"""


def review_feed(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most recently inserted stored questions (greatest ``_id`` first)."""
    legacy = tables.legacy_store(spark, root)
    feed = typed_store.recent_questions(legacy, k, [F.col("_id").desc()])
    return feed.select("rank", F.col("_id").alias("id"), "question_text", "target")


def review_feed_json(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The review feed as one JSON array of {id, question_text, target}."""
    return typed_store.feed_json(review_feed(spark, root, k))


REVIEW_FEED_SQL = """
SELECT row_number() OVER (ORDER BY _id DESC)::INTEGER AS rank, _id AS id, question_text, target
FROM question_store ORDER BY _id DESC LIMIT 10
"""


def store_import_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per qid, whether the store's imported rows match the labelled questions.

    Both sides are reduced to distinct (qid, text, label) pairs; a qid matches
    when both sides have the same number of pairs and all of them meet in a
    null-safe join.  Everything stays a join or an aggregation, so no qid's
    rows are ever gathered into one list.
    """
    def as_pairs(df: DataFrame, label) -> DataFrame:
        text = F.when(F.col("question_text") == "", F.lit(None).cast("string")).otherwise(F.col("question_text"))
        return df.select("qid", text.alias("t"), label.alias("l"))

    q = as_pairs(tables.questions(spark, root), F.col("target"))
    m = legacy_store.migrate(tables.legacy_store(spark, root)).where(F.col("origin") == "import")
    s = as_pairs(m, F.col("target"))

    def side(df: DataFrame, rows: str, pairs: str) -> DataFrame:
        return df.groupBy("qid").agg(F.count(F.lit(1)).alias(rows), F.count_distinct(F.struct("t", "l")).alias(pairs))

    qd, sd = q.distinct(), s.distinct()
    common = (
        qd.alias("a").join(
            sd.alias("b"),
            (F.col("a.qid") == F.col("b.qid")) & F.col("a.t").eqNullSafe(F.col("b.t")) & F.col("a.l").eqNullSafe(F.col("b.l")),
        )
        .groupBy(F.col("a.qid").alias("qid")).agg(F.count(F.lit(1)).alias("common"))
    )
    both = side(q, "questions_rows", "q_pairs").join(side(s, "store_rows", "s_pairs"), "qid", "full_outer")
    both = both.join(common, "qid", "left")
    status = (
        F.when(F.col("store_rows").isNull(), "missing")
        .when(F.col("questions_rows").isNull(), "extra")
        .when((F.col("q_pairs") == F.col("s_pairs")) & (F.col("q_pairs") == F.coalesce("common", F.lit(0))), "match")
        .otherwise("differs")
    )
    return both.select(
        "qid", F.coalesce("questions_rows", F.lit(0)).alias("questions_rows"),
        F.coalesce("store_rows", F.lit(0)).alias("store_rows"), status.alias("status"),
    )


STORE_IMPORT_RECONCILIATION_SQL = f"""WITH {DUCKDB_MIGRATED},
q AS (SELECT qid, nullif(question_text, '') AS t, target AS l FROM questions),
s AS (SELECT qid, nullif(raw_text, '') AS t, target AS l FROM m WHERE origin = 'import'),
qa AS (SELECT qid, count(*) AS n FROM q GROUP BY qid),
sa AS (SELECT qid, count(*) AS n FROM s GROUP BY qid),
qs AS (SELECT DISTINCT * FROM q), ss AS (SELECT DISTINCT * FROM s),
diff AS (SELECT qid FROM ((SELECT * FROM qs EXCEPT SELECT * FROM ss) UNION ALL (SELECT * FROM ss EXCEPT SELECT * FROM qs)))
SELECT coalesce(qa.qid, sa.qid) AS qid, coalesce(qa.n, 0) AS questions_rows, coalesce(sa.n, 0) AS store_rows,
       CASE WHEN sa.qid IS NULL THEN 'missing' WHEN qa.qid IS NULL THEN 'extra'
            WHEN coalesce(qa.qid, sa.qid) IN (SELECT qid FROM diff) THEN 'differs' ELSE 'match' END AS status
FROM qa FULL OUTER JOIN sa ON qa.qid = sa.qid
"""


def import_questions_once(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Load the labelled questions into the typed store when it holds no rows, then
    return the store's rows read back.  A new store folder is used unless one is given."""
    target = store or work_dir(spark, "question-store")
    typed_store.import_questions_once(spark, tables.questions(spark, root), target)
    return typed_store.read_store(spark, target).select("qid", "question_text", "target", "origin", "ingested_at", "seq")
