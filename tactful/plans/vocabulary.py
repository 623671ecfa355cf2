"""Token and vector jobs: tokens, dictionary lookups, pooled and hashed vectors,
token statistics and checks of the vector tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tactful.operators import vectors
from tactful.session import materialized
from tactful.sources import tables

WORD_DIM = 50
SENTENCE_DIM = 64

# DuckDB: the token pattern of tactful.functions.text (RE2 has the same classes).
DUCKDB_TOKENS = r"""regexp_extract_all(coalesce(question_text, ''), '[\p{L}\p{N}]+(?:[''-][\p{L}\p{N}]+)*|[^\p{L}\p{N} \t\n\r\f]')"""
DUCKDB_DOCS = f"""
docs AS (SELECT DISTINCT qid, question_text FROM questions),
toks AS (SELECT qid, question_text, {DUCKDB_TOKENS} AS tokens FROM docs),
occ AS (SELECT qid, question_text, unnest(tokens) AS token, generate_subscripts(tokens, 1) - 1 AS pos FROM toks)
"""
DUCKDB_DICT = """
ue AS (SELECT token, unnest(vector) AS x, generate_subscripts(vector, 1) AS i FROM usable),
u AS (SELECT token, list(m ORDER BY i) AS v
      FROM (SELECT token, i, avg(x::DOUBLE) AS m FROM ue GROUP BY token, i) GROUP BY token)
"""
# DuckDB: per-document component sums of (scaled) token vectors, zeros for unknown tokens.
DUCKDB_SUMS = """
tv AS (SELECT occ.qid, occ.question_text, occ.pos, u.v IS NULL AS oov,
              coalesce(u.v, list_transform(range(50), lambda k: 0.0::DOUBLE)) AS v
       FROM occ LEFT JOIN u ON occ.token = u.token),
tn AS (SELECT tv.*, len(t.tokens) AS n FROM tv JOIN toks t
       ON tv.qid = t.qid AND tv.question_text IS NOT DISTINCT FROM t.question_text),
e AS (SELECT qid, question_text, pos, n, unnest(v) AS x, generate_subscripts(v, 1) AS i FROM tn),
cs AS (SELECT qid, question_text, i, sum(x) AS s, sum(CASE WHEN i = 50 THEN x * pow(50.0, pos - n) END) AS sl
       FROM e GROUP BY ALL),
agg AS (SELECT qid, question_text, list(s ORDER BY i) AS sums,
               list(CASE WHEN i = 50 THEN sl ELSE s END ORDER BY i) AS legacy FROM cs GROUP BY ALL),
oo AS (SELECT qid, question_text, count(*) FILTER (WHERE oov) AS n_oov FROM tv GROUP BY ALL)
"""
DUCKDB_KNOWN = """
usable AS (SELECT token, vector FROM word_vectors
           WHERE len(vector) = 50 AND len(list_filter(vector, lambda x: x IS NULL)) = 0),
known AS (SELECT DISTINCT token FROM usable)
"""


def tokenize_questions(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every distinct question, case kept, as the word-based flow sees them."""
    docs = vectors.question_tokens(tables.questions(spark, root))
    return docs.select("qid", "question_text", "tokens", F.col("n_tokens").cast("int"))


TOKENIZE_QUESTIONS_SQL = f"""WITH {DUCKDB_DOCS}
SELECT qid, question_text, tokens, len(tokens)::INTEGER AS n_tokens FROM toks
"""


def token_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every token occurrence looked up in the word-vector dictionary; unknown ones marked."""
    return vectors.token_vectors(tables.questions(spark, root), tables.word_vectors(spark, root), WORD_DIM)


TOKEN_VECTORS_SQL = f"""WITH {DUCKDB_DOCS}, {DUCKDB_KNOWN}, {DUCKDB_DICT}
SELECT qid, question_text, pos::INTEGER AS pos, occ.token,
       coalesce(u.v, list_transform(range(50), lambda k: 0.0::DOUBLE)) AS vector, u.v IS NULL AS is_oov
FROM occ LEFT JOIN u ON occ.token = u.token
"""


def _pooled(spark: SparkSession, root: str, pool: Callable[..., DataFrame]) -> DataFrame:
    """Distinct questions with their pooled vectors."""
    docs = vectors.question_tokens(tables.questions(spark, root))
    return pool(docs, vectors.dictionary(tables.word_vectors(spark, root), WORD_DIM), vectors.DOC_KEY, WORD_DIM)


def pool_word_vectors_mean(spark: SparkSession, root: str) -> DataFrame:
    """One mean word vector per distinct question (unknown tokens count as zeros)."""
    return _pooled(spark, root, vectors.pool_mean)


POOL_WORD_VECTORS_MEAN_SQL = f"""WITH {DUCKDB_DOCS}, {DUCKDB_KNOWN}, {DUCKDB_DICT}, {DUCKDB_SUMS}
SELECT t.qid, t.question_text,
       CASE WHEN len(t.tokens) = 0 THEN list_transform(range(50), lambda k: 0.0::DOUBLE)
            ELSE list_transform(a.sums, lambda x: x / len(t.tokens)) END AS doc_vector,
       len(t.tokens)::INTEGER AS n_tokens, coalesce(o.n_oov, 0)::INTEGER AS n_oov
FROM toks t
LEFT JOIN agg a ON t.qid = a.qid AND t.question_text IS NOT DISTINCT FROM a.question_text
LEFT JOIN oo o ON t.qid = o.qid AND t.question_text IS NOT DISTINCT FROM o.question_text
"""


def pool_word_vectors_legacy(spark: SparkSession, root: str) -> DataFrame:
    """The legacy pooled vector (sums, last component decayed), kept for comparison with older models."""
    return _pooled(spark, root, vectors.pool_legacy)


POOL_WORD_VECTORS_LEGACY_SQL = f"""WITH {DUCKDB_DOCS}, {DUCKDB_KNOWN}, {DUCKDB_DICT}, {DUCKDB_SUMS}
SELECT t.qid, t.question_text,
       CASE WHEN len(t.tokens) = 0 THEN list_transform(range(50), lambda k: 0.0::DOUBLE) ELSE a.legacy END AS doc_vector
FROM toks t
LEFT JOIN agg a ON t.qid = a.qid AND t.question_text IS NOT DISTINCT FROM a.question_text
"""


def hashed_sentence_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Stand-in sentence encoder: 512 token counts bucketed by h(0, token) mod 512."""
    docs = vectors.question_tokens(tables.questions(spark, root))
    return vectors.with_hashed_counts(docs, "tokens", "embedding", 512, 0).select("qid", "question_text", "embedding")


HASHED_SENTENCE_VECTORS_SQL = f"""WITH {DUCKDB_DOCS},
b AS (SELECT qid, question_text, ('0x' || substr(md5('0:' || token), 1, 8))::BIGINT % 512 AS j FROM occ),
c AS (SELECT qid, question_text, j, count(*) AS n FROM b GROUP BY ALL),
a AS (SELECT qid, question_text, map(list(j), list(n)) AS m FROM c GROUP BY ALL)
SELECT t.qid, t.question_text, list_transform(range(512), lambda k: coalesce(a.m[k], 0)::DOUBLE) AS embedding
FROM toks t LEFT JOIN a ON t.qid = a.qid AND t.question_text IS NOT DISTINCT FROM a.question_text
"""


def join_sentence_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each labelled question's sentence vector, with a status where none is usable."""
    q = tables.questions(spark, root).where(F.col("target").isin(0, 1)).select("qid", "target").distinct()
    status = vectors.sentence_vector_status(tables.question_vectors(spark, root), SENTENCE_DIM)
    return q.join(status.select("qid", "features", "status"), "qid", "left").select(
        "qid", "target", "features", F.coalesce("status", F.lit("missing")).alias("status")
    )


JOIN_SENTENCE_VECTORS_SQL = """
WITH q AS (SELECT DISTINCT qid, target FROM questions WHERE target IN (0, 1)),
v AS (SELECT qid, count(DISTINCT embedding) AS n, max(embedding) AS e FROM question_vectors GROUP BY qid)
SELECT q.qid, q.target,
  CASE WHEN v.n = 1 AND len(v.e) = 64 AND len(list_filter(v.e, lambda x: x IS NULL)) = 0 THEN v.e END AS features,
  CASE WHEN v.qid IS NULL THEN 'missing' WHEN v.n = 0 THEN 'null' WHEN v.n > 1 THEN 'conflict'
       WHEN len(v.e) <> 64 OR len(list_filter(v.e, lambda x: x IS NULL)) > 0 THEN 'bad_length' ELSE 'ok' END AS status
FROM q LEFT JOIN v USING (qid)
"""


def _labelled_docs(spark: SparkSession, root: str) -> DataFrame:
    q = tables.questions(spark, root).where(F.col("target").isin(0, 1))
    return vectors.question_tokens(q, ["qid", "question_text", "target"])


def _count_tokens(docs: DataFrame, *more: Column) -> DataFrame:
    """Per token: ``occurrences`` and ``docs`` holding it.

    Every document gives its tokens twice, as they come (``once`` = 0) and
    without repeats (``once`` = 1), so one aggregate by token counts both and no
    row carries the document's text.
    """
    twice = docs.select("*", F.posexplode(F.array("tokens", F.array_distinct("tokens"))).alias("once", "part"))
    return twice.select("*", F.explode("part").alias("token")).groupBy("token").agg(
        F.count_if(F.col("once") == 0).alias("occurrences"), F.count_if(F.col("once") == 1).alias("docs"), *more
    )


def _frequencies(docs: DataFrame) -> DataFrame:
    return _count_tokens(
        docs,
        F.count_if((F.col("once") == 1) & (F.col("target") == 1)).alias("pos_docs"),
        F.count_if((F.col("once") == 1) & (F.col("target") == 0)).alias("neg_docs"),
    )


def token_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Per token: occurrences and documents containing it, overall and per class."""
    return _frequencies(_labelled_docs(spark, root))


TOKEN_FREQUENCIES_SQL = f"""
WITH docs AS (SELECT DISTINCT qid, question_text, target FROM questions WHERE target IN (0, 1)),
occ AS (SELECT qid, question_text, target, unnest({DUCKDB_TOKENS}) AS token FROM docs),
pd AS (SELECT qid, question_text, target, token, count(*) AS occ FROM occ GROUP BY ALL)
SELECT token, sum(occ)::BIGINT AS occurrences, count(*) AS docs,
       count(*) FILTER (WHERE target = 1) AS pos_docs, count(*) FILTER (WHERE target = 0) AS neg_docs
FROM pd GROUP BY token
"""


def top_tokens_by_class(spark: SparkSession, root: str, k: int = 50, min_docs: int = 5) -> DataFrame:
    """Per class, the ``k`` tokens most associated with it by smoothed log-odds.

    Each class's list is a top-k (``orderBy().limit()``), so no task ever sorts
    the whole vocabulary.
    """
    labelled = materialized(_labelled_docs(spark, root))
    freq = _frequencies(labelled)
    docs = labelled.agg(
        F.count_if(F.col("target") == 1).alias("P"), F.count_if(F.col("target") == 0).alias("N")
    )
    pn = docs.select(F.struct("P", "N")).scalar()
    p, n = pn["P"], pn["N"]
    scored = freq.where(F.col("docs") >= min_docs).withColumn(
        "log_odds",
        F.ln((F.col("pos_docs") + 1) / (p + 2)) - F.ln((F.col("neg_docs") + 1) / (n + 2)),
    )
    def top(target: int, order) -> DataFrame:
        picked = scored.orderBy(order, F.col("token").asc()).limit(k)
        return picked.select(
            F.lit(target).alias("target"),
            F.row_number().over(Window.orderBy(order, F.col("token").asc())).alias("rank"),
            "token", "pos_docs", "neg_docs", "log_odds",
        )

    # The ratio orders tokens as the log-odds do, and equal ratios (6/2 and 9/3)
    # tie exactly and fall back to the token order.
    ranked = (F.col("pos_docs") + 1) / (F.col("neg_docs") + 1)
    return top(1, ranked.desc()).unionByName(top(0, ranked.asc()))


TOP_TOKENS_BY_CLASS_SQL = f"""
WITH docs AS (SELECT DISTINCT qid, question_text, target FROM questions WHERE target IN (0, 1)),
occ AS (SELECT qid, question_text, target, unnest({DUCKDB_TOKENS}) AS token FROM docs),
pd AS (SELECT DISTINCT qid, question_text, target, token FROM occ),
f AS (SELECT token, count(*) AS docs, count(*) FILTER (WHERE target = 1) AS pos_docs,
             count(*) FILTER (WHERE target = 0) AS neg_docs FROM pd GROUP BY token),
pn AS (SELECT count(*) FILTER (WHERE target = 1) AS P, count(*) FILTER (WHERE target = 0) AS N FROM docs),
s AS (SELECT token, pos_docs, neg_docs, ln((pos_docs + 1) / (P + 2)::DOUBLE) - ln((neg_docs + 1) / (N + 2)::DOUBLE) AS log_odds
      FROM f, pn WHERE docs >= 5),
r AS (SELECT 1 AS target, row_number() OVER (ORDER BY (pos_docs + 1) / (neg_docs + 1)::DOUBLE DESC, token) AS rank, * FROM s
      UNION ALL SELECT 0, row_number() OVER (ORDER BY (pos_docs + 1) / (neg_docs + 1)::DOUBLE ASC, token), * FROM s)
SELECT target, rank::INTEGER AS rank, token, pos_docs, neg_docs, log_odds FROM r WHERE rank <= 50
"""


def oov_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of the questions that no usable dictionary row covers, with their counts."""
    docs = vectors.question_tokens(tables.questions(spark, root))
    known = vectors.known_tokens(tables.word_vectors(spark, root), WORD_DIM)
    return vectors.lookup_join(_count_tokens(docs), known, "token", "left_anti", dim=1)


OOV_TOKENS_SQL = f"""WITH {DUCKDB_DOCS}, {DUCKDB_KNOWN}
SELECT token, count(*) AS occurrences, count(DISTINCT (qid, question_text)) AS docs
FROM occ WHERE token NOT IN (SELECT token FROM known) GROUP BY token
"""


def vocabulary_coverage(spark: SparkSession, root: str) -> DataFrame:
    """One row: how much of the question text the dictionary covers."""
    docs = vectors.question_tokens(tables.questions(spark, root))
    occ = docs.select(vectors.document_key().alias("doc_key"), F.explode_outer("tokens").alias("token"))
    known = vectors.known_tokens(tables.word_vectors(spark, root), WORD_DIM).withColumn("known", F.lit(True))
    flagged = vectors.lookup_join(occ, known, "token", "left", dim=1).withColumn(
        "known", F.coalesce("known", F.lit(False))
    )
    per_doc = flagged.groupBy("doc_key").agg(
        F.count("token").alias("n"), F.count_if(F.col("token").isNotNull() & F.col("known")).alias("k")
    )
    # Two aggregation branches: per document, and per distinct token.  The token
    # branch comes back as one struct-valued scalar, so it runs once.
    doc_stats = per_doc.agg(
        F.count(F.lit(1)).alias("questions"), F.count_if(F.col("n") == F.col("k")).alias("fully_known"),
        F.sum("n").cast("bigint").alias("total_tokens"), F.sum("k").cast("bigint").alias("known_tokens"),
    )
    tok = flagged.where(F.col("token").isNotNull())
    distinct_stats = tok.groupBy("token").agg(F.max("known").alias("known")).agg(
        F.count(F.lit(1)).alias("distinct_tokens"), F.count_if("known").alias("known_distinct")
    )
    d = distinct_stats.select(F.struct("distinct_tokens", "known_distinct")).scalar()
    return doc_stats.select(
        d["distinct_tokens"].alias("distinct_tokens"), d["known_distinct"].alias("known_distinct"),
        F.coalesce("total_tokens", F.lit(0)).alias("total_tokens"),
        F.coalesce("known_tokens", F.lit(0)).alias("known_tokens"),
        F.try_divide(F.col("known_tokens").cast("double"), F.col("total_tokens")).alias("token_coverage"),
        "questions", "fully_known",
    )


VOCABULARY_COVERAGE_SQL = f"""WITH {DUCKDB_DOCS}, {DUCKDB_KNOWN},
o AS (SELECT occ.*, token IN (SELECT token FROM known) AS k FROM occ),
pd AS (SELECT t.qid, t.question_text, len(t.tokens) AS n,
              (SELECT count(*) FROM o WHERE o.qid = t.qid AND o.question_text IS NOT DISTINCT FROM t.question_text AND o.k) AS kn
       FROM toks t)
SELECT (SELECT count(DISTINCT token) FROM o) AS distinct_tokens,
       (SELECT count(DISTINCT token) FROM o WHERE k) AS known_distinct,
       (SELECT count(*) FROM o) AS total_tokens,
       (SELECT count(*) FROM o WHERE k) AS known_tokens,
       (SELECT CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE k)) / count(*)::DOUBLE END FROM o) AS token_coverage,
       (SELECT count(*) FROM toks) AS questions,
       (SELECT count(*) FROM pd WHERE n = kn) AS fully_known
"""


def word_vector_check(spark: SparkSession, root: str) -> DataFrame:
    """Dictionary tokens with a malformed vector row or with several rows."""
    wv = tables.word_vectors(spark, root)
    per = wv.groupBy("token").agg(
        F.count(F.lit(1)).alias("rows"),
        F.bool_or(~vectors.full_vector("vector", WORD_DIM, finite=True)).alias("bad"),
    )
    problem = F.when(F.col("bad"), "bad_vector").when(F.col("rows") > 1, "repeated")
    return per.select("token", "rows", problem.alias("problem")).where(F.col("problem").isNotNull())


WORD_VECTOR_CHECK_SQL = """
WITH w AS (SELECT token, vector IS NOT NULL AND len(vector) = 50
                  AND len(list_filter(vector, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0 AS good
           FROM word_vectors),
g AS (SELECT token, count(*) AS rows, bool_or(NOT good) AS bad FROM w GROUP BY token)
SELECT token, rows, CASE WHEN bad THEN 'bad_vector' ELSE 'repeated' END AS problem FROM g WHERE bad OR rows > 1
"""


def sentence_vector_check(spark: SparkSession, root: str) -> DataFrame:
    """Sentence-vector qids that are orphaned, null, conflicting, malformed or repeated."""
    qv = tables.question_vectors(spark, root)
    per = qv.groupBy("qid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("embedding").alias("distinct_embeddings"),
        F.max(F.col("embedding").isNull().cast("int")).alias("has_null"),
        F.max("embedding").alias("embedding"),
    )
    known = tables.questions(spark, root).select("qid").distinct().withColumn("in_questions", F.lit(True))
    joined = per.join(known, "qid", "left")
    problem = (
        F.when(F.col("in_questions").isNull(), "orphan")
        .when(F.col("distinct_embeddings") == 0, "null")
        .when(F.col("distinct_embeddings") > 1, "conflict")
        .when(~vectors.full_vector("embedding", SENTENCE_DIM, finite=True), "bad_length")
        # Several identical rows: more rows than distinct values (null counting as one).
        .when(F.col("rows") > F.col("distinct_embeddings") + F.col("has_null"), "repeated")
    )
    return joined.select("qid", "rows", problem.alias("problem")).where(F.col("problem").isNotNull())


SENTENCE_VECTOR_CHECK_SQL = """
WITH g AS (SELECT qid, count(*) AS rows, count(DISTINCT embedding) AS n, max(embedding) AS e,
                  max(CASE WHEN embedding IS NULL THEN 1 ELSE 0 END) AS has_null
           FROM question_vectors GROUP BY qid),
p AS (SELECT qid, rows,
        CASE WHEN qid NOT IN (SELECT qid FROM questions) THEN 'orphan'
             WHEN n = 0 THEN 'null' WHEN n > 1 THEN 'conflict'
             WHEN len(e) <> 64 OR len(list_filter(e, lambda x: x IS NULL OR isnan(x) OR isinf(x))) > 0 THEN 'bad_length'
             WHEN rows > n + has_null THEN 'repeated' END AS problem FROM g)
SELECT * FROM p WHERE problem IS NOT NULL
"""


def approx_top_tokens(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens of the distinct labelled questions, for vocabulary sizing.

    Counts come from a map-side-combined aggregation (exact, hence within any
    error bound) and the list is a distributed top-k.
    """
    docs = vectors.question_tokens(tables.questions(spark, root))
    counts = docs.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.orderBy(F.col("occurrences").desc(), F.col("token")).limit(k)
