"""Ready-made jobs: each applies one operator to the tables in the folder ``root``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tactful.llm import (
    collocations,
    contamination,
    language,
    line_quality,
    mixing,
    near_duplicates,
    nearest,
    packing,
    passages,
    search,
    token_counts,
    toxicity,
    web_archive,
)
from tactful.session import work_dir

#: The mix that training asks for: curated sources beside the crawl, English up to three times each other language.
TARGET_WEIGHTS = {"domain": {"crawl": 1, "curated": 2}, "lang": {"en": 3, "de": 1, "fr": 1, "es": 1}}
CRAWLED_SOURCES = ("src0",)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def held_out() -> Column:
    """Every fifth document by a checksum of its id is kept out of learning."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Find the ten nearest vectors of every hundredth one."""
    return nearest.nearest(table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group documents that nearly repeat each other and keep one of each group."""
    return near_duplicates.near_duplicates(table(spark, root, "documents"))


def toxicity_model(spark: SparkSession, root: str) -> toxicity.ToxicityModel:
    """Learned from the labelled documents that are not held out."""
    labels = table(spark, root, "labels").where(~held_out()).select("doc_id", "toxic")
    return toxicity.train(table(spark, root, "documents").select("doc_id", "text").join(labels, "doc_id"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for toxicity."""
    scored = toxicity.score(table(spark, root, "documents").select("doc_id", "text"), toxicity_model(spark, root))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every document."""
    documents = table(spark, root, "documents").select("doc_id", "text", "lang")
    predicted = language.predict(documents, language.train(documents.where(~held_out())))
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def line_quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document by counting rules and by the share of its content lines."""
    documents = table(spark, root, "documents")
    labelled = documents.select("doc_id", "text").join(table(spark, root, "labels").select("doc_id", "quality"), "doc_id")
    return line_quality.assess(documents, line_quality.train(labelled))


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Cut every document into training sequences whose lengths are powers of two."""
    return packing.pack(table(spark, root, "documents"), word_tokenizer(), with_ids=False)


def unigram_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count every document's tokens under a unigram vocabulary."""
    return token_counts.count_tokens(table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every web page, then rebuild the records and measure their payloads."""
    path = work_dir(spark, "web-archive")
    web_archive.write_archive(table(spark, root, "pages"), path)
    return web_archive.read_records(spark, path).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"), "record_type", "refers_to")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """List the passages that each document shares with documents of smaller ids."""
    return passages.repeated_passages(table(spark, root, "documents")).drop("text_key")


def domain() -> Column:
    return F.when(F.col("source").isin(*CRAWLED_SOURCES), "crawl").otherwise("curated")


def weighted_mix(documents: DataFrame) -> DataFrame:
    """Documents taken by domain, language and source to meet ``TARGET_WEIGHTS``."""
    return mixing.mix(documents, {"domain": domain(), "lang": F.col("lang"), "source": F.col("source")}, TARGET_WEIGHTS)


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Choose documents, and how often each comes, to meet the target weights of the sources."""
    return weighted_mix(table(spark, root, "documents")).select(
        "doc_id", domain().alias("domain"), "lang", "source", "epoch", mixing.token_count(F.col("text")).alias("n_tokens"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Find every document that holds ten words in a row of a benchmark item."""
    found = contamination.assess(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Rank the documents for every benchmark item."""
    return search.rank(table(spark, root, "documents"), table(spark, root, "benchmark"))


def common_phrases(spark: SparkSession, root: str) -> DataFrame:
    """List the phrases of each language whose words belong together."""
    return collocations.collocations(table(spark, root, "documents"))
