"""The corpus operations applied to the tables of one folder, with production settings.

Each job takes ``(spark, tables_dir)`` and covers its whole table. Only the columns that a job
needs are read, so further columns of the inputs, whatever their names, do not matter.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import (
    hard_negatives, language_model, lexical_search, mixture, near_duplicates, page_text, phrase_index,
    quality_rules, sharding, surrogates, top_k, toxicity,
)
from tillcast.llm.tables import kept_step
from tillcast.sources.tables import read_parquet, table_path

#: Documents with this score or more count as toxic.
TOXIC_FROM = 0.3


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the training mixture takes each document, in words."""
    docs = read_parquet(spark, table_path(tables_dir, "documents")).select(
        "doc_id", "source", "text")
    return mixture.with_copies(docs, "mix").select(
        "doc_id", "mix.size", "mix.source_size", "mix.target",
        (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of each document, for 16 shards of near-equal bytes."""
    docs = read_parquet(spark, table_path(tables_dir, "documents")).select("doc_id", "text")
    return sharding.shard_documents(docs).select(
        "doc_id", sharding.stored_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words of each document that repeat ten consecutive words of a benchmark item."""
    docs = read_parquet(spark, table_path(tables_dir, "documents"))
    found = phrase_index.contamination(docs, read_parquet(spark, table_path(tables_dir, "benchmark")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies of each document, at 85% of common three-word shingles."""
    docs = read_parquet(spark, table_path(tables_dir, "documents"))
    return near_duplicates.near_duplicates(docs, percent=85, width=3).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def toxicity_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> toxicity.Model:
    """The classifier of toxic texts, from the labelled rows of ``docs`` that are not held out."""
    labels = read_parquet(spark, table_path(tables_dir, "labels")).where(~_held_out())
    return toxicity.train(docs.select("doc_id", "text"), labels.select(
        "doc_id", F.col("toxic").cast("int").alias("label")))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of each document. A quarter of the ids is held out from training."""
    docs = read_parquet(spark, table_path(tables_dir, "documents"))
    return toxicity.score(docs, toxicity_model(spark, docs, tables_dir)).select(
        "doc_id", _held_out().alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = kept_step(top_k.whole_vectors(
        read_parquet(spark, table_path(tables_dir, "embeddings"))), "whole-vectors")
    return top_k.top_k(vectors.where("vec_id % 20 = 0"), vectors)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely the words of each document are under a bigram model of all documents."""
    docs = read_parquet(spark, table_path(tables_dir, "documents"))
    return language_model.backoff_scores(docs).withColumn(
        "mean_log_score", F.col("log_score") / F.nullif("n_words", F.lit(0)))


def documents_with_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data replaced by surrogates. The secret key comes from the session
    setting ``spark.tillcast.surrogateKey``. Where it is unset, each run draws a key of its own: nobody can
    recompute its surrogates, but they differ from those of other runs."""
    docs = read_parquet(spark, table_path(tables_dir, "documents")).select("doc_id", "text")
    key = spark.conf.get("spark.tillcast.surrogateKey", None) or secrets.token_hex(32)
    return surrogates.replace_personal_data(docs, key.encode())


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = read_parquet(spark, table_path(tables_dir, "pages"))
    return page_text.extract(pages).withColumn("n_chars", F.length("text").cast("bigint"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each document is good enough to train on, by rules that spare the good ones."""
    docs = read_parquet(spark, table_path(tables_dir, "documents"))
    labels = read_parquet(spark, table_path(tables_dir, "labels")).select(
        "doc_id", (F.col("quality") == 1).alias("good"))
    return quality_rules.judge(docs, labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "dropped_by")


def mined_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every vector whose id is divisible by 100."""
    return hard_negatives.hard_negatives(hard_negatives.labelled_vectors(vectors), F.col("vec_id") % 100 == 0)


def benchmark_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents closest in their words to each benchmark item."""
    docs = read_parquet(spark, table_path(tables_dir, "documents"))
    return lexical_search.ranked_documents(docs, read_parquet(spark, table_path(tables_dir, "benchmark")))
