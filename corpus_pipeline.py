"""The corpus pipeline: the stages that turn raw documents into shards of training text.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the one before it kept. Columns of
``docs`` that a stage does not need, whatever their names, pass through, and an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import mixture, near_duplicates, phrase_index, sharding, toxicity
from tillcast.llm.jobs import TOXIC_FROM, toxicity_model
from tillcast.llm.tables import free_names, kept_step
from tillcast.sources.tables import read_parquet, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects. NULL and empty texts have the score of a
    text without any sign, and repeated rows share one fate."""
    return toxicity.without_toxic(docs, toxicity_model(spark, docs, tables_dir), TOXIC_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each group of near copies. Texts without words
    are nobody's copies. Rows without an id stay, as do repeated rows of an id that is kept."""
    others = near_duplicates.near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(kept_step(others, "near-copies"), "doc_id", "left_anti").select(docs.columns)


def decontaminate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat ten consecutive words of a benchmark item, or all of a shorter one.
    Texts without words stay, and rows that share an id go together."""
    items = read_parquet(spark, table_path(tables_dir, "benchmark"))
    found = phrase_index.contamination(docs, items).where("n_hit > 0").select("doc_id")
    return docs.join(kept_step(found, "contaminated"), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents so that the sources come to their target weights. A NULL source is one of its
    own, and rows that share an id are taken equally often."""
    return mixture.mix_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents in 16 shards of near-equal bytes, with their slot in the shard. Equal texts
    lie side by side. Where ``docs`` has columns ``shard`` or ``slot``, the new ones get free names."""
    return sharding.shard_documents(docs, names=tuple(free_names(docs, "shard", "slot")))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("drop_toxic", drop_toxic),
    ("drop_near_copies", drop_near_copies),
    ("decontaminate", decontaminate),
    ("mix", mix),
    ("shard", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is stored before the next stage reads it."""
    docs = read_parquet(spark, table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = kept_step(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
