"""Stupid-backoff scores of documents under a bigram model of the whole corpus.

A word after another scores ``count(pair) / count(first)``; a pair that the corpus holds only once
is no evidence, and the word scores ``0.4 * count(word) / words`` instead. A document's first word
follows a start sign. Counts and scores are joined as tables partitioned by the hash of the pair.
The pairs are dealt with in several parts by their hash, one after the other, so that only a part
of all pairs is being moved at any time.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.tables import kept_step
from tillcast.llm.words import SPACED, hashed_words, mix, slices

#: Stands before the first word of every document.
START = np.uint64(0x5354415254)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Have Spark free the shuffle files of each query as soon as the query has ended."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _text_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word the number of its text, the word before it, and the word itself."""
    words, starts = hashed_words(texts, SPACED)
    before = np.roll(words, 1)
    before[starts[:-1][np.diff(starts) > 0]] = START
    return np.repeat(np.arange(len(texts)), np.diff(starts)), before, words


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n``: how often each word occurs, and the start sign once for each text with words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            _, before, words = _text_pairs(part.column("text"))
            word, n = np.unique(np.concatenate([words, before[before == START]]), return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": word.view(np.int64), "n": n})

    return (docs.select("text").mapInArrow(count, "word long, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def pair_rows(docs: DataFrame, part: int, parts: int) -> DataFrame:
    """``pair, entry``: the different pairs of each document whose hash falls into this part. An
    entry is one array of document, first word, second word and number, so that the counts and the
    join with them read the same shuffled rows."""
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (p for b in batches for p in slices(b, "text")):
            text, first, second = _text_pairs(piece.column("text"))
            pair = mix(first * np.uint64(3) + second)
            own = np.flatnonzero(pair % np.uint64(parts) == part)
            order = own[np.lexsort((pair[own], text[own]))]
            new = np.ones(len(order), bool)
            new[1:] = (np.diff(text[order]) > 0) | (pair[order][1:] != pair[order][:-1])
            at = np.flatnonzero(new)
            some = order[at]
            ids = piece.column("doc_id").take(pa.array(text[some])).to_numpy()
            entry = np.stack([ids, first[some].view(np.int64), second[some].view(np.int64),
                              np.diff(np.append(at, len(order)))], axis=1)
            yield pa.RecordBatch.from_pydict({
                "pair": pair[some].view(np.int64),
                "entry": pa.ListArray.from_arrays(
                    pa.array(np.arange(len(some) + 1, dtype=np.int32) * 4), pa.array(entry.ravel()))})

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        pairs, "pair long, entry array<long>")


def _scored_part(docs: DataFrame, counts: DataFrame, total: int, part: int, parts: int,
                 backoff: float) -> DataFrame:
    """``doc_id, n_words, log_score`` over the pairs of one part."""
    rows = pair_rows(docs, part, parts).repartition("pair")
    doc_id, first, second, n = (F.element_at("entry", k) for k in range(1, 5))
    pairs = rows.groupBy("pair").agg(
        F.sum(n).alias("times"), F.min(first).alias("first"), F.min(second).alias("second"))
    seen = F.col("times") > 1
    scored = (pairs.withColumn("word", F.when(seen, F.col("first")).otherwise(F.col("second")))
              .join(counts, "word").select("pair", F.when(seen, F.log(F.col("times") / F.col("n")))
                                           .otherwise(F.log(backoff * F.col("n") / float(max(total, 1))))
                                           .alias("score")))
    return rows.join(scored, "pair").groupBy(doc_id.alias("doc_id")).agg(
        F.sum(n).alias("n_words"), F.sum(n * F.col("score")).alias("log_score"))


def backoff_scores(docs: DataFrame, parts: int = 6, backoff: float = 0.4) -> DataFrame:
    """``doc_id, n_words, log_score`` (natural logarithm, summed over the words) for each id of
    ``docs``. Texts that are NULL or empty have no words and score 0; rows that share an id are
    one document, and rows without an id are not scored."""
    docs = docs.where("doc_id is not null")
    counts = kept_step(word_counts(docs), "word-counts")
    total = counts.where(F.col("word") != int(START)).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    sums = [docs.select(F.col("doc_id").cast("bigint"), F.lit(0).cast("bigint").alias("n_words"),
                        F.lit(0.0).alias("log_score"))]
    for part in range(parts):
        with shuffles_freed(docs.sparkSession):
            sums.append(kept_step(_scored_part(docs, counts, total, part, parts, backoff), "scored-pairs"))
    return reduce(DataFrame.union, sums).groupBy("doc_id").agg(
        F.sum("n_words").alias("n_words"), F.sum("log_score").alias("log_score"))
