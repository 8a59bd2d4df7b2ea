"""Mixing sources to target weights by repeating documents.

Each source has a size (its words) and a weight. Weights share out a budget of words; a source
whose share passes ``most_repeats`` times its size stops there, and the others share what it
leaves, by weight. The repetition rate of a source is its target divided by its size: each of its
documents is emitted ``floor(rate)`` times, and once more if a draw from the seeded hash of its id
falls below the rate's fraction. The draws depend on seed and id only, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.tables import free_names, kept_step
from tillcast.operators.ordering import running_totals

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Words between white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), budget: float = 1.5,
                   most_repeats: float = 2.0, source: str = "source", text: str = "text"
                   ) -> DataFrame:
    """One row for each source: ``source, source_size, target, rate``.

    Sources in code point order, NULL last, take ``weights`` in turn and share ``budget`` times
    all words. A source without words has target and rate 0.
    """
    sizes = kept_step(docs.groupBy(F.col(source).alias("source"))
                      .agg(F.sum(word_count(text)).alias("source_size")), "source-sizes")
    turn = (F.col("place") - 1) % len(weights) + 1
    shares = (running_totals(sizes, [F.col("source").asc_nulls_last()], position="place")
              .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int"))
                          .cast("double"))
              .withColumn("most", F.col("source_size") * float(most_repeats)))
    # In order of most / weight, the sources that reach their limit come first. A source stays
    # below it if what the earlier ones leave, shared by weight, gives it less than that.
    ranked = kept_step(running_totals(
        shares, [F.col("most") / F.col("weight"), "place"], position="turn",
        sums=[("most", "most_so_far"), ("weight", "weight_so_far")]), "source-shares")
    totals = ranked.agg(F.sum("source_size").alias("all_size"), F.sum("weight").alias("all_weight"))
    level = ((F.col("all_size") * float(budget) - F.col("most_so_far") + F.col("most"))
             / (F.col("all_weight") - F.col("weight_so_far") + F.col("weight")))
    below = (ranked.join(F.broadcast(totals)).where(level * F.col("weight") < F.col("most"))
             .agg(F.min_by(level, "turn").alias("level")))
    target = F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most")))
    return kept_step(ranked.join(F.broadcast(below)).select(
        "source", "source_size", target.alias("target"),
        F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(0.0)
        .alias("rate")), "source-targets")


def copies(rate: Column, doc_id: Column, seed: int) -> Column:
    """How often a document is emitted: the whole part of ``rate``, and one more with the
    probability of its fraction."""
    draw = F.xxhash64(F.lit(seed), doc_id).bitwiseAND(F.lit((1 << 53) - 1)) / float(1 << 53)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")


def with_copies(docs: DataFrame, name: str, seed: int = 8, doc_id: str = "doc_id",
                source: str = "source", text: str = "text", **shares) -> DataFrame:
    """``docs`` with a column ``name``: a struct of the document's ``size``, its source's
    ``source_size`` and ``target``, and its number of ``copies``."""
    key, size, target, rate = free_names(docs, "mix_source", "mix_size", "mix_target", "mix_rate")
    targets = source_targets(docs, source=source, text=text, **shares).toDF(key, size, target, rate)
    return (docs.join(targets, docs[source].eqNullSafe(targets[key]))
            .withColumn(name, F.struct(
                word_count(docs[text]).alias("size"), F.col(size).alias("source_size"),
                F.col(target).alias("target"),
                copies(F.col(rate), docs[doc_id], seed).alias("copies")))
            .drop(key, size, target, rate))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixture itself: ``docs``, each row as often as its source's rate asks for. NULL
    sources are a source of their own; an empty table gives an empty mixture."""
    mix, copy = free_names(docs, "mix", "copy")
    return (with_copies(docs, mix, **options).where(F.col(mix).copies > 0)
            .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(mix).copies)))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
