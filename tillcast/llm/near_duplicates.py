"""Near duplicates from bottom-k sketches of one hash function.

The sketch of a document holds the ``k`` smallest hashes of its word shingles. Documents with
equal shingle sets are one node from the start. Inverted lists, from a retained hash to the nodes
that retain it, give the pairs to look at; the sketch of a pair's union estimates its similarity
and drops the clearly different; the exact Jaccard similarity of the full sets decides.

Two rules keep the lists small without losing links. A pair that is similar enough shares at least
``t`` retained hashes, so of a node's hashes, rarest first, all but the last ``t - 1`` are enough
to meet every partner: hashes of passages that many documents share are hardly ever needed. And
links matter only between groups that are not connected yet. In each list all nodes are first
compared with one of them, its centre. Two nodes that are alike but not both like the centre must
differ from it in much the same way, so from then on only those differences are compared: copies of
one text that are each altered elsewhere never meet as pairs (see ``differences``).
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.components import connected_components
from tillcast.llm.tables import kept_step
from tillcast.llm.words import SPACED, hashed_words, mix, shingles, slices


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The ascending shingle hashes of each text. A text of fewer than ``width`` words has its
    whole sequence as the only one, a text without words none."""
    words, starts = hashed_words(texts, SPACED)
    rows = shingles(words, width).view(np.int64)
    for low, high in zip(starts, starts[1:]):
        if high - low >= width:
            yield np.unique(rows[low:high - width + 1])
        else:
            yield shingles(words[low:high], max(1, int(high - low))).view(np.int64)


def sketches(docs: DataFrame, width: int, k: int) -> DataFrame:
    """``doc_id, n, mark, mark2, sketch``: the size of each shingle set, two hashes of the whole
    set, and its ``k`` smallest values."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            sets = list(shingle_sets(part.column("text"), width))
            mark = lambda salt: np.array([mix(s.view(np.uint64) ^ np.uint64(salt)).sum(dtype=np.uint64)
                                          for s in sets], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "n": np.array([len(s) for s in sets], np.int64),
                "mark": mark(1), "mark2": mark(2),
                "sketch": pa.array([s[:k] for s in sets], pa.list_(pa.int64()))})

    return docs.select("doc_id", "text").mapInArrow(
        build, "doc_id long, n long, mark long, mark2 long, sketch array<long>")


def least_shared(k: int, similarity: float, loss: float = 1e-8) -> int:
    """The retained hashes that two full sketches share at least if their sets have this
    similarity, but for a chance of ``loss``."""
    chance = 0.0
    for t in range(k + 1):
        chance += comb(k, t) * similarity ** t * (1 - similarity) ** (k - t)
        if chance > loss:
            return max(1, t)
    return k


def inverted_lists(nodes: DataFrame, k: int, percent: int) -> DataFrame:
    """``value, node, n, rare``: lists of nodes (``node, n, sketch``) by retained hash, such that
    any two nodes of the similarity meet in one. ``rare`` counts the retained hashes that no other
    node has. Lists of a single node are left out."""
    theta = percent / 100
    # The least that a set shares with a similar one: exact if the set fits its sketch.
    least = (F.when(F.col("n") <= k, F.ceil(F.col("n") * (2 - 1 / theta) - 1e-9))
             .otherwise(F.lit(least_shared(k, theta))).cast("int"))
    # Different sets can only be that similar if the smaller has so many hashes.
    values = nodes.where(F.col("n") >= ceil(theta / (1 - theta) - 1e-9)).select(
        "node", "n", F.explode("sketch").alias("value"))
    frequent = values.groupBy("value").agg(F.count("*").alias("nodes")).where("nodes > 1")
    ranked = (values.join(frequent, "value").groupBy("node", "n")
              .agg(F.array_sort(F.collect_list(F.struct("nodes", "value"))).alias("values")))
    lists = kept_step(ranked.where(F.size("values") >= least).select(
        "node", "n", (F.least("n", F.lit(k)) - F.size("values")).alias("rare"),
        F.explode(F.slice("values", F.lit(1), F.size("values") - least + 1)).alias("v"))
        .select("v.value", "node", "n", "rare"), "lists")
    met = lists.groupBy("value").agg(F.count("*").alias("nodes")).where("nodes > 1")
    return lists.join(met, "value", "left_semi")


def differences(met: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` that may be similar although not both are similar to a centre.

    ``met`` holds nodes beside each centre that they met (``node, centre, component``). Take two sets
    that differ from the centre in ``d`` and ``e`` shingles, ``s`` of them the same: they differ from
    each other in ``d + e - 2s``. If that is little enough for the similarity while ``d`` or ``e`` is
    not, ``s`` has a lower bound. It tells how many of its differences a node must have in common
    with others, and so how few of them, rarest first, are enough to meet every partner."""
    theta = percent / 100
    rate = (1 - theta) / (1 + theta)
    side = lambda name: sets.select(F.col("node").alias(name), F.col("words").alias(f"{name}_words"))
    apart = kept_step(
        met.join(side("node"), "node").join(side("centre"), "centre").select(
            "node", "centre", "component", F.size("node_words").alias("n"), F.size("centre_words").alias("n_centre"),
            F.concat(F.array_except("node_words", "centre_words"),
                     F.array_except("centre_words", "node_words")).alias("words"))
        .withColumn("far", F.size("words") > (F.col("n") + F.col("n_centre")) * rate + 1e-6), "differences")
    entries = apart.select("node", "centre", F.explode("words").alias("word"))
    shared = entries.groupBy("centre", "word").agg(F.count("*").alias("nodes")).where("nodes > 1")
    # A partner that is far from the centre leaves the first bound. One that is near it leaves the
    # second, for nodes that are far from it themselves.
    d = F.size("words")
    one_far = (d + (F.col("n_centre") - F.col("n")) * rate) / 2
    least = F.greatest(F.ceil(F.when(F.col("far"), F.least(one_far, d - F.col("n") * (1 / theta - 1)))
                              .otherwise(one_far) - 1e-6), F.lit(1)).cast("int")
    ranked = (entries.join(shared, ["centre", "word"]).groupBy("node", "centre")
              .agg(F.array_sort(F.collect_list(F.struct("nodes", "word"))).alias("values")))
    lists = kept_step(
        apart.select("node", "centre", "component", "n", "far", d.alias("d"), least.alias("least"))
        .join(ranked, ["node", "centre"]).where(F.size("values") >= F.col("least"))
        .select("node", "centre", "component", "n", "far", "d", F.size("values").alias("all"), F.posexplode(
            F.slice("values", F.lit(1), F.size("values") - F.col("least") + 1)).alias("at", "v"))
        .select("node", "centre", "component", "n", "far", "d", "v.word",
                (F.col("all") - F.col("at")).alias("left")), "difference-lists")
    other = lists.select(*[F.col(c).alias(f"{c}_b") for c in lists.columns])
    enough = (F.col("d") + F.col("d_b") - (F.col("n") + F.col("n_b")) * rate) / 2 - 1e-6
    return lists.join(other, (F.col("centre") == F.col("centre_b")) & (F.col("word") == F.col("word_b"))
                      & (F.col("component") < F.col("component_b")) & (F.col("far") | F.col("far_b"))
                      & (F.least("n", "n_b") * 100 >= F.greatest("n", "n_b") * percent)
                      & (F.least("left", "left_b") >= enough)).select(
        F.least("node", "node_b").alias("a"), F.greatest("node", "node_b").alias("b")).distinct()


def _similar(pairs: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int, k: int
             ) -> DataFrame:
    """Those of ``pairs`` (``a, b``) whose full sets have the similarity."""
    side = lambda t, name, *cols: t.select(F.col("node").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in cols])
    shared = least_shared(k, percent / 100)
    both, union = F.array_intersect("sketch_a", "sketch_b"), F.array_union("sketch_a", "sketch_b")
    # Sets no larger than their sketch may have a union of fewer than k hashes.
    in_union = F.size(F.array_intersect(F.slice(F.array_sort(union), 1, k), both))
    near = kept_step(
        pairs.join(side(nodes, "a", "n", "sketch"), "a").join(side(nodes, "b", "n", "sketch"), "b")
        .where((F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
               & (in_union >= F.least(F.lit(shared), F.floor(F.size(union) * percent / 100))))
        .select("a", "b").distinct(), "near-pairs")
    common = F.size(F.array_intersect("words_a", "words_b"))
    return (near.join(side(sets, "a", "words"), "a").join(side(sets, "b", "words"), "b")
            .where(common * 100 >= (F.size("words_a") + F.size("words_b") - common) * percent)
            .select("a", "b"))


def near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5, k: int = 48,
                    long_k: int = 512, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row of ``docs``: ``doc_id, n_shingles, component_id``, the smallest id that can be
    reached over links between sets of at least ``percent`` similarity.

    A document without words is linked with nothing, nor is a row without an id (its component is
    NULL). Rows that share an id count as one document.
    """
    docs = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    all_sets = kept_step(sketches(docs, width, k), "sketches")
    nodes = kept_step(all_sets.where("n > 0 and doc_id is not null").groupBy("mark", "mark2", "n")
                      .agg(F.min("doc_id").alias("node"), F.first("sketch").alias("sketch")), "nodes")

    # The short sketches tell who may have a partner at all; longer ones of those few documents
    # leave lists of documents that are alike in most of their text.
    members = kept_step(inverted_lists(nodes, k, percent).select(F.col("node").alias("doc_id"))
                        .distinct(), "members")
    members = docs.join(members, "doc_id", "left_semi")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            yield pa.RecordBatch.from_pydict({
                "node": part.column("doc_id"),
                "words": pa.array(list(shingle_sets(part.column("text"), width)), pa.list_(pa.int64()))})

    sets = kept_step(members.mapInArrow(full_sets, "node long, words array<long>"), "full-sets")
    lists = kept_step(inverted_lists(
        sets.select("node", F.size("words").alias("n"), F.slice("words", 1, long_k).alias("sketch")),
        long_k, percent), "inverted-lists")
    similar = lambda pairs: kept_step(_similar(pairs, nodes, sets, percent, k), "links")

    # The centre has the fewest hashes of its own, so it is close to what the others have in common.
    centres = lists.groupBy("value").agg(F.min(F.struct("rare", "node")).alias("centre"))
    met = kept_step(lists.join(centres, "value").select("value", "node", F.col("centre.node").alias("centre")), "met")
    links = similar(met.where("node <> centre").select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct())
    groups = kept_step(connected_components(links), "groups")
    grouped = kept_step(met.join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node")), "grouped-lists")
    several = grouped.groupBy("value").agg(
        F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    more = similar(differences(grouped.join(several, "value", "left_semi").where("node <> centre").select(
        "node", "centre", "component").distinct(), sets, percent))
    components = kept_step(connected_components(links.union(more)), "components")

    named = (all_sets.join(nodes.select("mark", "mark2", "n", "node"), ["mark", "mark2", "n"], "left")
             .join(components, "node", "left"))
    return named.select("doc_id", F.col("n").alias("n_shingles"),
                        F.coalesce("component", "node", "doc_id").alias("component_id"))
