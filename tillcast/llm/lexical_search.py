"""Exact ranked word search for many items at once, by a search of two trees.

Documents are taken in slices of about a megabyte, whose documents are gathered into nodes of similar
ones. A node holds, for every term, the greatest weight that the term has in any of its documents.
Items are gathered likewise. What a node of documents can score for a node of items is thus bounded by
one sum over terms. Where it stays below the weakest of the ``k``-th best scores that these items have
so far, the whole batch of pairs is left out; else the items are bounded one by one, and only for those
that may gain are the documents of the node scored.

Items come in blocks of bounded size. A task takes one block through all its documents and keeps the
best scores that it has found on the way, so the bounds cut more with every slice.

All scores are whole numbers below 2^53, so sums of them in floating point are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.tables import kept_step
from tillcast.llm.words import ALPHANUMERIC, hashed_words, slices

SLICE_DOCS = 4096
NODE_DOCS = 32
NODE_ITEMS = 16
ITEM_BLOCK = 8192


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents in slices of bounded bytes and rows."""
    for part in (p for b in batches for p in slices(b, "text")):
        yield from (part.slice(at, SLICE_DOCS) for at in range(0, part.num_rows, SLICE_DOCS))


def postings(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, ...]:
    """The number of words of each text, and for each term of the ascending ``vocabulary`` in a text:
    the number of the term, that of the text, and how often it occurs there."""
    words, starts = hashed_words(texts, ALPHANUMERIC)
    words, lengths = words.view(np.int64), np.diff(starts)
    if not len(vocabulary):
        return lengths, *[np.zeros(0, np.int64)] * 3
    term = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    known = vocabulary[term] == words
    pairs, counts = np.unique(term[known] * len(lengths) + np.repeat(np.arange(len(lengths)), lengths)[known],
                              return_counts=True)
    return lengths, *np.divmod(pairs, max(1, len(lengths))), counts


def item_terms(items: DataFrame) -> DataFrame:
    """``item, item_id, terms`` for each id of ``items`` (``item_id, text``) with a word. Texts of one
    id count as one item, also where the id is NULL."""
    def terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            words, starts = hashed_words(b.column("text"), ALPHANUMERIC)
            yield pa.RecordBatch.from_arrays([b.column("item_id"), pa.ListArray.from_arrays(
                pa.array(starts, pa.int32()), pa.array(words.view(np.int64)))], ["item_id", "terms"])

    id_type = items.schema["item_id"].dataType.simpleString()
    return kept_step(
        items.mapInArrow(terms_of, f"item_id {id_type}, terms array<long>")
        .select("item_id", F.explode("terms").alias("term")).groupBy("item_id")
        .agg(F.collect_set("term").alias("terms")).select(F.xxhash64("item_id").alias("item"), "item_id", "terms"),
        "item-terms")


def corpus_counts(docs: DataFrame, vocabulary: np.ndarray) -> tuple[int, int, np.ndarray]:
    """The documents with words, all their words, and how many documents hold each term."""
    n = len(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n + 2, np.int64)
        for part in parts(batches):
            lengths, term, *_ = postings(part.column("text"), vocabulary)
            total[:n] += np.bincount(term, minlength=n)
            total[n:] += (lengths > 0).sum(), lengths.sum()
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"place": some, "n": total[some]})

    out = np.zeros(n + 2, np.int64)
    for place, found in (docs.select("text").mapInArrow(count, "place long, n long")
                         .groupBy("place").agg(F.sum("n")).collect()):
        out[place] = found
    return int(out[n]), int(out[n + 1]), out[:n]


def _maxima(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    out = np.zeros(shape)
    np.maximum.at(out, (rows, columns), values)
    return out


class ItemTree:
    """A block of items, their nodes, and the best documents found for each so far."""

    def __init__(self, vocabulary: np.ndarray, weights: np.ndarray, term: np.ndarray, lengths: np.ndarray, k: int):
        """``term`` lists the terms of each item, by their place in the ascending ``vocabulary``."""
        self.vocabulary, weight = vocabulary, weights[term].astype(float)
        # Items that share their lightest term, a common word, are likely of one language.
        of = np.repeat(np.arange(len(lengths)), lengths)
        lightest = np.zeros(len(lengths), np.int64)
        order = np.lexsort((-weight, of))
        lightest[of[order]] = term[order]
        self.node = np.empty(len(lengths), np.int64)
        self.node[np.argsort(lightest, kind="stable")] = np.arange(len(lengths)) // NODE_ITEMS
        self.starts, self.term, self.weight = np.append(0, np.cumsum(lengths)), term, weight
        pairs, first = np.unique(self.node[of] * len(self.vocabulary) + term, return_index=True)
        self.node_of, self.node_term = np.divmod(pairs, max(1, len(self.vocabulary)))
        self.node_weight = weight[first]
        self.score, self.doc = np.zeros((len(lengths), k)), np.zeros((len(lengths), k), np.int64)

    def bounds(self, items: np.ndarray, docs: np.ndarray, row: np.ndarray) -> np.ndarray:
        """The scores of the columns of ``docs`` for each of ``items``; ``row`` tells where it holds
        each term."""
        lengths = (self.starts[1:] - self.starts[:-1])[items]
        starts = np.cumsum(lengths) - lengths
        at = np.arange(lengths.sum()) + np.repeat(self.starts[items] - starts, lengths)
        return np.add.reduceat(self.weight[at, None] * docs[row[self.term[at]]], starts, axis=0)

    def node_bounds(self, docs: np.ndarray, row: np.ndarray) -> np.ndarray:
        starts = np.searchsorted(self.node_of, np.arange(self.node_of[-1] + 1))
        return np.add.reduceat(self.node_weight[:, None] * docs[row[self.node_term]], starts, axis=0)

    def weakest(self) -> np.ndarray:
        """What a document must score at least to be among the best of each item."""
        return np.maximum(self.score[:, -1], 1)

    def add(self, items: np.ndarray, scores: np.ndarray, docs: np.ndarray) -> None:
        score = np.hstack([self.score[items], scores])
        doc = np.hstack([self.doc[items], np.broadcast_to(docs, scores.shape)])
        order = np.lexsort((doc, -score), axis=1)[:, :self.score.shape[1]]
        self.score[items] = np.take_along_axis(score, order, 1)
        self.doc[items] = np.take_along_axis(doc, order, 1)


def search_slice(tree: ItemTree, part: pa.RecordBatch, n_docs: int, n_words: int) -> None:
    """Offer all documents of ``part`` (``doc_id, text``) to the items of ``tree``."""
    lengths, column, doc, tf = postings(part.column("text"), tree.vocabulary)
    doc_ids = part.column("doc_id")
    impact = 1_000_000_000 * tf // (1000 * tf + 8 * (10 + 90 * lengths * n_docs // n_words)[doc])
    # Documents that share their most frequent term lie in one node.
    order = np.lexsort((column, -tf, doc))
    first = order[np.unique(doc[order], return_index=True)[1]]
    known = pc.is_valid(doc_ids).to_numpy(zero_copy_only=False)
    found = doc[first][known[doc[first]]]
    by_term = found[np.argsort(column[first][known[doc[first]]], kind="stable")]
    if not len(by_term):
        return
    slot = np.full(len(lengths), -1)
    slot[by_term] = np.arange(len(by_term))
    inside = slot[doc] >= 0
    column, impact, slot = column[inside], impact[inside], slot[doc[inside]]
    present, column = np.unique(column, return_inverse=True)
    # Terms that no document here has share one more row, of zeros.
    row = np.full(len(tree.vocabulary), len(present))
    row[present] = np.arange(len(present))
    ids = doc_ids.take(pa.array(by_term)).to_numpy()
    nodes = -(-len(by_term) // NODE_DOCS)
    maxima = _maxima(column, slot // NODE_DOCS, impact, (len(present) + 1, nodes))
    weakest = np.full(tree.node.max() + 1, np.inf)
    np.minimum.at(weakest, tree.node, tree.weakest())
    node_pairs = tree.node_bounds(maxima, row) >= weakest[:, None]
    in_node = np.argsort(slot // NODE_DOCS, kind="stable")
    edges = np.searchsorted((slot // NODE_DOCS)[in_node], np.arange(nodes + 1))
    for node in np.argsort(-node_pairs.sum(0), kind="stable"):
        items = np.flatnonzero(node_pairs[tree.node, node])
        if len(items):
            items = items[tree.bounds(items, maxima[:, [node]], row)[:, 0] >= tree.weakest()[items]]
        if len(items):
            of = in_node[edges[node]:edges[node + 1]]
            low = node * NODE_DOCS
            weights = np.zeros((len(present) + 1, min(NODE_DOCS, len(by_term) - low)))
            weights[column[of], slot[of] - low] = impact[of]
            tree.add(items, tree.bounds(items, weights, row), ids[low:low + weights.shape[1]])


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id",
                     text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents with the highest scores above 0 for each
    item, equal scores by the smaller id.

    A term that ``df`` of ``N`` documents with words hold weighs ``floor(1000 ln((2N+2)/(2df+1)))``; a
    document that has it ``tf`` times gains that weight times ``10^9 tf div (1000 tf + 8 m)``, where
    ``m`` is 10 plus 90 times its length over the mean length. NULL and empty texts have no terms.
    Documents without an id count in these figures but are not returned; repeated ones all are.
    """
    docs = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    asked = item_terms(items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")))
    blocks = -(-asked.count() // ITEM_BLOCK) or 1
    found = None
    for block in range(blocks):
        rows = asked.where(F.pmod("item", F.lit(blocks)) == block).select("item", "terms").toArrow()
        part = kept_step(search_block(docs, rows, k), "found")
        found = found.union(part) if found else part
    best_first = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .join(asked.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score"))


def search_block(docs: DataFrame, rows: pa.Table, k: int) -> DataFrame:
    """``item, doc_id, score``: the best documents of each task for each of ``rows`` (``item, terms``)."""
    items, lists = rows.column("item").to_numpy(), rows.column("terms").combine_chunks()
    vocabulary, term = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    n_docs, n_words, df = corpus_counts(docs, vocabulary)
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df + 1)))
    block = docs.sparkSession.sparkContext.broadcast(
        (vocabulary, weights, term, pc.list_value_length(lists).to_numpy()))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = ItemTree(*block.value, k)
        for part in parts(batches):
            if n_words and len(items):
                search_slice(tree, part, n_docs, n_words)
        item, place = np.nonzero(tree.score)
        yield pa.RecordBatch.from_pydict({"item": items[item], "doc_id": tree.doc[item, place],
                                          "score": tree.score[item, place].astype(np.int64)})

    return docs.mapInArrow(find, "item long, doc_id long, score long")
