"""A distributed positional inverted index, and exact phrase and proximity search in it.

The index is a table of segments. A segment holds the postings of about a megabyte of documents:
for each term, in order, the places where it occurs, counted over all words of the segment. It is
stored once and can answer any number of searches. A phrase is found in each segment by itself,
from the term with the fewest postings there: its places, less the term's offset in the phrase,
are possible starts; each further list, adjusted by its own offset, keeps those that it contains.
No document and no posting list moves between machines.

Terms are 64-bit hashes of words (see ``words``).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.tables import kept_step
from tillcast.llm.words import ALPHANUMERIC, SLICE, hashed_words, slices

SEGMENT = """doc_ids array<bigint>, doc_starts array<int>, terms array<bigint>,
             term_starts array<int>, places array<int>"""


def _row(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """One row, each column a list of all its values."""
    return pa.RecordBatch.from_pydict({
        k: pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), pa.array(v))
        for k, v in columns.items()})


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                segment_bytes: int = SLICE) -> DataFrame:
    """The stored index of all words of all documents, one row for each segment."""
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text", segment_bytes)):
            words, starts = hashed_words(part.column("text"), ALPHANUMERIC)
            places = np.argsort(words, kind="stable").astype(np.int32)
            terms, first = np.unique(words[places], return_index=True)
            yield _row(doc_ids=part.column("doc_id"), doc_starts=starts.astype(np.int32),
                       terms=terms.view(np.int64),
                       term_starts=np.append(first, len(words)).astype(np.int32), places=places)

    return kept_step(docs.select(F.col(doc_id).cast("bigint").alias("doc_id"),
                                 F.col(text).alias("text")).mapInArrow(segments, SEGMENT),
                     "phrase-index")


class Segment(NamedTuple):
    """A row of the index as arrays."""

    doc_ids: pa.Array
    doc_starts: np.ndarray
    terms: np.ndarray
    term_starts: np.ndarray
    places: np.ndarray

    @classmethod
    def rows(cls, batches: Iterator[pa.RecordBatch]) -> Iterator[Segment]:
        for b in batches:
            for k in range(b.num_rows):
                ids, *rest = (c[k].values for c in b.columns)
                arrays = [x.to_numpy() for x in rest]
                yield cls(ids, arrays[0], arrays[1].view(np.uint64), *arrays[2:])

    def lists(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each term's posting list, and its length (0: the term is absent)."""
        if not len(self.terms):
            return np.zeros(terms.shape, np.int64), np.zeros(terms.shape, np.int64)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return at, np.where(self.terms[at] == terms, np.diff(self.term_starts)[at], 0)

    def keys(self) -> np.ndarray:
        """All postings as ascending numbers: those of list ``t`` start at ``t`` times the words."""
        lists = np.repeat(np.arange(len(self.terms), dtype=np.int64), np.diff(self.term_starts))
        return lists * len(self.places) + self.places

    def postings(self, lists: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All places of the given lists, and for each the number of its list in ``lists``."""
        of = np.repeat(np.arange(len(lists)), lengths)
        within = np.arange(len(of)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        return self.places[self.term_starts[lists[of]] + within], of

    def document(self, places: np.ndarray) -> np.ndarray:
        """The number of the document that holds each place."""
        return np.searchsorted(self.doc_starts, places, "right") - 1


def find_phrases(segment: Segment, keys: np.ndarray, phrases: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Every occurrence of each row of ``phrases``, all of one length: the number of the phrase
    and the place of its first word. ``keys`` are ``segment.keys()``."""
    lists, lengths = segment.lists(phrases)
    possible = np.flatnonzero(lengths.all(axis=1))
    lists, lengths = lists[possible], lengths[possible]
    rarest_first = np.argsort(lengths, axis=1, kind="stable")
    offset = rarest_first[:, 0]
    row = np.arange(len(possible))
    starts, of = segment.postings(lists[row, offset], lengths[row, offset])
    starts = starts - offset[of]
    for k in range(1, phrases.shape[1]):
        offset = rarest_first[of, k]
        wanted = lists[of, offset] * len(segment.places) + starts + offset
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        found = (keys[at] == wanted) & (starts >= 0) \
            & (starts + offset < len(segment.places)) if len(keys) else wanted < 0
        starts, of = starts[found], of[found]
    inside = segment.document(starts) == segment.document(starts + phrases.shape[1] - 1)
    return possible[of[inside]], starts[inside]


def find_near(segment: Segment, keys: np.ndarray, terms: np.ndarray, within: int) -> np.ndarray:
    """Places of the rarest of ``terms`` with each other term at most ``within`` words away in
    the same document."""
    lists, lengths = segment.lists(np.unique(terms))
    if not len(lengths) or not lengths.all():
        return np.zeros(0, np.int64)
    order = np.argsort(lengths, kind="stable")
    places = segment.postings(lists[order[:1]], lengths[order[:1]])[0].astype(np.int64)
    for t in lists[order[1:]]:
        doc = segment.document(places)
        low = np.maximum(places - within, segment.doc_starts[doc])
        high = np.minimum(places + within, segment.doc_starts[doc + 1] - 1)
        base = t * len(segment.places)
        places = places[np.searchsorted(keys, base + low)
                        < np.searchsorted(keys, base + high, "right")]
    return places


class Phrases(NamedTuple):
    """Phrases of one length, and the item that each belongs to."""

    terms: np.ndarray
    items: np.ndarray


def item_phrases(items: pa.RecordBatch, width: int) -> list[Phrases]:
    """All runs of ``width`` words of each item (``item_id, text``); a shorter item is one phrase
    by itself, an item without words none."""
    words, starts = hashed_words(items.column("text"), ALPHANUMERIC)
    by_length: dict[int, list[tuple[int, str]]] = {}
    for item, low, high in zip(items.column("item_id").to_pylist(), starts, starts[1:]):
        length = min(width, high - low)
        for at in range(low, high - length + 1 if length else low):
            by_length.setdefault(int(length), []).append((at, item))
    return [Phrases(words[np.array([at for at, _ in found])[:, None] + np.arange(length)],
                    np.array([item for _, item in found], object))
            for length, found in by_length.items()]


def phrase_blocks(items: DataFrame, width: int, item_id: str, text: str,
                  block_rows: int = 10_000) -> list:
    """The phrases of all items as broadcasts of at most ``block_rows`` items each. The driver
    reads and sends one block at a time."""
    sc, rows, out = items.sparkSession.sparkContext, [], []

    def close() -> None:
        out.append(sc.broadcast(item_phrases(pa.RecordBatch.from_pydict(
            {"item_id": [r[0] for r in rows], "text": pa.array([r[1] for r in rows], pa.string())}),
            width)))
        rows.clear()

    for row in items.select(F.col(item_id).cast("string"), F.col(text)).toLocalIterator():
        rows.append(row)
        if len(rows) == block_rows:
            close()
    if rows:
        close()
    return out


def contamination(docs: DataFrame, items: DataFrame, width: int = 10, doc_id: str = "doc_id",
                  text: str = "text", item_id: str = "item_id", item_text: str = "text"
                  ) -> DataFrame:
    """For each document: ``doc_id, n_words, n_hit, items``, the words that lie in any
    occurrence of a phrase of an item, and the ids of the items with such a phrase.

    Every row of ``docs`` gives one row, repeated ids included. NULL and empty texts have no
    words; items of one id count together. An item without an id marks words but is not listed.
    """
    blocks = phrase_blocks(items, width, item_id, item_text)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in Segment.rows(batches):
            keys, n = segment.keys(), len(segment.places)
            edges, pairs = np.zeros(n + 1, np.int32), []
            for block in blocks:
                for phrases in block.value:
                    of, starts = find_phrases(segment, keys, phrases.terms)
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + phrases.terms.shape[1], -1)
                    pairs += set(zip(segment.document(starts).tolist(), phrases.items[of]))
            hit = np.concatenate([[0], np.cumsum(np.cumsum(edges[:-1]) > 0)])
            found: list[set[str]] = [set() for _ in range(len(segment.doc_ids))]
            for doc, item in pairs:
                if item is not None:
                    found[doc].add(item)
            yield pa.RecordBatch.from_pydict({
                "doc_id": segment.doc_ids,
                "n_words": np.diff(segment.doc_starts).astype(np.int64),
                "n_hit": np.diff(hit[segment.doc_starts]).astype(np.int64),
                "items": pa.array([sorted(x) for x in found], pa.list_(pa.string()))})

    return build_index(docs, doc_id, text).mapInArrow(
        search, "doc_id long, n_words long, n_hit long, items array<string>")


def near_matches(index: DataFrame, terms: list[str], within: int) -> DataFrame:
    """``doc_id`` and ``place`` (from 0) of each occurrence of the rarest of ``terms`` that has
    all the others at most ``within`` words away."""
    wanted = hashed_words(pa.array([" ".join(terms)]), ALPHANUMERIC)[0]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in Segment.rows(batches):
            places = find_near(segment, segment.keys(), wanted, within)
            doc = segment.document(places)
            yield pa.RecordBatch.from_pydict({
                "doc_id": segment.doc_ids.take(pa.array(doc)),
                "place": places - segment.doc_starts[doc]})

    return index.mapInArrow(search, "doc_id long, place long")
