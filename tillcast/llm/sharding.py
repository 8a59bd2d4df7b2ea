"""Sharding by histogram sort.

Documents get a 64-bit key from the hashes of their text and id. Equal texts have keys close
together, so they stay in one shard unless a group is larger than the tolerance allows. The key
boundaries between shards are found by counting: each round sums the exact bytes below a set of
probes over all partitions, then sets new probes between the two nearest to each boundary, until
every boundary is within tolerance or no key lies between its probes. The documents are then
moved once, each to its final partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.tables import free_names, kept_step

#: The low bits of a key, taken from the id; the others come from the text.
ID_BITS = 24
_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1


def shard_key(text: Column, doc_id: Column) -> Column:
    """A key that is close for equal texts and differs between their ids."""
    low = (1 << ID_BITS) - 1
    return (F.xxhash64(F.coalesce(text, F.lit(""))).bitwiseAND(F.lit(~low))
            .bitwiseOR(F.xxhash64(doc_id).bitwiseAND(F.lit(low))))


def stored_size(text: Column) -> Column:
    """UTF-8 bytes of a text and its line end; NULL has none of its own."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("bigint")


def _below(sizes: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows with keys below each probe, counted where the rows are."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(len(probes) + 1, np.int64), np.zeros(len(probes) + 1, np.int64)
        for b in batches:
            at = np.searchsorted(probes, b.column(0).to_numpy(), "right")
            np.add.at(total, at, b.column(1).to_numpy())
            rows += np.bincount(at, minlength=len(rows))
        some = np.flatnonzero(rows)
        yield pa.RecordBatch.from_pydict({"at": some, "bytes": total[some], "n": rows[some]})

    found = (sizes.mapInArrow(count, "at long, bytes long, n long")
             .groupBy("at").agg(F.sum("bytes"), F.sum("n")).collect())  # at most len(probes) + 1
    out = np.zeros((2, len(probes) + 1), np.int64)
    for at, size, n in found:
        out[:, at] = size, n
    size, n = np.cumsum(out, axis=1)[:, :-1]
    return size, n


def find_splitters(sizes: DataFrame, shards: int, tolerance: float = 0.005,
                   probes_per_round: int = 4096, partition_bytes: int = 128 << 20
                   ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys that cut ``sizes`` (``key, size``) into ``shards`` of near-equal bytes.

    Returns the first key of every partition after the first, the shard of every partition, and
    the rows of its shard before it. A shard of more than ``partition_bytes`` takes several
    partitions, cut at probes already counted. A boundary may miss its place by ``tolerance``
    times a shard's bytes, or by less than one document where that is more.
    """
    total, n = sizes.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    pieces = max(1, -(-total // (shards * partition_bytes)))
    goals = [total * s // shards for s in range(1, shards)]
    known = {_LOWEST: (0, 0), _HIGHEST: (total, n)}
    step = (1 << 64) // max(probes_per_round, 8 * shards * pieces)
    probes = np.arange(_LOWEST + step, _HIGHEST, step, dtype=np.int64)
    while len(probes):
        known |= dict(zip(probes.tolist(), zip(*(x.tolist() for x in _below(sizes, probes)))))
        keys = sorted(known)
        below = np.array([known[k][0] for k in keys])
        ahead = set()
        for goal in goals:
            right = min(max(1, int(np.searchsorted(below, goal))), len(keys) - 1)
            low, high = keys[right - 1], keys[right]
            missed = min(abs(goal - below[right - 1]), abs(below[right] - goal))
            if missed > tolerance * total / shards and high - low > 1 \
                    and known[high][1] - known[low][1] > 1:
                width = max(1, (high - low) // (probes_per_round // shards))
                ahead.update(range(low + width, high, width))
        probes = np.array(sorted(ahead), np.int64)
    nearest = lambda goal: keys[int(np.argmin(np.abs(below - goal)))]
    cuts = [_LOWEST, *np.maximum.accumulate(np.array([nearest(g) for g in goals], np.int64)).tolist()]
    parts = []
    for shard, (low, high) in enumerate(zip(cuts, [*cuts[1:], _HIGHEST])):
        bytes_, rows = known[low]
        inner = {nearest(bytes_ + (known[high][0] - bytes_) * p // pieces) for p in range(1, pieces)}
        parts += [(k, shard, known[k][1] - rows) for k in [low, *sorted(inner - {low, high})]]
    first, shard, before = (np.array(x, np.int64) for x in zip(*parts))
    return first[1:], shard, before


def shard_documents(docs: DataFrame, shards: int = 16, doc_id: str = "doc_id",
                    text: str = "text", names: tuple[str, str] = ("shard", "slot"), **options
                    ) -> DataFrame:
    """``docs`` with their shard and their slot in it, counted from 0 without gaps; the rows lie
    in that order, each partition within one shard.

    Bytes decide: shards are near equal in them. NULL texts and ids are kept, rows that repeat
    both text and id lie side by side, and an empty table gives an empty result.
    """
    key, part = free_names(docs, "shard_key", "shard_part")
    keyed = docs.withColumn(key, shard_key(docs[text], docs[doc_id]))
    sizes = kept_step(keyed.select(F.col(key).alias("key"), stored_size(docs[text]).alias("size")),
                      "shard-sizes")
    first, shard, before = find_splitters(sizes, shards, **options)

    @F.pandas_udf("int")
    def partition(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(first, keys.to_numpy(), "right").astype(np.int32))

    at = lambda values: F.element_at(F.lit(values.tolist()).cast("array<bigint>"),
                                     (F.col(part) + 1).cast("int"))
    within = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return (keyed.withColumn(part, partition(F.col(key)))
            .repartitionById(len(shard), F.col(part)).sortWithinPartitions(key, doc_id)
            .withColumns({names[0]: at(shard).cast("int"), names[1]: at(before) + within})
            .drop(key, part))
