"""Toxicity scores from a linear classifier of character n-grams.

The features of a text are the character n-grams that occur in it, whatever their number. Each is
scaled by its naive Bayes log-count ratio, how much likelier it is in toxic than in other texts,
and a logistic regression on the scaled features gives the weights. Only labels teach it: language,
source and id are never read. Training uses a bounded sample of labelled documents; scoring covers
every whole text where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.tables import kept_step
from tillcast.llm.words import SLICE, slices, text_bytes
from tillcast.session import run_folder

#: Lengths of the n-grams, and the bits of their hashes.
LENGTHS, BITS = (4, 5), 21


def gram_hashes(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The different n-grams of each text: the number of the text, and the hash. Letters count as
    small ones. ``wanted`` (one truth value for each hash) leaves the others out early."""
    data, starts = text_bytes(texts)
    chars = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    first_bytes = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    starts = first_bytes[starts]
    capital = ((chars >= 65) & (chars <= 90)) | ((chars >= 192) & (chars <= 222) & (chars != 215))
    chars = np.where(capital, chars + np.uint32(32), chars)
    found = []
    for length in LENGTHS:
        n = max(0, len(chars) - length + 1)
        sums = np.full(n, length, np.uint32)
        for k in range(length):
            sums *= np.uint32(0x01000193)
            sums ^= chars[k:k + n]
        hashes = (sums * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
        at = np.arange(n) if wanted is None else np.flatnonzero(wanted[hashes])
        text = np.searchsorted(starts, at, "right") - 1
        inside = at + length <= starts[text + 1] if len(at) else np.zeros(0, bool)
        found.append((text[inside] << BITS) | hashes[at[inside]])
    pairs = np.unique(np.concatenate(found))
    return pairs >> BITS, pairs & ((1 << BITS) - 1)


class Model(NamedTuple):
    """The weight of each chosen n-gram (0 for all others), and the score without any."""

    weights: np.ndarray
    intercept: float


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """``text, label`` of at most ``most`` labelled documents, chosen by the hash of their id. A
    document with several labels is toxic if any says so."""
    known = (labels.where("doc_id is not null and label is not null").groupBy("doc_id")
             .agg(F.max("label").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return docs.join(F.broadcast(known), "doc_id").select("text", "label")


def train(docs: DataFrame, labels: DataFrame, most_examples: int = 20_000, features: int = 4096,
          regularization: float = 1e-4) -> Model:
    """Fit on ``docs`` (``doc_id, text``) with ``labels`` (``doc_id, label`` 0 or 1). Examples of
    one label only, or none, give a model that scores every text with their share of label 1."""
    examples = kept_step(labelled_sample(docs, labels, most_examples).coalesce(16), "examples")
    n, toxic = examples.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if toxic in (0, n):
        return Model(np.zeros(1 << BITS, np.float32), 40.0 if toxic else -40.0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << BITS), np.int64)
        for part in (p for b in batches for p in slices(b, "text", SLICE // 4)):
            text, grams = gram_hashes(part.column("text"))
            label = part.column("label").to_numpy()[text]
            for k in (0, 1):
                counts[k] += np.bincount(grams[label == k], minlength=1 << BITS)
        some = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_pydict({"gram": some, "no": counts[0, some], "yes": counts[1, some]})

    p, q = (F.col("yes") + 1) / float(toxic + 2), (F.col("no") + 1) / float(n - toxic + 2)
    mean = (F.col("yes") + F.col("no") + 2) / float(n + 4)
    chosen = (examples.mapInArrow(count, "gram long, no long, yes long").groupBy("gram")
              .agg(F.sum("no").alias("no"), F.sum("yes").alias("yes"))
              .select("gram", F.log(p / q).alias("ratio"), ((p - q) ** 2 / (mean * (1.0001 - mean))).alias("tells"))
              .orderBy(F.desc("tells"), "gram").limit(features).toPandas().sort_values("gram"))
    grams, ratios = chosen.gram.to_numpy(), chosen.ratio.to_numpy()

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.zeros(1 << BITS, bool)
        wanted[grams] = True
        for part in (p for b in batches for p in slices(b, "text", SLICE // 4)):
            text, found = gram_hashes(part.column("text"), wanted)
            at = np.searchsorted(grams, found)
            entries = [f"{k + 1}:{ratios[k]:.6g}" for k in at.tolist()]
            cuts = np.searchsorted(text, np.arange(part.num_rows + 1))
            yield pa.RecordBatch.from_pydict({"value": [
                " ".join([str(label), *entries[low:high]]) for label, low, high
                in zip(part.column("label").to_pylist(), cuts, cuts[1:])]})

    # Sparse vectors come from Spark's reader of sparse examples, one line of text each.
    path = run_folder(docs.sparkSession, "scaled-examples")
    examples.mapInArrow(scale, "value string").write.text(path)
    scaled = (docs.sparkSession.read.format("libsvm").option("numFeatures", len(grams)).load(path))
    fitted = LogisticRegression(maxIter=60, regParam=regularization, standardization=False).fit(scaled)
    weights = np.zeros(1 << BITS, np.float32)
    weights[grams] = fitted.coefficients.toArray() * ratios
    return Model(weights, float(fitted.intercept))


def _scores(batch: pa.RecordBatch, model: Model, text: str) -> np.ndarray:
    weights, intercept = model
    texts, grams = gram_hashes(batch.column(text), weights != 0)
    sums = intercept + np.bincount(texts, weights[grams], batch.num_rows)
    return 1 / (1 + np.exp(-np.clip(sums, -40, 40)))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score`` of every row of ``docs``, from 0 to 1. NULL and empty texts have no
    n-grams and get the score of the intercept alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text", SLICE // 4)):
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "score": _scores(part, shared.value, "text")})

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: Model, toxic_from: float, text: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, that score below ``toxic_from``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, text, SLICE // 4)):
            yield part.filter(pa.array(_scores(part, shared.value, text) < toxic_from))

    return docs.mapInArrow(run, docs.schema)
