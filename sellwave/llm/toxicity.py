"""Score texts for toxicity with a linear model on character n-grams.

A text's features are the hashed n-grams of bytes that occur in it, with A-Z as a-z.  Each is
scaled by its naive Bayes log-count ratio between toxic and other texts, and logistic regression
is fitted on the scaled features.  Only the n-grams that tell the classes apart best take part,
so long texts are not swamped by the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellwave.llm.arrow import binary_column, list_column, pieces
from sellwave.session import materialize

#: Lengths of the n-grams, and bits of their hashes.
LENGTHS, BUCKET_BITS = (3, 4, 5, 6), 20
_TABLES = np.random.default_rng(11).integers(0, 1 << 63, (max(LENGTHS), 256), dtype=np.uint64)
_TABLES[:, 65:91] = _TABLES[:, 97:123]
_TABLES[:, 9:14] = _TABLES[:, 32:33]


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by n-gram hash (0 for those that take no part) and the intercept."""

    weights: np.ndarray
    intercept: float


def present_features(data: np.ndarray, offsets: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and slot of all n-grams that occur in each text and have a slot, each once."""
    keys, width = [np.empty(0, np.int64)], int(slots.max(initial=0)) + 1
    sums = np.zeros(len(data), dtype=np.uint64)
    for length in range(1, max(LENGTHS) + 1):
        if len(data) < length:
            break
        sums = sums[: len(data) - length + 1] + _TABLES[length - 1][data[length - 1 :]]
        if length not in LENGTHS:
            continue
        slot = slots[(sums * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)]
        places = np.flatnonzero(slot >= 0)
        texts = np.searchsorted(offsets, places, "right") - 1
        within = places + length <= offsets[texts + 1]
        keys.append(np.unique(texts[within] * width + slot[places[within]]))
    found = np.unique(np.concatenate(keys))
    return found // width, found % width


def _class_counts(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """In how many toxic and other texts each n-gram hash occurs."""
    every = np.arange(1 << BUCKET_BITS, dtype=np.int32)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, len(every)), dtype=np.int32)
        for batch in pieces(batches, "text", 1 << 19):  # every n-gram is kept here, which takes much memory
            texts, buckets = present_features(*binary_column(batch.column("text")), every)
            toxic = batch.column("toxic").to_numpy()[texts]
            for label in (0, 1):
                seen[label] += np.bincount(buckets[toxic == label], minlength=len(every)).astype(np.int32)
        used = np.flatnonzero(seen.any(axis=0))
        if len(used):
            yield pa.RecordBatch.from_arrays(
                [pa.array(used), pa.array(seen[0, used]), pa.array(seen[1, used])], names=["bucket", "other", "toxic"]
            )

    # An n-gram in one or two texts says nothing about others, so it stays behind.
    summed = sample.mapInArrow(count, "bucket long, other int, toxic int").groupBy("bucket").agg(
        F.sum("other").alias("other"), F.sum("toxic").alias("toxic")
    ).where(F.col("other") + F.col("toxic") > 2).toArrow()
    counts = np.zeros((2, 1 << BUCKET_BITS))
    for label, name in enumerate(("other", "toxic")):
        counts[label, summed.column("bucket").to_numpy()] = summed.column(name).to_numpy()
    return counts[0], counts[1]


def _logistic(features: np.ndarray, labels: np.ndarray, penalty: float, steps: int = 10) -> np.ndarray:
    """Weights of L2-penalised logistic regression by Newton's method; the last column is the intercept's."""
    ridge = np.full(features.shape[1], penalty)
    ridge[-1] = 1e-6
    weights = np.zeros(features.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights.astype(np.float32), -30, 30)))
        slope = features.T @ (chance - labels).astype(np.float32) + ridge * weights
        bend, spread = np.diag(ridge), np.maximum(chance * (1 - chance), 1e-5).astype(np.float32)
        for start in range(0, len(features), 500):  # a few rows at a time, to hold no second copy of them
            rows = features[start : start + 500]
            bend += rows.T @ (rows * spread[start : start + 500, None])
        weights = weights - np.linalg.solve(bend, slope)
    return weights


def train_toxicity(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic",
    rows_per_class: int = 3000, features: int = 2048, penalty: float = 1.0,
) -> ToxicityModel:
    """Fit a model on the texts of ``docs`` that ``labels`` marks.

    At most ``rows_per_class`` labels of each class are used, those with the smallest hashes of
    their keys; these two bounds keep the fit small at any scale.  Labels other than 0 and 1 and labels
    without a text are left out; a null text is empty.  Without texts of both classes the model scores every text 0.
    """
    drawn = labels.select(F.col(key).alias("key"), F.col(toxic).cast("int").alias("toxic"), F.xxhash64(key).alias("draw"))
    one, two = (drawn.where(F.col("toxic") == label).orderBy("draw", "key").limit(rows_per_class) for label in (0, 1))
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    # The drawn labels have a bounded number, so they can be broadcast, and their texts fill a few partitions.
    sample = materialize(
        texts.join(F.broadcast(one.unionByName(two).select("key", "toxic")), "key")
        .select("text", "toxic").repartition(max(1, rows_per_class // 500)),
        "labelled-texts",
    )
    if sample.select("toxic").distinct().count() < 2:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), -50.0)
    other, bad = _class_counts(sample)
    totals = np.array([other.max(), bad.max()]) + 1
    ratio = np.log(((bad + 0.5) / (bad.sum() + 1)) / ((other + 0.5) / (other.sum() + 1)))
    shares = np.stack([other / totals[0], bad / totals[1]])
    mean = (shares[0] + shares[1]) / 2
    gap = (shares[1] - shares[0]) ** 2 / np.maximum(mean * (1 - mean), 1e-9)
    chosen = np.sort(np.argsort(-gap, kind="stable")[:features])
    slots = np.full(1 << BUCKET_BITS, -1, dtype=np.int32)
    slots[chosen] = np.arange(len(chosen))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            texts, places = present_features(*binary_column(batch.column("text")), slots)
            lists = list_column(places.astype(np.int32), np.bincount(texts, minlength=batch.num_rows))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), lists], names=["toxic", "places"])

    table = sample.mapInArrow(extract, "toxic int, places array<int>").toArrow()
    places = table.column("places").combine_chunks()
    matrix = np.zeros((len(table), len(chosen) + 1), dtype=np.float32)
    matrix[:, -1] = 1
    rows, columns = np.repeat(np.arange(len(table)), places.value_lengths().to_numpy()), places.flatten().to_numpy()
    matrix[rows, columns] = ratio[chosen[columns]]
    fitted = _logistic(matrix, table.column("toxic").to_numpy().astype(float), penalty)
    weights = np.zeros(1 << BUCKET_BITS, dtype=np.float32)
    weights[chosen] = ratio[chosen] * fitted[:-1]
    return ToxicityModel(weights, float(fitted[-1]))


def toxicity_scores(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add ``score``, from 0 to 1 and higher for texts more likely toxic, to all rows and columns.

    An existing column of that name is replaced.  Null and empty texts get the score of a text without features.
    """
    chosen = np.flatnonzero(model.weights)
    slots = np.full(1 << BUCKET_BITS, -1, dtype=np.int32)
    slots[chosen] = np.arange(len(chosen))
    weights, intercept = model.weights[chosen], model.intercept

    @F.arrow_udf("double")
    def rate(texts: pa.Array) -> pa.Array:
        done = [np.empty(0)]
        batch = pa.RecordBatch.from_arrays([texts], names=["text"])
        for piece in pieces([batch], "text"):
            rows, places = present_features(*binary_column(piece.column("text")), slots)
            sums = np.bincount(rows, weights=weights[places], minlength=piece.num_rows) + intercept
            done.append(1 / (1 + np.exp(-np.clip(sums, -500, 500))))
        return pa.array(np.concatenate(done))

    return docs.withColumn(score, rate(F.col(text).cast("binary")))
