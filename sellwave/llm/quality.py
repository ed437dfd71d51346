"""Text quality by compression: a text is like the texts whose dictionary makes it smallest.

Two zstandard dictionaries are built, one from texts labelled good and one from texts labelled bad.  Every text is cut
into windows, and each window is compressed with both, so that all parts of a long text count alike.  The
difference of the two compressed sizes, divided by their sum, says which kind the text resembles.  A logistic curve fitted
on labelled texts that no dictionary has seen turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellwave.session import materialize

#: Bytes that are compressed at once: few enough for the dictionary to matter.
WINDOW = 512
DICTIONARY_BYTES = 32 << 10
LEVEL = 3
#: Windows of one labelled text that a dictionary is built from at most, spread over the whole text.
WINDOWS_PER_TEXT = 8


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text, and the curve that turns sizes into a score."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False)


def size_features(text: bytes, good: bytes, bad: bytes) -> tuple[float, float]:
    """How much smaller the dictionary of good text makes a text than that of bad text, from -1 to 1, and how dense it is."""
    with_good, with_bad = _compressor(good), _compressor(bad)
    frame = len(with_good.compress(b""))
    sizes = [1, 1]
    for start in range(0, len(text), WINDOW):
        window = text[start : start + WINDOW]
        sizes[0] += len(with_good.compress(window)) - frame
        sizes[1] += len(with_bad.compress(window)) - frame
    return (sizes[1] - sizes[0]) / (sizes[1] + sizes[0]), min(1.0, (sizes[0] + sizes[1]) / (2 * len(text) + 2))


def _fit_curve(features: np.ndarray, good: np.ndarray, shares: np.ndarray) -> tuple[float, ...]:
    """Weights of a logistic curve by Newton's method; ``shares`` says how much each row counts."""
    columns = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(columns.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(columns @ weights, -30, 30)))
        slope = columns.T @ (shares * (good - chance)) - 1e-3 * weights
        bend = (columns * (shares * chance * (1 - chance))[:, None]).T @ columns + 1e-3 * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-9:
            break
    return tuple(weights.tolist())


def train_quality(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", quality: str = "quality", rows_per_class: int = 3000
) -> QualityModel | None:
    """Fit a model on the texts of ``docs`` that ``labels`` marks 1 (good) or 0 (bad).

    At most ``rows_per_class`` labels of each class are used, those with the smallest hashes of their keys, which bounds
    the fit at any scale.  Two thirds of them make the dictionaries and the others fit the curve, each class weighted by
    its share of all labels.  Other labels and labels without a text are left out; a null text is empty.  Returns None unless
    both classes have enough text for a dictionary.
    """
    marked = labels.select(F.col(key).alias("key"), F.col(quality).cast("int").alias("good"), F.xxhash64(key).alias("draw")).where("good in (0, 1)")
    totals = {row["good"]: row["count"] for row in marked.groupBy("good").count().collect()}
    one, two = (marked.where(F.col("good") == label).orderBy("draw", "key").limit(rows_per_class) for label in (0, 1))
    # The drawn labels have a bounded number, so they can be broadcast.
    sample = materialize(
        docs.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"))
        .join(F.broadcast(one.unionByName(two)), "key")
        .select("text", "good", (F.pmod("draw", F.lit(3)) > 0).alias("in_dictionary")),
        "labelled-quality-texts",
    )
    gap = F.greatest(F.lit(WINDOW), F.ceil(F.octet_length("text") / WINDOWS_PER_TEXT)).cast("int")
    windows = F.transform(F.sequence(F.lit(0), F.lit(WINDOWS_PER_TEXT - 1)), lambda i: F.substring("text", i * gap + 1, F.lit(WINDOW)))
    seen = sample.where("in_dictionary").select("good", F.explode(windows).alias("window")).where(F.octet_length("window") > 8).toArrow()
    dictionaries = []
    for label in (1, 0):
        texts = seen.filter(pc.equal(seen.column("good"), label)).column("window").to_pylist()
        try:
            dictionaries.append(zstandard.train_dictionary(DICTIONARY_BYTES, sorted(texts)).as_bytes())
        except zstandard.ZstdError:
            return None
    good, bad = dictionaries

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([size_features(value.as_py(), good, bad) for value in batch.column("text")]).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([batch.column("good"), pa.array(sizes[:, 0]), pa.array(sizes[:, 1])], names=["good", "gap", "density"])

    rest = sample.where("not in_dictionary").mapInArrow(measure, "good int, gap double, density double").toPandas()
    if rest["good"].nunique() < 2:
        return None
    share = rest["good"].map(totals) / rest["good"].map(rest["good"].value_counts())
    order = np.lexsort([rest["density"], rest["gap"], rest["good"]])  # so that the order of tasks does not matter
    shares = (share * len(rest) / share.sum()).to_numpy()[order]
    return QualityModel(good, bad, _fit_curve(rest[["gap", "density"]].to_numpy()[order], rest["good"].to_numpy()[order], shares))


def quality_scores(docs: DataFrame, model: QualityModel | None, text: str = "text", score: str = "score") -> DataFrame:
    """Add ``score``, from 0 to 1 and higher for texts more likely good, to all rows and columns.

    An existing column of that name is replaced.  Null and empty texts get the score of a text that neither dictionary
    makes smaller.  Without a model every text scores 0.5.
    """
    if model is None:
        return docs.withColumn(score, F.lit(0.5))
    good, bad, weights = model.good, model.bad, np.array(model.weights)

    @F.arrow_udf("double")
    def rate(texts: pa.Array) -> pa.Array:
        sizes = np.array([size_features(value.as_py() or b"", good, bad) for value in texts]).reshape(-1, 2)
        return pa.array(1 / (1 + np.exp(-np.clip(sizes @ weights[:-1] + weights[-1], -500, 500))))

    return docs.withColumn(score, rate(F.col(text).cast("binary")))
