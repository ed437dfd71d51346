"""Periodic runs of words in texts, found through string synchronising sets.

A run is a stretch of words that repeats a shorter one at least four times in a row and that no neighbouring
word extends.  A text is searched at dyadic scales for periods from ``scale`` to ``2 * scale - 1`` words:

1. Every position has a hash of its next eight words.  A position is selected if the least hash of the next
   ``scale`` positions stands at either end of them.  That depends on the next ``2 * scale`` words alone, so equal
   passages have the same positions selected, and every stretch that does not repeat itself has one.
2. A selected position and the next one followed by the same ``2 * scale`` words propose their distance as a period.
   Inside a run they are exactly one period apart.
3. The proposed stretch is extended word by word as far as the period holds.

Positions whose eight words repeat one or two words are never selected, as whole regions of them would be.  Periods of
less than eight words are found separately, by comparing each text with itself shifted by so many words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellwave.llm.arrow import pieces
from sellwave.llm.shingles import mix

#: How often a run repeats its period at least, and how many words it has at least.
REPEATS, LEAST_WORDS = 4, 6
#: Words that a position's hash covers, and the smallest scale; shorter periods are found directly.
HASHED = 8
_TOP = np.uint64((1 << 64) - 1)
_NEXT = np.uint64(0x9E3779B97F4A7C15)


def _joined(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of stretches twice as long, from those of ``size`` words; fewer, as the last ones do not fit."""
    return mix(hashes[:-size] * _NEXT + mix(hashes[size:]))


def _stretches(equal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the unbroken stretches of true values start and end."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], equal, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def _same_ahead(words: np.ndarray, one: np.ndarray, two: np.ndarray, step: int, block: int) -> np.ndarray:
    """How many words from ``one`` and ``two`` on are equal, going forwards (``step`` 1) or backwards (-1)."""
    length = np.zeros(len(one), dtype=np.int64)
    going = np.arange(len(one))
    while len(going):
        ahead = length[going, None] + np.arange(block)
        # Beyond either end stand marks that equal nothing, so clipped places never match for long.
        a = np.clip(one[going, None] + step * ahead, 0, len(words) - 1)
        b = np.clip(two[going, None] + step * ahead, 0, len(words) - 1)
        differs = (words[a] != words[b]) | (words[a] < 0) | (words[b] < 0)
        stop = differs.any(axis=1)
        length[going] += np.where(stop, differs.argmax(axis=1), block)
        going = going[~stop]
    return length


def _long_runs(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """Stretches ``start, end, period`` with periods of ``HASHED`` words or more, for each scale."""
    found = []
    hashes = mix(words.astype(np.uint64) + _NEXT)
    for size in (1, 2, 4):
        hashes = _joined(hashes, size)
    # Stretches over the end of a text never repeat, as each text ends with another mark.
    texts = np.cumsum(words < 0)
    short = words[2:] == words[:-2]
    near = np.concatenate([[0], np.cumsum(short)])
    repeats = near[HASHED - 2 :][: len(hashes)] - near[: len(hashes)] == HASHED - 2
    keys = np.where(repeats, _TOP, hashes)
    least, scale = keys, 1
    while scale < HASHED:
        least, scale = np.minimum(least[:-scale], least[scale:]), 2 * scale
    while REPEATS * scale < longest and len(hashes) > scale:
        hashes = _joined(hashes, scale)  # now of 2 * scale words
        size = min(len(hashes), len(least) - 1)
        smallest = np.minimum(least[:size], keys[scale : scale + size])
        chosen = np.flatnonzero(((keys[:size] == smallest) | (keys[scale : scale + size] == smallest)) & (smallest < _TOP))
        order = chosen[np.argsort(hashes[chosen], kind="stable")]
        gap = order[1:] - order[:-1]
        pair = (hashes[order[1:]] == hashes[order[:-1]]) & (texts[order[1:]] == texts[order[:-1]]) & (gap >= scale) & (gap < 2 * scale)
        begin, period = order[:-1][pair], gap[pair]
        by_period = np.lexsort([begin, period])
        begin, period = begin[by_period], period[by_period]
        # Proposals of one period that touch belong to one stretch.
        fresh = np.ones(len(begin), dtype=bool)
        fresh[1:] = (period[1:] != period[:-1]) | (begin[1:] > begin[:-1] + 2 * scale)
        last = np.append(fresh[1:], True)[: len(begin)]
        begin, end, period = begin[fresh], begin[last] + 2 * scale, period[fresh]
        begin = begin - _same_ahead(words, begin - 1, begin - 1 + period, -1, min(scale, 64))
        end = end + period + _same_ahead(words, end, end + period, 1, min(scale, 64))
        found.append(np.column_stack([begin, end, period]))
        least, scale = np.minimum(least[:-scale], least[scale:]), 2 * scale
    return found


def periodic_runs(words: np.ndarray) -> np.ndarray:
    """All runs as rows ``start, length, period``, sorted by start and period.

    ``words`` holds numbers for words; equal words have equal numbers.  Negative numbers part texts from each other and
    must stand at both ends.
    """
    found = []
    for period in range(1, HASHED):
        starts, ends = _stretches((words[period:] == words[:-period]) & (words[:-period] >= 0))
        found.append(np.column_stack([starts, ends + period, np.full(len(starts), period)]))
    longest = int(np.diff(np.flatnonzero(words < 0)).max(initial=0))  # one more than the words of the longest text
    if REPEATS * HASHED < longest:
        found += _long_runs(words, longest)
    runs = np.concatenate(found)
    runs[:, 1] -= runs[:, 0]
    runs = runs[runs[:, 1] >= np.maximum(LEAST_WORDS, REPEATS * runs[:, 2])]
    # The same stretch under a multiple of its period comes later in this order.
    runs = runs[np.lexsort([runs[:, 2], runs[:, 1], runs[:, 0]])]
    again = np.zeros(len(runs), dtype=bool)
    again[1:] = (runs[1:, :2] == runs[:-1, :2]).all(axis=1)
    runs = runs[~again]
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def _numbered(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """All words as numbers with a mark of its own before, between and after texts, and where each text starts."""
    codes: dict[bytes, int] = {}
    counts = np.array([len(words) for words in texts], dtype=np.int64)
    starts = np.cumsum(counts + 1) - counts
    numbers = -np.arange(1, counts.sum() + len(counts) + 2, dtype=np.int64)
    for start, words in zip(starts.tolist(), texts, strict=True):
        numbers[start : start + len(words)] = [codes.setdefault(word, len(codes)) for word in words]
    return numbers, starts


def find_periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The periodic runs of every row's whole text, and the text with each run cut down to its first period.

    Words are runs of characters other than ASCII white space.  Returns the id column, ``n_words``, ``runs`` (an array of
    ``start``, ``length`` and ``period`` in words, by start and period) and ``collapsed``, the kept words joined by single
    spaces.  A null, empty or blank text has no words and no runs.  Repeated rows and null ids come back as they are;
    other columns are ignored.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            texts = [(value or b"").split() for value in batch.column("text").to_pylist()]
            numbers, starts = _numbered(texts)
            runs = periodic_runs(numbers)
            owner = np.searchsorted(starts, runs[:, 0], "right") - 1
            rows, collapsed = [[] for _ in texts], [b" ".join(words) for words in texts]
            for row, (start, length, period) in zip(owner.tolist(), runs.tolist(), strict=True):
                rows[row].append({"start": start - int(starts[row]), "length": length, "period": period})
            for row in set(owner.tolist()):
                keep = np.ones(len(texts[row]), dtype=bool)
                for run in rows[row]:
                    keep[run["start"] + run["period"] : run["start"] + run["length"]] = False
                collapsed[row] = b" ".join([texts[row][place] for place in np.flatnonzero(keep).tolist()])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array([len(words) for words in texts], pa.int64()),
                    pa.array(rows, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
                    pa.array(collapsed, pa.binary()).cast(pa.string()),
                ],
                names=["id", "n_words", "runs", "collapsed"],
            )

    kind = docs.schema[doc_id].dataType.simpleString()
    return (
        docs.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text"))
        .mapInArrow(search, f"id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
        .withColumnRenamed("id", doc_id)
    )
