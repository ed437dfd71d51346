"""Exact top-k inner products over an impact-ordered index, score at a time.

Vectors are packed into blocks.  In a block's index every component is a posting, and postings
are grouped into segments by the size of their value, their quantised impact.  A block of
queries adds up the segments from the highest impact down.  What the segments not yet read could
still add is bounded by the norms of those remainders, so processing stops once this proves that
few vectors can be among the best; these are scored again exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sellwave.llm.arrow import binary_column
from sellwave.session import materialize

#: Vectors and queries in a block.
BLOCK_VECTORS, BLOCK_QUERIES = 4096, 256
#: Part of the largest value at which each segment but the last ends.
IMPACT_STEPS = (0.5, 0.25, 0.125)


def quantised(vector: Column, scale: int) -> Column:
    """Every component as ``floor(scale * x)``, or null for a vector that is null or holds null, NaN or infinity."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.when(~F.exists(vector, bad), whole)


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Pack ``id`` and ``vector`` into rows of ``ids``, ``matrix`` and ``rows``; shorter vectors end in zeros."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                lengths = part.column("vector").value_lengths().to_numpy(zero_copy_only=False)
                matrix = np.zeros((len(lengths), max(1, lengths.max())), dtype=np.int64)
                matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = part.column("vector").flatten().to_numpy()
                ids = part.column("id").to_numpy().astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids.tobytes()]), pa.array([matrix.tobytes()]), pa.array([len(ids)], pa.int32())],
                    names=["ids", "matrix", "rows"],
                )

    return vectors.select("id", "vector").mapInArrow(pack, "ids binary, matrix binary, rows int")


class ImpactIndex:
    """The postings of a block of vectors, dimension by dimension, in segments of falling impact."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        sizes = np.abs(vectors)
        top = sizes.max(initial=0)
        bounds = [np.inf, *(max(1.0, top * step) for step in IMPACT_STEPS), 0.5]
        self.segments = []
        for high, low in zip(bounds, bounds[1:], strict=False):
            rows = [np.flatnonzero((column < high) & (column >= low)) for column in sizes.T]
            remainder = np.where(sizes < low, vectors, 0).astype(float)
            self.segments.append((rows, np.sqrt((remainder**2).sum(axis=1))))

    def best(self, queries: np.ndarray, own: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query the ids and exact scores of its k best vectors, the query's own id left out."""
        shown = queries.T.astype(float)
        scores = np.zeros((len(self.ids), len(queries)))
        norms = np.sqrt((shown**2).sum(axis=0)) * (1 + 1e-9)
        k_th = min(k + 1, len(self.ids))  # one more, as the query itself may be among them
        possible = np.ones(scores.shape, dtype=bool)
        for rows, remainders in self.segments:
            for dimension, postings in enumerate(rows):
                if len(postings):
                    scores[postings] += np.outer(self.vectors[postings, dimension], shown[dimension])
            slack = np.outer(remainders, norms) + 1e-6
            least = np.partition(scores - slack, len(self.ids) - k_th, axis=0)[len(self.ids) - k_th]
            possible = scores + slack >= least
            if possible.sum() <= 4 * k_th * len(queries):
                break
        found = []
        for query in range(len(queries)):
            rows = np.flatnonzero(possible[:, query] & (self.ids != own[query]))
            exact = self.vectors[rows] @ queries[query]
            order = np.lexsort((self.ids[rows], -exact))[:k]
            found.append((self.ids[rows[order]], exact[order]))
        return found


def top_inner_products(vectors: DataFrame, vec_id: str, vector: Column, is_query: Column, k: int) -> DataFrame:
    """The k rows with the highest inner product for every query row: ``query_id, rank, vec_id, score``.

    ``vector`` is an array of integers.  All rows but the query's own id are candidates; equal
    scores go to the smaller id.  Fewer rows come back where there are fewer candidates.  Rows
    with a null id or vector take no part; a shorter vector counts as ending in zeros; rows that
    repeat an id are searched once each.  Sums are 64-bit and must not overflow.
    """
    rows = materialize(
        vectors.select(F.col(vec_id).cast("long").alias("id"), vector.alias("vector"), is_query.alias("is_query"))
        .where(F.col("id").isNotNull() & F.col("vector").isNotNull()),
        "vectors",
    )
    stored = _blocks(rows, BLOCK_VECTORS)
    asked = _blocks(rows.where("is_query"), BLOCK_QUERIES).select(*(F.col(c).alias(f"query_{c}") for c in ("ids", "matrix", "rows")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, index = None, None
        for batch in batches:
            for row in range(batch.num_rows):
                ids, matrix, query_ids, queries = (batch.column(c)[row].as_py() for c in ("ids", "matrix", "query_ids", "query_matrix"))
                if held != ids:
                    numbers = np.frombuffer(ids, dtype=np.int64)
                    held, index = ids, ImpactIndex(numbers, np.frombuffer(matrix, dtype=np.int64).reshape(len(numbers), -1))
                own = np.frombuffer(query_ids, dtype=np.int64)
                asked_for = np.frombuffer(queries, dtype=np.int64).reshape(len(own), -1)
                width = index.vectors.shape[1]
                shown = np.zeros((len(own), width), dtype=np.int64)
                shown[:, : asked_for.shape[1]] = asked_for[:, :width]
                found = index.best(shown, own, k)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(own, [len(x) for x, _ in found])),
                        pa.array(np.concatenate([x for x, _ in found])),
                        pa.array(np.concatenate([x for _, x in found])),
                    ],
                    names=["query_id", "vec_id", "score"],
                )

    # Every block of queries meets every block of vectors, which is the search that was asked for.
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (
        stored.crossJoin(asked)
        .mapInArrow(search, "query_id long, vec_id long, score long")
        .withColumn("rank", ranked)
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
