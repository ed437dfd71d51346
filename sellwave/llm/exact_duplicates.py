"""Exact duplicates: counting quotient filters find repeated fingerprints, full bytes decide.

Each task keeps the 64-bit fingerprints of its rows in a counting quotient filter: the high bits
(the quotient) name a run, the low bits (the remainder) stand sorted in it, with a counter each.
Filters of all tasks merge run by run without loss.  Only texts whose fingerprint has a count
above one are compared, byte for byte; all other texts never enter a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellwave.llm.arrow import binary_column, fixed_rows
from sellwave.llm.prefilter import possibly_in
from sellwave.session import materialize

#: Bits of the quotient, so there are 4096 runs.
QUOTIENT_BITS = 12
#: Fingerprints after which a task hands its filter on and starts a new one.
FILTER_SIZE = 4_000_000
_REMAINDER_BITS = np.uint64(64 - QUOTIENT_BITS)


def normalised(text: Column) -> Column:
    """The text with A-Z as a-z and null as empty; nothing else changes."""
    return F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def fingerprints(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``id``, the SHA-256 ``digest`` of the normalised text, and its first eight bytes as ``fingerprint``."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = b"".join(sha256((x.as_py() or b"").lower()).digest() for x in batch.column("text"))
            rows = np.frombuffer(digests, dtype=np.uint8).reshape(-1, 32)
            heads = np.ascontiguousarray(rows[:, :8]).view(np.int64).ravel()
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), fixed_rows(rows), pa.array(heads)], names=["id", "digest", "fingerprint"]
            )

    return docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("binary").alias("text")).mapInArrow(
        digest, "id long, digest binary, fingerprint long"
    )


def _runs(values: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """A filter of sorted distinct fingerprints as one row per run."""
    quotients = values >> _REMAINDER_BITS
    firsts = np.flatnonzero(np.diff(quotients, prepend=quotients[0] + np.uint64(1))) if len(values) else []
    cut = lambda array: [x.tobytes() for x in np.split(array, firsts[1:])] if len(values) else []
    remainders = values & ((np.uint64(1) << _REMAINDER_BITS) - np.uint64(1))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(quotients[firsts].astype(np.int32) if len(values) else [], pa.int32()),
            pa.array(cut(remainders), pa.binary()),
            pa.array(cut(counts.astype(np.int64)), pa.binary()),
        ],
        names=["quotient", "remainders", "counts"],
    )


def quotient_filters(prints: DataFrame) -> DataFrame:
    """The counting quotient filter of every partition: ``quotient``, ``remainders``, ``counts``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
            size += batch.num_rows
            if size >= FILTER_SIZE:
                yield _runs(*np.unique(np.concatenate(held), return_counts=True))
                held, size = [], 0
        if size:
            yield _runs(*np.unique(np.concatenate(held), return_counts=True))

    return prints.select("fingerprint").mapInArrow(build, "quotient int, remainders binary, counts binary")


def repeated_fingerprints(filters: DataFrame) -> DataFrame:
    """Merge filters run by run and return the ``fingerprint`` values with a count above one."""

    def merge(table: pa.Table) -> pa.Table:
        join = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), dtype=kind)
        remainders, counts = join("remainders", np.uint64), join("counts", np.int64)
        order = np.argsort(remainders, kind="stable")
        remainders, counts = remainders[order], counts[order]
        firsts = np.flatnonzero(np.concatenate([[True], remainders[1:] != remainders[:-1]]))
        repeated = remainders[firsts][np.add.reduceat(counts, firsts) > 1]
        high = np.uint64(table.column("quotient")[0].as_py()) << _REMAINDER_BITS
        return pa.table({"fingerprint": (repeated | high).view(np.int64)})

    return filters.groupBy("quotient").applyInArrow(merge, "fingerprint long")


def exact_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Say for every row which row of its group of equal texts stays.

    Texts are equal if identical after lower-casing A-Z; null counts as empty.  Of equal texts the
    largest id stays.  Returns the id column, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (of the normalised text).  Null ids lose to all others; in a group of null ids
    alone, all rows stay, as do rows that repeat the largest id.  Other columns are ignored.
    """
    prints = materialize(fingerprints(docs, doc_id, text), "fingerprints")
    suspects = prints.join(repeated_fingerprints(quotient_filters(prints)), "fingerprint", "left_semi")
    compared = (
        possibly_in(docs, F.coalesce(F.col(doc_id).cast("long"), F.lit(-1)), suspects, F.coalesce("id", F.lit(-1)))
        .groupBy(normalised(F.col(text)).alias("text"))
        .agg(F.max(F.col(doc_id).cast("long")).alias("keep_id"), F.count("*").alias("group_size"))
        .where(F.col("group_size") > 1)
        .select(F.unhex(F.sha2("text", 256)).alias("digest"), "keep_id", "group_size")
    )
    return (
        prints.join(compared, "digest", "left")
        .select(
            F.col("id").alias(doc_id),
            F.coalesce("keep_id", "id").alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
        .select(doc_id, "keep_id", "group_size", F.col(doc_id).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )
