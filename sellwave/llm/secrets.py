"""Find secrets in text: by their written form, and by a battery of randomness tests.

Passwords and keys in assignments, cloud access keys and long hexadecimal strings are found by
pattern.  Any other long token is tested: its encoding is inferred, and three tests ask whether its
characters could come from writing, numbering or another regular source.  Their p-values are
combined, unless a token is further from random than drawn tokens of its length ever are, and a false discovery rate is kept over all tokens of the corpus, in classes of length,
since short tokens carry less evidence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import erfc, exp, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellwave.llm.arrow import binary_column, list_column, pieces
from sellwave.session import materialize

#: Kinds of spans, in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE
)
_NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
#: Alphabets from small to large: a token's encoding is the first that holds all its characters.
_DIGITS, _UPPER, _LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ENCODINGS = (_DIGITS + "abcdef", _DIGITS + "ABCDEF", _UPPER + "234567", _UPPER + _LOWER + _DIGITS + "+/", _UPPER + _LOWER + _DIGITS + "-_")
#: Chance that two characters of writing agree, the part of neighbours in it that differ in class
#: (lower case, upper case, digit, other), and the serial correlation of numbering and sequences.
AGREE, CHANGE, SERIAL = 0.09, 0.15, 0.5
#: Standard deviations from what drawn tokens give on average, beyond which a token was not drawn.
FARTHEST = 3.5
#: Shortest token that is tested, and the lowest length of each further class.
CLASSES = (20, 32, 48, 96)
#: Decimal places of p to which the corpus-wide counts go; smaller values count as this small.
_PLACES = 30


def _table(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(characters.encode(), np.uint8)] = True
    return table


_TOKEN, _HEX = _table(_UPPER + _LOWER + _DIGITS + "+/-_"), _table(_DIGITS + "abcdef")


def _runs(data: np.ndarray, offsets: np.ndarray, table: np.ndarray, least: int) -> np.ndarray:
    """Starts and ends of all runs of characters of a table that are long enough, within texts."""
    inside = np.concatenate([[False], table[data], [False]])
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    edges = np.unique(edges[inside[edges] & inside[edges + 1]])
    starts, ends = np.sort(np.concatenate([starts, edges])), np.sort(np.concatenate([ends, edges]))
    return np.stack([starts, ends], axis=1)[ends - starts >= least]


def _below(z: float) -> float:
    return max(0.5 * erfc(-z / sqrt(2)), 1e-300)


def _kind(character: str) -> int:
    return 0 if character.islower() else 1 if character.isupper() else 2 if character.isdigit() else 3


def randomness(token: bytes) -> float:
    """A p-value for the hypothesis that a token is written or counted, not drawn at random."""
    text = token.decode("ascii").rstrip("=")
    alphabet = next((a for a in ENCODINGS if set(text) <= set(a)), None)
    if alphabet is None or len(text) < CLASSES[0]:
        return 1.0
    n, k = len(text), len(alphabet)
    codes = np.array([alphabet.index(c) for c in text], dtype=float)
    counts = np.bincount(codes.astype(int), minlength=k)
    uneven = ((counts - n / k) ** 2).sum() * k / n
    excess = n * max(k * AGREE - 1, 1.0)
    uniformity = _below((uneven - (k - 1 + excess)) / sqrt(2 * (k - 1) + 4 * excess))
    kinds = [_kind(c) for c in text]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:], strict=False))
    runs = _below(-(changes - 0.5 - (n - 1) * CHANGE) / sqrt((n - 1) * CHANGE * (1 - CHANGE)))
    spread = codes - codes.mean()
    correlation = abs((spread[1:] * spread[:-1]).sum() / max((spread**2).sum(), 1e-9))
    serial = _below((correlation - SERIAL) * sqrt(n))
    change = 1 - sum((sum(_kind(c) == kind for c in alphabet) / k) ** 2 for kind in range(4))
    distances = (
        (uneven - (k - 1)) / sqrt(2 * (k - 1)),
        ((n - 1) * change - changes) / sqrt((n - 1) * change * (1 - change)),
        correlation * sqrt(n),
    )
    if max(distances) > FARTHEST:
        return 1.0
    half = -sum(map(log, (uniformity, runs, serial)))  # Fisher's method
    return exp(-half) * (1 + half + half * half / 2)


def _written(text: bytes) -> list[tuple[int, int, int]]:
    """Assignments and access keys of a text: start, kind and end in bytes."""
    found = []
    if (b"=" in text or b":" in text) and any(name in text.lower() for name in _NAMES):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if b"AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return found


_SPAN = "struct<start:long,kind:int,end:long,p:double,length_class:int>"


def secret_candidates(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``id``, ``spans`` and ``tested`` of every row.

    Spans are those found by pattern, and tokens apart from them that may have been drawn at random;
    ``tested`` is the number of all tested tokens in each class of length.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            data, offsets = binary_column(batch.column("text"))
            raw = data.tobytes()
            tokens, hexes = _runs(data, offsets, _TOKEN, CLASSES[0]), _runs(data, offsets, _HEX, 24)
            spans, tested = [], np.zeros((batch.num_rows, len(CLASSES)), dtype=np.int64)
            for row, (start, end) in enumerate(zip(offsets, offsets[1:], strict=False)):
                whole = raw[start:end]
                found = _written(whole)
                inside = lambda runs: runs[np.searchsorted(runs[:, 0], start) : np.searchsorted(runs[:, 0], end)] - start
                found += [(int(a), 2, int(b)) for a, b in inside(hexes)]
                fixed = [(a, k, b, 0.0, 0) for a, k, b in found]
                for a, b in inside(tokens):
                    if any(a < y and x < b for x, _, y in found):
                        continue
                    length_class = sum(b - a >= least for least in CLASSES) - 1
                    tested[row, length_class] += 1
                    if (p := randomness(whole[a:b])) < 1:
                        fixed.append((int(a), 3, int(b), p, length_class))
                if fixed and not whole.isascii():
                    before = np.concatenate([[0], np.cumsum((data[start:end] & 0xC0) != 0x80)])
                    fixed = [(int(before[a]), k, int(before[b]), p, c) for a, k, b, p, c in fixed]
                names = ("start", "kind", "end", "p", "length_class")
                spans.append([dict(zip(names, span, strict=True)) for span in sorted(fixed)])
            kind = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("p", pa.float64()), ("length_class", pa.int32())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(spans, pa.list_(kind)), list_column(tested.ravel(), np.full(len(tested), len(CLASSES)))],
                names=["id", "spans", "tested"],
            )

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(scan, f"id {docs.schema[doc_id].dataType.simpleString()}, spans array<{_SPAN}>, tested array<long>")


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", false_rate: float = 0.01) -> DataFrame:
    """The id of every row and its ``spans``: an array of ``kind``, ``start`` and ``end`` in code points.

    Spans found by pattern always stand.  Random tokens stand as far as the share of false ones
    among them is expected to be ``false_rate`` at most, judged over all tokens of the same class of
    length.  A null text is empty.  Repeated rows and null ids come back as they are; other columns are ignored.
    """
    found = materialize(secret_candidates(docs, doc_id, text), "secret-spans")
    totals = found.agg(*(F.sum(F.col("tested")[i]) for i in range(len(CLASSES)))).first()
    places = F.least(F.floor(-F.log10(F.greatest("span.p", F.lit(10.0**-_PLACES)))), F.lit(_PLACES)).cast("int")
    counts = (
        found.select(F.explode("spans").alias("span")).where("span.kind = 3")
        .groupBy(F.col("span.length_class").alias("length_class"), places.alias("places")).count().collect()
    )  # a row for each class and decimal place at most
    limits = {}
    for length_class in {row["length_class"] for row in counts}:
        held = {row["places"]: row["count"] for row in counts if row["length_class"] == length_class}
        passed = [p for p in held if totals[length_class] * 10.0**-p <= false_rate * sum(n for q, n in held.items() if q >= p)]
        limits[length_class] = 10.0 ** -min(passed, default=_PLACES + 1)

    def stands(span: Column) -> Column:
        allowed = F.lit(0.0)
        for length_class, p in limits.items():
            allowed = F.when(span["length_class"] == length_class, p).otherwise(allowed)
        return (span["kind"] < 3) | (span["p"] <= allowed)

    name = lambda span: F.element_at(F.array(*map(F.lit, KINDS)), span["kind"] + 1)
    listed = F.transform(F.filter("spans", stands), lambda s: F.struct(name(s).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.select(F.col("id").alias(doc_id), listed.alias("spans"))
