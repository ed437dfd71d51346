"""Format conversations for training with a chat template, and read formatted ones back.

A turn becomes ``<|im_start|>role``, a line end, its text and ``<|im_end|>`` with a line end.
Wherever a role or text holds ``<`` and ``|`` with any number of backslashes between them, one more
backslash is put in, so no text can pass for a control string and the text can be read back.
Line ends in a role are written as ``<n|``; in roles the rule covers an ``n`` after the backslashes too, which keeps them apart.

All turns of a batch are assembled at once: the lengths of all segments give their offsets in the
output, and numpy scatters headers and contents into one buffer that Arrow uses as it is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellwave.llm.arrow import binary_column, pieces

START, END = "<|im_start|>", "<|im_end|>\n"
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escaped(texts: pa.Array) -> pa.Array:
    """Put one more backslash into everything that looks like the start of a control string."""
    return pc.replace_substring_regex(texts.fill_null(""), r"<(\\*)\|", r"<\\\1|")


def unescaped(text: str) -> str:
    """Undo :func:`escaped` for one text."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def scatter(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Interleave columns of segments: the joined bytes, and the start of each segment, row by row."""
    lengths = np.stack([np.diff(offsets) for _, offsets in parts], axis=1)
    starts = np.cumsum(lengths.ravel()) - lengths.ravel()
    starts = starts.reshape(lengths.shape)
    out = np.empty(int(lengths.sum()), dtype=np.uint8)
    for column, (data, offsets) in enumerate(parts):
        out[np.repeat(starts[:, column] - offsets[:-1], lengths[:, column]) + np.arange(len(data))] = data
    return out, starts


def _constant(text: str, rows: int) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    return np.tile(data, rows), np.arange(rows + 1) * len(data)


def format_turns(roles: pa.Array, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Every turn formatted, and where its text starts and ends in it, in code points."""
    roles = pc.replace_substring(pc.replace_substring_regex(roles.fill_null(""), r"<(\\*n?)\|", r"<\\\1|"), "\n", "<n|")
    texts = escaped(texts)
    rows = len(texts)
    parts = [_constant(START, rows), binary_column(roles), _constant("\n", rows), binary_column(texts), _constant(END, rows)]
    data, starts = scatter(parts)
    offsets = np.concatenate([starts[:, 0], [len(data)]]).astype(np.int64)
    formatted = pa.Array.from_buffers(pa.large_string(), rows, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    first = pc.utf8_length(roles).to_numpy().astype(np.int64) + len(START) + 1
    return formatted, first, first + pc.utf8_length(texts).to_numpy()


def format_conversations(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: its id, ``formatted`` text, and ``loss_starts`` and ``loss_ends``.

    The loss mask covers the text of assistant turns, as ranges of code points of ``formatted``
    with the end exclusive.  Turns follow each other by number, null first; equal numbers by role and text, so
    repeated rows stay as repeated turns.  A null role or text is empty.  Rows with a null id form
    one conversation.  Other columns are ignored.

    Turns are formatted where they lie; only then are the turns of a conversation brought together.
    """

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            formatted, first, last = format_turns(batch.column("role"), batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("turn"), batch.column("role"), formatted.cast(pa.string()), pa.array(first), pa.array(last)],
                names=["id", "turn", "role", "piece", "first", "last"],
            )

    formatted = turns.select(
        F.col(conv_id).alias("id"), F.col(turn).cast("long").alias("turn"),
        F.col(role).alias("role"), F.col(text).alias("text"),
    ).mapInArrow(assemble, turns.select(F.col(conv_id).alias("id")).schema.add("turn", "long").add("role", "string").add("piece", "string").add("first", "long").add("last", "long"))
    # A conversation is one value in the end, so its turns have to meet in one row.
    whole = formatted.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "piece", "first", "last"))).alias("turns"))
    lengths = F.transform("turns", lambda t: F.length(t["piece"]).cast("long"))
    before = F.aggregate(
        lengths, F.array(F.lit(0).cast("long")), lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n))
    )
    placed = F.zip_with("turns", F.slice(before, 1, F.size("turns")), lambda t, at: F.struct(
        t["role"].alias("role"), (t["first"] + at).alias("first"), (t["last"] + at).alias("last")))
    masked = F.filter(placed, lambda t: t["role"] == "assistant")
    return whole.select(
        F.col("id").alias(conv_id),
        F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("formatted"),
        masked["first"].alias("loss_starts"),
        masked["last"].alias("loss_ends"),
    )


def parsed_turns(formatted: str) -> list[tuple[str, str]]:
    """The role and text of every turn of a formatted conversation."""
    role_name = lambda role: re.sub(r"<\\(\\*n?)\|", r"<\1|", role.replace("<n|", "\n"))
    return [(role_name(role), unescaped(text)) for role, text in _TURN.findall(formatted)]
