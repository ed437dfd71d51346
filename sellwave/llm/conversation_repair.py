"""Repair the turn order of conversations with the cheapest edits, by a Viterbi search over chunks side by side.

A conversation is in order if its roles read: perhaps a system turn, then user and assistant in turn, ending with the
assistant.  Rows may be kept (cost 0), given another role (2) or deleted (3), and empty turns may be inserted (2).  Blank and
repeated rows must go, and a row cut off in mid-sentence costs 1 more if it stays.

1. The rows are numbered in order and dealt into chunks of ``CHUNK`` rows, so a conversation of any length is
   spread over many tasks.
2. Each chunk is searched backwards from four speculative cost vectors, one for each state in which the next chunk might
   begin.  If the results differ only by constants, the ranks have converged: what follows does not matter.
3. Fix-up passes go over chunks whose results have not converged and join them with what follows, twice as far each time.
4. With the costs of what follows known, each chunk is traced forwards from every state it might begin in; the states are
   stitched in the same way, and the edits of the right one remain.  At each step the least letter that
   keeps the cost is taken, so the edits read least of all cheapest ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellwave.llm.arrow import list_column
from sellwave.operators.catalog import sequence_numbers
from sellwave.session import materialize

CHUNK = 1024
KEEP, REROLE, DELETE, INSERT, CUT = 0, 2, 3, 2, 1
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: No two states' costs differ by more, as a few edits lead from any state to what any other can do.
APART = 8
#: Costs of ending in each state.
_END = np.array([0, 2 * INSERT, INSERT, 0], dtype=np.int64)
_FAR = 1 << 20
#: Codes of rows: the first letter of the role, or one of these; 4 more if cut off.
_ROLES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_MUST_GO = 8
#: Edits as written for each row: inserted turns, kept, deleted, and rows made user or assistant turns.
EDITS = {"u": "I", "a": "I", "K": "K", "D": "D", "U": "R", "A": "R"}
_SAID, _WHOLE = r"[^\x20\x09-\x0D]", r"[.!?][\x20\x09-\x0D]*\z"


def _next_state(state: np.ndarray) -> np.ndarray:
    """The state after the turn that is due."""
    return np.where(state == USER, ASSISTANT, USER)


def _before(codes: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Costs of all states before a row, for each lane, from the costs after it."""
    role, cut = codes & 3, np.where(codes & 4, CUT, 0)
    must_go = codes == _MUST_GO
    costs = after + DELETE
    for state in range(4):
        due = ASSISTANT if state == USER else USER
        stay = after[:, due] + np.where(role == due, KEEP, REROLE)
        if state == START:
            stay = np.minimum(stay, np.where(role == SYSTEM, after[:, SYSTEM] + KEEP, _FAR))
        costs[:, state] = np.where(must_go, costs[:, state], np.minimum(costs[:, state], stay + cut))
    user, assistant = costs[:, USER].copy(), costs[:, ASSISTANT].copy()
    costs[:, USER] = np.minimum(user, assistant + INSERT)
    costs[:, ASSISTANT] = np.minimum(assistant, user + INSERT)
    costs[:, :2] = np.minimum(costs[:, :2], costs[:, USER, None] + INSERT)
    return costs


def _lanes(codes: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Chunks as rows of one matrix, aligned at their ends, and their lengths."""
    lengths = np.array([len(code) for code in codes], dtype=np.int64)
    width = int(lengths.max(initial=0))
    return np.frombuffer(b"".join(code.rjust(width, b"\xff") for code in codes), np.uint8).reshape(len(codes), width).astype(np.int64), lengths


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of similar lengths together, few enough that their matrix stays small."""
    for batch in batches:
        lengths = pc.binary_length(batch.column("codes")).to_numpy()
        order = np.argsort(lengths, kind="stable")
        while len(order):
            size = 1
            while size < len(order) and 2 * size * lengths[order[min(2 * size, len(order)) - 1]] <= 1 << 18:
                size *= 2
            yield batch.take(pa.array(order[:size]))
            order = order[size:]


def search_backwards(codes: list[bytes], last: np.ndarray) -> np.ndarray:
    """Costs before each chunk, for four speculative vectors after it: ``[chunk, vector, state]``.

    The last chunk of a conversation starts from the costs of ending there, four times.
    """
    table, lengths = _lanes(codes)
    guesses = np.where(np.eye(4, dtype=bool), 0, APART)
    costs = np.where(last[:, None, None], _END, guesses).astype(np.int64)
    for place in range(table.shape[1] - 1, -1, -1):
        lanes = np.flatnonzero(lengths >= table.shape[1] - place)
        costs[lanes] = _before(np.repeat(table[lanes, place], 4), costs[lanes].reshape(-1, 4)).reshape(-1, 4, 4)
    return costs


def trace_forwards(codes: list[bytes], heads: np.ndarray, last: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, list[list[list[str]]]]:
    """For each chunk and each state it might begin in: the state after it, and the edits of every row.

    The first chunk of a conversation (``heads``) begins with nothing said, so only that state is followed there.
    """
    table, lengths = _lanes(codes)
    width = table.shape[1]
    costs = np.zeros((width + 1, len(codes), 4), dtype=np.int64)
    costs[width] = after
    for place in range(width - 1, -1, -1):
        lanes = np.flatnonzero(lengths >= width - place)
        costs[place, lanes] = _before(table[lanes, place], costs[place + 1, lanes])
    states = np.tile(np.arange(4), (len(codes), 1))
    edits = [[[""] * int(length) for _ in range(1 if head else 4)] for length, head in zip(lengths, heads, strict=True)]

    def note(lanes: np.ndarray, begun: np.ndarray, place: int, letters: np.ndarray) -> None:
        for lane, start, letter in zip(lanes.tolist(), begun.tolist(), letters.tolist(), strict=True):
            edits[lane][start][place - width] += letter

    for place in range(width):
        lanes, begun = (x.ravel() for x in np.meshgrid(np.flatnonzero(lengths >= width - place), np.arange(4), indexing="ij"))
        followed = (begun == START) | ~heads[lanes]
        lanes, begun = lanes[followed], begun[followed]
        while len(lanes):
            state, code = states[lanes, begun], table[lanes, place]
            cost, then = costs[place, lanes, state], costs[place + 1, lanes]
            at = np.arange(len(lanes))
            due = _next_state(state)
            delete = then[at, state] + DELETE == cost
            insert = ~delete & (costs[place, lanes, due] + INSERT == cost)
            cut = np.where(code & 4, CUT, 0)
            role = code & 3
            system = (role == SYSTEM) & (state == START) & (then[:, SYSTEM] + KEEP + cut == cost)
            keep = system | ((role == due) & (then[at, due] + KEEP + cut == cost))
            letters = np.where(due == USER, "U", "A")
            letters = np.where(keep, "K", letters)
            letters = np.where(insert, np.where(due == USER, "u", "a"), letters)
            letters = np.where(delete, "D", letters)
            note(lanes, begun, place, letters)
            states[lanes, begun] = np.where(delete, state, np.where(system & ~insert, SYSTEM, due))
            lanes, begun = lanes[insert], begun[insert]
    # A conversation that would end on a user turn gets the answer inserted after its last row.
    for lane in np.flatnonzero(last):
        for begun in range(len(edits[lane])):
            while _END[states[lane, begun]] and lengths[lane]:
                due = int(_next_state(states[lane, begun]))
                edits[lane][begun][-1] += "u" if due == USER else "a"
                states[lane, begun] = due
    states[heads] = states[heads, :1]
    return states, edits


def _stitched(pieces: DataFrame, column: str, step: int, joined: Callable[[Column, Column], Column], settled: Callable[[Column], Column]) -> DataFrame:
    """Join each piece's ``column`` with its neighbours' in passes, twice as far each time, until all are settled."""
    while True:
        pieces = materialize(pieces.withColumn("settled", settled(F.col(column))), "conversation-pieces")
        if pieces.where("not settled").isEmpty():
            return pieces
        other = pieces.select("conversation", (F.col("chunk") - step).alias("chunk"), F.col(column).alias("other"))
        open_pieces = pieces.where("not settled").join(other, ["conversation", "chunk"]).withColumn(column, joined(F.col(column), F.col("other")))
        pieces = pieces.where("settled").unionByName(open_pieces.drop("other"))
        step *= 2


def _cost_product(here: Column, following: Column) -> Column:
    """Costs before this piece for every guess about what comes after the following one."""
    after = lambda guess, state: F.get(following, (guess * 4 + state).cast("int"))
    way = lambda guess, before: F.array_min(
        F.transform(F.sequence(F.lit(0), F.lit(3)), lambda state: after(guess, state) + F.get(here, (state * 4 + before).cast("int")))
    )
    return F.transform(F.sequence(F.lit(0), F.lit(15)), lambda i: way(F.floor(i / 4), i % 4))


def _ranks_agree(costs: Column) -> Column:
    """Whether the four vectors differ only by constants."""
    return F.forall(F.sequence(F.lit(0), F.lit(15)), lambda i: F.get(costs, i) - F.get(costs, i % 4) == F.get(costs, (i - i % 4).cast("int")) - F.get(costs, F.lit(0)))


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Number all rows in order: by conversation and turn, nulls first, then by role and text.

    Returns ``conversation``, ``turn``, ``role``, ``text`` and ``n``; a null role or text becomes one space.
    """
    role, text = (F.coalesce(column, F.lit(" ")) for column in ("role", "text"))
    # Only the start of a text takes part in dealing out the rows; a digest tells the others apart.
    rows = turns.select(
        F.col("conv_id").alias("conversation"), "turn", role.alias("role"), text.alias("text"), F.substring(text, 1, 64).alias("start"),
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("digest"),
    )
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return sequence_numbers(rows, ["conversation", "turn", "role", "start", "digest"], "n", parts).drop("start")


def turn_faults(rows: DataFrame) -> DataFrame:
    """The first ``fault`` of each numbered row: ``blank``, ``duplicate``, ``truncated`` or null."""
    firsts = rows.groupBy("conversation", "digest").agg(F.min("n").alias("n")).select("n", F.lit(True).alias("first"))
    seen = rows.select(
        "n", "conversation", F.substring("role", 1, 1).alias("initial"),
        F.rlike("text", F.lit(_SAID)).alias("said"), F.rlike("text", F.lit(_WHOLE)).alias("whole"),
    )
    fault = F.when(~F.col("said"), "blank").when(F.col("first").isNull(), "duplicate").when(~F.col("whole"), "truncated")
    return materialize(seen.join(firsts, "n", "left").select("n", "conversation", "initial", fault.alias("fault")), "turn-faults")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Every row with its fault and the edits that put its conversation in order at the least cost.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  Returns the rows of
    :func:`numbered_turns` with ``fault`` and ``edits``: a letter for each edit at this row, in order.  ``u`` and ``a`` are empty
    user and assistant turns inserted there, ``K`` keeps the row, ``D`` deletes it, and ``U`` and ``A`` make it a user or assistant
    turn.  Of equally cheap edits those come out that read least when written as in ``EDITS``.  Repeated rows are
    duplicates and go; rows with a null id are one conversation; an empty table stays empty.
    """
    rows = numbered_turns(turns)
    faults = turn_faults(rows)
    code = F.lit(0)
    for letter, state in _ROLES.items():
        code = F.when(F.col("initial") == letter, state).otherwise(code)
    code = F.when(F.col("fault").isin("blank", "duplicate"), _MUST_GO).otherwise(code + F.when(F.col("fault") == "truncated", 4).otherwise(0))
    # A null id is told apart from all others by a prefix, so that joins find it.
    conversation = F.coalesce(F.concat(F.lit("="), F.col("conversation").cast("string")), F.lit("null"))
    coded = faults.select(conversation.alias("conversation"), F.floor(F.col("n") / CHUNK).alias("chunk"), "n", F.char(code + 48).alias("code"))
    chunks = coded.groupBy("conversation", "chunk").agg(
        F.min("n").alias("first"), F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("n", "code"))), lambda row: row["code"]), "").alias("codes")
    )
    ends = coded.groupBy("conversation").agg(F.min("chunk").alias("head"), F.max("chunk").alias("tail"))
    chunks = materialize(chunks.join(ends, "conversation"), "conversation-chunks")
    read = lambda batch: [bytes(byte - 48 for byte in code.encode()) for code in batch.column("codes").to_pylist()]

    def backwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _groups(batches):
            costs = search_backwards(read(batch), batch.column("last").to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays(
                [batch.column("conversation"), batch.column("chunk"), list_column(costs.ravel(), np.full(len(costs), 16))], names=["conversation", "chunk", "costs"]
            )

    # Only what follows another chunk must be known beforehand, so most conversations need no search here.
    later = chunks.where("chunk > head").select("conversation", "chunk", "codes", (F.col("chunk") == F.col("tail")).alias("last"))
    costs = _stitched(later.mapInArrow(backwards, "conversation string, chunk long, costs array<long>"), "costs", 1, _cost_product, _ranks_agree)
    after = costs.select("conversation", (F.col("chunk") - 1).alias("chunk"), F.slice("costs", 1, 4).alias("after"))

    def forwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _groups(batches):
            then = batch.column("after").to_pylist()
            last = np.array([costs is None for costs in then])
            heads = batch.column("starts").to_numpy(zero_copy_only=False)
            states, edits = trace_forwards(read(batch), heads, last, np.array([_END if costs is None else costs for costs in then]).reshape(-1, 4))
            yield pa.RecordBatch.from_arrays(
                [batch.column("conversation"), batch.column("chunk"), batch.column("first"), list_column(states.ravel(), np.full(len(states), 4)), pa.array(edits, pa.list_(pa.list_(pa.string())))],
                names=["conversation", "chunk", "first", "states", "ways"],
            )

    traced = materialize(
        chunks.join(after, ["conversation", "chunk"], "left")
        .select("conversation", "chunk", "first", "codes", "after", (F.col("chunk") == F.col("head")).alias("starts"))
        .mapInArrow(forwards, "conversation string, chunk long, first long, states array<long>, ways array<array<string>>"),
        "traced-chunks",
    )
    longer = chunks.where("head < tail").select("conversation", "chunk")
    state_after = _stitched(
        traced.join(longer, ["conversation", "chunk"], "left_semi").select("conversation", "chunk", "states"), "states", -1,
        lambda here, before: F.transform(before, lambda state: F.get(here, state.cast("int"))),
        lambda states: F.size(F.array_distinct(states)) == 1,
    )
    begun = state_after.select("conversation", (F.col("chunk") + 1).alias("chunk"), F.get("states", F.lit(0)).cast("int").alias("begun"))
    edits = (
        traced.join(begun, ["conversation", "chunk"], "left")
        .select("first", F.posexplode(F.get("ways", F.coalesce("begun", F.lit(0)))).alias("place", "edits"))
        .select((F.col("first") + F.col("place")).alias("n"), "edits")
    )
    return rows.drop("digest").join(faults.select("n", "fault").join(edits, "n"), "n")
