"""Mix sources to target weights: how often each document is repeated, left out or taken once.

A document's expected number of copies is its source's target over its source's size.  The whole
part is certain.  The fractions become 0 or 1 by pivotal rounding: fractions meet in pairs, and
mass moves at random from one side to the other until one is decided.  Blocks of documents are
rounded side by side, and the one fraction that a block may leave goes on to the next level of a
reduction tree.  So a source's total stays near its target, and every document keeps its expectation.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellwave.operators.catalog import sequence_numbers
from sellwave.session import materialize

#: Documents that one task rounds at once, on average, and undecided ones that meet in the next level.
BLOCK_ROWS, FAN_IN = 20_000, 1_000


def source_targets(sizes: DataFrame, weights: Sequence[float], percent: int, most: int) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Sources in code point order, null last, take the weights in turn and share ``percent`` of all
    sizes by them.  A target stops at ``most`` times its source's size; what is left over is
    shared again among the others until no target is above.  All steps are aggregates.
    """
    ranked = sequence_numbers(sizes.withColumn("_last", F.col("source").isNull()), ["_last", "source"], "_rank")
    turn = F.pmod(F.col("_rank") - 1, F.lit(len(weights))).cast("int")
    weighted = materialize(
        ranked.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1)), "source-weights"
    )
    limit = F.col("source_size") * F.lit(float(most))
    wanted = (weighted.agg(F.sum("source_size")).first()[0] or 0) * percent / 100
    rate, capped = 0.0, -1
    while True:
        full = limit <= F.col("weight") * rate
        held, free, count = weighted.agg(
            F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight"))), F.count(F.when(full, 1))
        ).first()
        if count == capped or not free:
            break
        rate, capped = max(0.0, wanted - (held or 0.0)) / free, count
    return weighted.select("source", "source_size", F.least(limit, F.col("weight") * rate).alias("target"))


def _rounded(group: pd.DataFrame, seed: int) -> pd.DataFrame:
    """Decide all fractions of a group but one at most: ``chance`` becomes 0 or 1.

    The largest document comes first.  Its partner is everything still open, taken together: words
    move at random from one side to the other, in proportion to each side's sizes, until one side
    is integral.  So the expected words of the group never change, and what is open at the end is small.
    """
    group = group.sort_values(["size", "id", "row"], ascending=False, kind="stable", ignore_index=True)
    chance, sizes = group["chance"].to_numpy(copy=True), group["size"].to_numpy().astype(float)
    mixed = (group["row"].to_numpy().view(np.uint64) ^ np.uint64(seed)) * np.uint64(0x9E3779B97F4A7C15)
    draws = ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(11)).astype(float) / 2.0**53
    undecided = (chance > 0) & (chance < 1)
    weightless = undecided & (sizes == 0)
    chance[weightless] = draws[weightless] < chance[weightless]
    rows = np.flatnonzero(undecided & ~weightless)
    room = np.append(np.cumsum(sizes[rows][::-1])[::-1], 0.0)  # sizes from each row on
    mass = np.append(np.cumsum((sizes * chance)[rows][::-1])[::-1], 0.0)
    # The open chances of later rows are factor * chance + shift by now.
    factor, shift = 1.0, 0.0
    for place, row in enumerate(rows):
        size, now = sizes[row], min(1.0, max(0.0, factor * chance[row] + shift))
        held = factor * mass[place + 1] + shift * room[place + 1]
        free = room[place + 1] - held
        up, down = min(1 - now, max(held, 0.0) / size), min(now, max(free, 0.0) / size)
        if place + 1 == len(rows) or up + down <= 0:
            chance[row] = now
            continue
        if draws[row] * (up + down) < down:
            now, keep = now + up, 1 - up * size / held if held > 0 else 1.0
            factor, shift = factor * keep, shift * keep
        else:
            now, keep = now - down, 1 - down * size / free if free > 0 else 1.0
            factor, shift = factor * keep, shift * keep + 1 - keep
        chance[row] = now
    near = np.rint(chance)
    group["chance"] = np.where(np.abs(chance - near) < 1e-9, near, chance)
    return group


def mixture_copies(
    docs: DataFrame, doc_id: str, source: str, size: Column, weights: Sequence[float], percent: int = 150, most: int = 2, seed: int = 1
) -> DataFrame:
    """How many copies of every document the mix takes.

    Returns the id column, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` (0 to
    ``most``), one row per input row.  The draw depends on ids, sizes and the seed alone, so a
    rerun agrees.  Null sources are one source; null ids and repeated rows are rounded like
    others.  Documents of size 0 take part in the draw but add nothing.  A source of size 0 has a
    target of 0, and none of its documents is taken.
    """
    # Rows that agree in everything get numbers of their own, so that all of them can be told apart.
    rows = docs.select(
        F.col(doc_id).cast("long").alias("id"), F.col(source).alias("source"), size.cast("long").alias("size")
    ).groupBy("id", "source", "size").agg(F.count("*").cast("int").alias("times"))
    rows = materialize(
        rows.select("*", F.explode(F.sequence(F.lit(1), "times")).alias("time")).select(
            "id", "source", "size", F.xxhash64("id", "source", "size", "time").alias("row")
        ),
        "mixture-rows",
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    targets = source_targets(sizes, weights, percent, most)
    shares = materialize(
        sizes.join(targets.select(F.col("source").alias("_source"), "target"), F.col("source").eqNullSafe(F.col("_source")))
        .select("source", "source_size", "target", F.ceil(F.col("documents") / BLOCK_ROWS).alias("blocks")),
        "source-shares",
    ).withColumnRenamed("source", "_source")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    drawn = rows.join(shares, F.col("source").eqNullSafe(F.col("_source"))).select(
        "id", "source", "size", "row", "source_size", "target",
        F.floor(expected).cast("int").alias("sure"),
        (expected - F.floor(expected)).alias("chance"),
        F.pmod("row", "blocks").alias("block"),
    )
    schema = "id long, source string, size long, row long, source_size long, target double, sure int, chance double, block long"
    decided = materialize(
        drawn.groupBy("source", "block").applyInPandas(lambda group: _rounded(group, seed), schema), "mixture-rounded"
    )
    undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
    left, late = decided.where(undecided), None
    largest = left.agg(F.max("block")).first()[0]
    while largest is not None:
        last = largest < FAN_IN
        level = materialize(
            left.withColumn("block", F.floor(F.col("block") / FAN_IN))
            .groupBy("source", "block").applyInPandas(lambda group: _rounded(group, seed + 1), schema),
            "mixture-residuals",
        )
        if last:
            # One document of a source at most is left: its own draw decides.
            coin = F.pmod(F.xxhash64("row", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
            level = level.withColumn("chance", F.when(undecided, (coin < F.col("chance")).cast("double")).otherwise(F.col("chance")))
        done = level.where(~undecided).select("row", F.col("chance").alias("late"))
        late = done if late is None else late.unionByName(done)
        left, largest = level.where(undecided), None if last else largest // FAN_IN
    if late is not None:
        decided = decided.join(late, "row", "left").withColumn("chance", F.coalesce("late", "chance"))
    return decided.select(
        F.col("id").alias(doc_id), "source", "size", "source_size", "target",
        (F.col("sure") + F.col("chance").cast("int")).alias("copies"),
    )
