"""Shards stay balanced and whole; mixes keep their targets and expectations."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from sellwave.llm.best_fit import pack, pack_into
from sellwave.llm.mixing import _rounded, mixture_copies, source_targets
from sellwave.llm.shards import balanced_shards


def test_packing_takes_the_tightest_bin():
    rng = random.Random(2)
    sizes = [rng.randint(1, 60) for _ in range(400)]
    free, expected = [], [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        fits = [(space, n) for n, space in enumerate(free) if space >= sizes[item]]
        n = min(fits)[1] if fits else len(free)
        if not fits:
            free.append(100)
        free[n] -= sizes[item]
        expected[item] = n
    assert pack(sizes, 100) == expected
    bins = np.bincount(pack_into(sizes, 7), weights=sizes)
    assert len(bins) == 7 and max(bins) - min(bins) <= max(sizes)


def test_shards_are_even_and_gapless_and_keep_groups(spark):
    rows = [(n, f"text {n % 700}" if n % 3 else "same", n % 5) for n in range(3000)]  # a third of all rows is one text
    df = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    got = balanced_shards(df, "doc_id", F.length("text") + 8, F.col("text"), 6).toPandas()
    totals = got.groupby("shard")["size"].sum()
    assert len(got) == 3000 and len(totals) == 6 and totals.max() - totals.min() < 0.02 * totals.mean()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in got.groupby("shard")["slot"])
    assert got[got["text"] != "same"].groupby("text")["shard"].nunique().max() == 1
    assert balanced_shards(df.limit(0), "doc_id", F.length("text") + 8, F.col("text"), 6).count() == 0


def test_targets_share_what_capped_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 500), (None, 90)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in source_targets(sizes, [3, 1, 2], 150, 2).collect()}
    assert got["a"] == 20 and got["c"] == 1000 and got[None] == 180 and abs(sum(got.values()) - 2400) < 1e-6


def test_rounding_keeps_every_expectation():
    rng = np.random.default_rng(0)
    sizes = np.random.default_rng(5).lognormal(4, 1, 40).astype(int)
    taken = np.zeros(40)
    for _ in range(2000):
        rows = pd.DataFrame({"id": range(40), "size": sizes, "row": rng.integers(-(2**62), 2**62, 40), "chance": 0.3})
        done = _rounded(rows, 1).sort_values("id")["chance"].to_numpy()
        assert ((done > 0) & (done < 1)).sum() <= 1 and abs((done * sizes).sum() - 0.3 * sizes.sum()) < 1e-6
        taken += done
    assert np.abs(taken / 2000 - 0.3).max() < 0.05


def test_mix_is_repeatable_and_near_its_targets(spark):
    rows = [(n, "hot" if n % 3 else f"s{n % 4}", n % 90) for n in range(4000)] + [(None, None, 5), (1, "hot", 1), (1, "hot", 1)]
    df = spark.createDataFrame(rows, "doc_id long, source string, words int")
    mix = lambda: mixture_copies(df, "doc_id", "source", F.col("words"), [3, 1, 2]).toPandas()
    one, two = mix(), mix()
    order = ["doc_id", "source", "size", "copies"]
    assert one[order].sort_values(order).reset_index(drop=True).equals(two[order].sort_values(order).reset_index(drop=True))
    assert len(one) == len(rows) and one["copies"].between(0, 2).all()
    one["taken"] = one["copies"] * one["size"]
    large = one[one["source_size"] > 1000].groupby("source").agg({"taken": "sum", "target": "first"})
    assert ((large["taken"] - large["target"]).abs() < 0.02 * large["target"]).all()
    assert mixture_copies(df.limit(0), "doc_id", "source", F.col("words"), [3, 1, 2]).count() == 0
