"""Periodic runs of words, against a search of every period at every place."""

from __future__ import annotations

import random

from sellwave.llm.jobs import periodic_run_digests
from sellwave.llm.periodic_runs import find_periodic_runs


def runs_by_search(words: list[str]) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period - start), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive_text(rng: random.Random) -> str:
    words: list[int] = []
    while len(words) < rng.choice([5, 80, 500]):
        block = [rng.randrange(rng.choice([1, 2, 3, 40])) for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 16, 31, 60]))]
        words += (block * rng.choice([1, 4, 5]))[: rng.choice([4 * len(block) - 1, 10**6])]
        words += [rng.randrange(40) for _ in range(rng.choice([0, 3]))]
    return " ".join(map(str, words))


def test_runs_equal_those_of_an_exhaustive_search(spark):
    rng = random.Random(11)
    texts = [repetitive_text(rng) for _ in range(300)]
    texts += [None, "", " \n ", "a", "a b " * 4, "a b " * 3 + "a", "A a " * 9, "same " * 30_000, "x y " * 8, texts[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {row["doc_id"]: row for row in find_periodic_runs(docs).collect()}
    assert len(got) == len(texts)
    for number, text in enumerate(texts):
        words = [word for word in (text or "").encode().split()]
        runs = [(0, 30_000, 1)] if len(words) == 30_000 else runs_by_search(words)
        assert [tuple(run) for run in got[number]["runs"]] == runs, number
        dropped = {place for start, length, period in runs for place in range(start + period, start + length)}
        assert got[number]["n_words"] == len(words)
        assert got[number]["collapsed"] == b" ".join(word for place, word in enumerate(words) if place not in dropped).decode()


def test_digests_name_the_run_repeated_most(spark):
    docs = spark.createDataFrame([(1, "a b c " * 4 + "x " + "d e " * 5, 0), (2, "no run", 0), (None, "z " * 6 + "y " * 6, 0)], "doc_id long, text string, runs int")
    rows = {row["doc_id"]: row for row in periodic_run_digests(docs).collect()}
    assert tuple(rows[1])[1:6] == (2, 13, 10, 2, 5000)
    assert tuple(rows[2])[1:6] == (0, None, None, None, None)
    assert tuple(rows[None])[1:6] == (2, 0, 6, 1, 6000)
    # SHA-256 of "0,12,3\n13,10,2\n", of "a b c x d e" and of an empty text.
    from hashlib import sha256

    assert rows[1]["runs_sha256"] == sha256(b"0,12,3\n13,10,2\n").hexdigest()
    assert rows[1]["collapsed_sha256"] == sha256(b"a b c x d e").hexdigest()
    assert rows[2]["runs_sha256"] == sha256(b"").hexdigest()


def test_empty_table(spark):
    assert periodic_run_digests(spark.createDataFrame([], "doc_id long, text string")).collect() == []
