"""Exact and near duplicates against brute force, on rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from sellwave.llm.components import connected_components
from sellwave.llm.exact_duplicates import exact_duplicate_groups
from sellwave.llm.near_duplicates import near_duplicate_classes

SCHEMA = "doc_id long, text string, keep_id string, component_id int"  # the last two clash with results


def _documents() -> list[tuple]:
    rng = random.Random(5)
    words = [f"w{n}" for n in range(300)] + ["É", "ß", "日本"]
    texts = [None, "", "  \n", "one", "ONE", "One", "one two", "É", "é", "x" * 30_000, "a b " * 4000]
    for _ in range(40):
        base = [rng.choice(words) for _ in range(rng.randint(5, 120))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy).upper() if rng.random() < 0.2 else " ".join(copy))
    return [(n * 3 + 1, text, None, 0) for n, text in enumerate(texts)]


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_groups(spark):
    rows = _documents()
    groups = defaultdict(list)
    for number, text, *_ in rows:
        groups[_lower(text)].append(number)
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {n: (max(g), len(g), n == max(g)) for g in groups.values() for n in g}


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicate_classes(spark, width):
    rows = _documents()
    sets = {}
    for number, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
        sets[number] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    root = {n: n for n in sets}
    for _ in range(20):
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[n]] == root[n] for n in root):
            break
    got = near_duplicate_classes(spark.createDataFrame(rows, SCHEMA), width=width).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {n: (len(sets[n]), root[n], root[n] == n) for n in sets}


def test_texts_at_the_edge_of_a_crowd_are_linked(spark):
    rng = random.Random(9)
    base = [f"w{n}" for n in range(120)]
    texts = []
    for n in range(1500):
        copy = list(base)
        for place in rng.sample(range(len(copy)), rng.choice([0, 1, 2, 5, 8, 9, 10, 11, 12])):
            copy[place] = f"x{n}-{place}"
        texts.append(copy)
    sets = [{*zip(t, t[1:])} for t in texts]
    root = list(range(len(sets)))  # a forest over the texts, with the smallest on top

    def top(n: int) -> int:
        while root[n] != n:
            n = root[n]
        return n

    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    df = spark.createDataFrame([(n, " ".join(t)) for n, t in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicate_classes(df, width=2).collect()}
    assert got == {n: top(n) for n in range(len(texts))} and len(set(got.values())) > 1


def test_pairs_within_a_crowd_of_merely_similar_texts_are_linked(spark):
    rng = random.Random(3)

    def changed(words: list[str], places: int, mark: str) -> list[str]:
        chosen = rng.sample(range(len(words)), places)
        return [f"{mark}-{n}" if n in chosen else word for n, word in enumerate(words)]

    crowd = [changed([f"w{i}" for i in range(100)], 5, f"x{n}") for n in range(1500)]
    texts = crowd + [changed(crowd[n], 4, f"y{n}") for n in range(500)]
    df = spark.createDataFrame([(n, " ".join(t)) for n, t in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicate_classes(df, width=2).collect()}
    assert [n for n in range(500) if got[n] != got[1500 + n]] == [] and len(set(got.values())) > 1400


def test_empty_table_and_null_ids(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_duplicate_groups(empty).count() == near_duplicate_classes(empty).count() == 0
    rows = spark.createDataFrame([(None, "a b", None, 0), (4, "a b", None, 0), (4, "a b", None, 0)], SCHEMA)
    assert sorted(str(r["keep_id"]) for r in exact_duplicate_groups(rows).collect()) == ["4", "4", "4"]
    assert sorted(str(r["component_id"]) for r in near_duplicate_classes(rows).collect()) == ["4", "4", "None"]


def test_components_of_paths_and_stars(spark):
    links = [(n, n + 1) for n in range(10, 60)] + [(100, n) for n in range(101, 150)] + [(150, 149), (7, 7)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {n: 10 for n in range(11, 61)} | {n: 100 for n in range(101, 151)}
