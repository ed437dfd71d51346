"""Product-master operators, checked against a row-by-row application of the requests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sellwave.operators import catalog as C
from sellwave.schema import CATALOG_SCHEMA, CATALOG_VALUES
from sellwave.sources.tables import read_table


def brute_force_apply(catalog_rows, change_rows):
    """Apply requests one at a time, in order, on a Python dict."""
    table = {r["idx"]: {c: r[c] for c in CATALOG_VALUES} for r in catalog_rows}
    top = max(table) if table else 0
    seen, reqs = set(), []
    for r in change_rows:
        if r["change_id"] not in seen:
            seen.add(r["change_id"])
            reqs.append(r)
    reqs.sort(key=lambda r: (r["changed_at"], r["change_id"]))
    n = 0
    for r in reqs:
        op = r["op"].lower()
        if op == "insert":
            n += 1
            table[top + n] = {c: r[c] for c in CATALOG_VALUES}
        elif op == "update" and r["idx"] in table:
            table[r["idx"]] = {c: r[c] for c in CATALOG_VALUES}
        elif op == "delete" and r["idx"] in table:
            del table[r["idx"]]
    return {k: tuple(v[c] for c in CATALOG_VALUES) for k, v in table.items()}


def _as_dict(df):
    return {r["idx"]: tuple(r[c] for c in CATALOG_VALUES) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_apply_changes_matches_brute_force(spark, folder):
    import os

    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    catalog = read_table(spark, d, "item_catalog")
    changes = read_table(spark, d, "catalog_changes")
    expected = brute_force_apply(catalog.collect(), changes.collect())
    assert _as_dict(C.apply_changes(catalog, changes)) == expected


def brute_force_history(catalog_rows, change_rows):
    """All versions ``(idx, values, valid_from, valid_to)``, kept while applying the requests one at a time."""
    current = {r["idx"]: (tuple(r[c] for c in CATALOG_VALUES), None) for r in catalog_rows}
    top, done, inserts = max(current, default=0), [], 0
    for r in sorted({r["change_id"]: r for r in change_rows}.values(), key=lambda r: (r["changed_at"], r["change_id"])):
        op, idx, values = r["op"].lower(), r["idx"], tuple(r[c] for c in CATALOG_VALUES)
        if op == "insert":
            inserts += 1
            idx = top + inserts
        elif idx not in current:
            continue
        else:
            done.append((idx, *current.pop(idx), r["changed_at"]))
        if op != "delete":
            current[idx] = (values, r["changed_at"])
    versions = done + [(idx, *version, None) for idx, version in current.items()]
    return {v for v in versions if v[2] is None or v[2] != v[3]}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_keeps_every_version(spark, folder):
    import os

    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    catalog, changes = read_table(spark, d, "item_catalog"), read_table(spark, d, "catalog_changes")
    rows = C.catalog_history(catalog, changes).collect()
    got = [(r["idx"], tuple(r[c] for c in CATALOG_VALUES), r["valid_from"], r["valid_to"]) for r in rows]
    assert len(got) == len(set(got)) and set(got) == brute_force_history(catalog.collect(), changes.collect())
    assert {v[0]: v[1] for v in got if v[3] is None} == _as_dict(C.apply_changes(catalog, changes))


def test_history_of_a_key_that_changes_very_often(spark):
    catalog = spark.createDataFrame([(1, "v0", "X", "G", 1.0, 1, 202001, "active"), (2, "b", "Y", "G", 1.0, 1, 202001, "active")], CATALOG_SCHEMA)
    changes = spark.range(1, 20_001).select(
        F.col("id").alias("change_id"), F.timestamp_seconds(F.floor(F.col("id") / 2)).alias("changed_at"), F.lit("update").alias("op"), F.lit(1).cast("long").alias("idx"),
        F.concat(F.lit("v"), "id").alias("name"), *[F.lit(v).alias(c) for c, v in zip(CATALOG_VALUES[1:], ["X", "G", 2.0, 1, 202001, "active"])],
    )
    rows = sorted(C.catalog_history(catalog, changes).where("idx = 1").collect(), key=lambda r: (r["valid_from"] is not None, r["valid_from"]))
    # Two requests share each second but the first, so every other version was never in force.
    assert [r["name"] for r in rows] == ["v0"] + [f"v{n}" for n in range(1, 20_000, 2)] + ["v20000"]
    assert all(a["valid_to"] == b["valid_from"] for a, b in zip(rows, rows[1:]))


def _ts(day):
    return dt.datetime(2024, 1, day, 12, 0, 0)


def test_apply_changes_edge_cases(spark):
    catalog = spark.createDataFrame(
        [(1, "a", "X1", "G", 1.0, 1, 202001, "active"), (5, "b", "X5", "G", None, None, None, "active")], CATALOG_SCHEMA
    )
    cols = "change_id long, changed_at timestamp, op string, idx long, name string, item_code string, group_code string, unit_price double, pack_size int, launch_yearweek int, status string"
    changes = spark.createDataFrame(
        [
            (1, _ts(1), "update", 7, "early", "X7", "G", 2.0, 1, 202001, "active"),
            (2, _ts(2), "INSERT", 1, "new6", "X6", "G", 3.0, 1, 202002, "active"),
            (3, _ts(3), "insert", None, "new7", "X7", "G", 4.0, 1, 202003, "active"),
            (4, _ts(4), "update", 7, "late", "X7", "G", None, None, None, None),
            (5, _ts(4), "delete", 5, None, None, None, None, None, None, None),
            (5, _ts(4), "delete", 5, None, None, None, None, None, None, None),
            (6, _ts(5), "update", 5, "gone", "X5", "G", 1.0, 1, 1, "active"),
            (7, _ts(5), "update", None, "nokey", "X", "G", 1.0, 1, 1, "active"),
        ],
        cols,
    )
    got = _as_dict(C.apply_changes(catalog, changes))
    assert got == brute_force_apply(catalog.collect(), changes.collect())
    assert got[7] == ("late", "X7", "G", None, None, None, None) and 5 not in got and got[6][0] == "new6"


@pytest.mark.parametrize("rows", [1000, 5000, 60_000])
def test_sequence_numbers_are_dense_and_ordered(spark, rows):
    df = spark.range(0, rows).select((F.col("id") * 7919 % rows).alias("k"))
    got = C.sequence_numbers(df, ["k"], "n", partitions=5).collect()
    assert sorted((r["k"], r["n"]) for r in got) == [(k, k + 1) for k in range(rows)]


@pytest.mark.parametrize("apply", [C.table_append, C.apply_changes])
def test_large_batches_of_inserts_get_consecutive_keys(spark, apply):
    table = spark.createDataFrame([(7, "old", "I0", "G", 1.0, 1, 202401, "active")], CATALOG_SCHEMA)
    numbers = spark.range(0, 5000, numPartitions=4).select(F.pmod(F.xxhash64("id"), F.lit(1 << 30)).alias("change_id")).distinct()
    inserts = numbers.select(
        "change_id", F.timestamp_seconds("change_id").alias("changed_at"), F.lit("insert").alias("op"), F.lit(None).cast("long").alias("idx"),
        F.col("change_id").cast("string").alias("name"), F.lit("I").alias("item_code"), F.lit("G").alias("group_code"),
        F.lit(1.0).alias("unit_price"), F.lit(1).alias("pack_size"), F.lit(202401).alias("launch_yearweek"), F.lit("active").alias("status"),
    )
    got = sorted((r["idx"], r["name"]) for r in apply(table, inserts).collect())
    order = sorted(r["change_id"] for r in numbers.collect())
    assert got == [(7, "old")] + [(8 + n, str(change)) for n, change in enumerate(order)]


def test_numbers_in_maps_have_no_exponent(spark):
    df = spark.createDataFrame([(1, 12345678.5), (2, 0.0005), (3, 12.5), (4, 1e7), (5, None)], "idx long, unit_price double")
    got = {r["idx"]: r["fields"]["unit_price2"] for r in C.row_as_map(df).collect()}
    assert got == {1: "12345678.5", 2: "0.0005", 3: "12.5", 4: "10000000.0", 5: None}


def test_like_semantics(spark):
    rows = [("Max",), ("max",), ("a%b",), ("a_b",), ("axb",), ("back\\slash",), (None,)]
    df = spark.createDataFrame(rows, "name string")

    def names(v):
        return sorted(r["name"] for r in C.search_contains(df, "name", v).collect())

    assert names("_ax") == ["Max", "max"]
    assert names("Max") == ["Max"]
    assert names("a%b") == ["a%b", "a_b", "axb"]
    assert names("\\") == ["back\\slash"]
    assert names("") == sorted(r[0] for r in rows if r[0] is not None)


def test_row_as_map_text(spark):
    df = spark.createDataFrame([(1, "n", "c", "g", 169.9, 2, 202001, "active"), (2, "m", "d", "g", 12.0, None, None, None)], CATALOG_SCHEMA)
    got = {r["idx"]: r["fields"] for r in C.row_as_map(df).collect()}
    assert got[1]["unit_price2"] == "169.9" and got[2]["unit_price2"] == "12.0"
    assert got[2]["pack_size2"] is None and got[1]["idx2"] == "1" and set(got[1]) == {c + "2" for c in df.columns}


def test_numbers_null_as_zero(spark):
    df = spark.createDataFrame([(1, None, None, None, None, None, None, None)], CATALOG_SCHEMA)
    row = C.numbers_null_as_zero(df).first()
    assert (row["unit_price"], row["pack_size"], row["launch_yearweek"], row["name"]) == (0.0, 0, 0, None)
