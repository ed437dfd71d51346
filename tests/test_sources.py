"""Round trips and validation laws for the readers and writers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sellwave.plans import ingest
from sellwave.schema import CATALOG_SCHEMA, RAW_SALES_SCHEMA, SALES
from sellwave.sources import files, keyed, sales, tables

from .oracle import normalized_rows, spark_rows


def _same(a, b):
    cols = a.columns
    assert normalized_rows(spark_rows(a), cols) == normalized_rows(spark_rows(b.select(*cols)), cols)


def test_catalog_csv_round_trip_keeps_text(spark, odd_dir, scratch_dir):
    catalog = tables.read_table(spark, odd_dir, "item_catalog")
    # Made-up names for the test: quotes, commas, blanks, empty text, NULL and non-ASCII.
    tricky = spark.createDataFrame(
        [
            (900001, ' lead, "quoted" ', "X", "G", 0.1 + 0.2, 1, 202001, "active"),
            (900002, "", "Y", "G", 1e-7, None, None, None),
            (900003, None, "Z", "G", 123456789.125, 3, 202002, "tab\there"),
            (900004, "세탁기 — Größe", "W", "G", -0.0, 4, 202003, "trailing "),
        ],
        CATALOG_SCHEMA,
    )
    both = catalog.unionByName(tricky)
    path = os.path.join(scratch_dir, "catalog-csv")
    files.export_single_csv(both, path)
    assert len(files.csv_part_files(spark, path)) == 1
    back = files.read_csv_typed(spark, path, CATALOG_SCHEMA)
    _same(both, back)
    files.export_single_csv(both.limit(3), path)
    assert files.read_csv_typed(spark, path, CATALOG_SCHEMA).count() == 3


def test_sales_csv_binds_by_header(spark, odd_dir, scratch_dir):
    raw = tables.read_table(spark, odd_dir, "sell_out_weekly").select(*SALES)
    path = os.path.join(scratch_dir, "sales-csv")
    files.write_csv(raw.select(*reversed(SALES)), path)
    _same(raw, ingest.read_sales_csv(spark, path))


def test_validation_partitions_every_row(spark, odd_dir):
    raw = tables.read_table(spark, odd_dir, "sell_out_weekly")
    good, bad = sales.split_valid_invalid(raw)
    assert good.count() + bad.count() == raw.count()
    reasons = {r["reason"] for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"bad_yearweek", "missing_qty", "bad_qty"}


def test_validation_examples(spark):
    # Made-up delivered rows covering each rule.
    qtys = [" 15", "-3", "12.0", "", "N/A", "1,204", "12..5", "NaN", "7e", "٣٤", "-", None, "15 "]
    rows = [("US", None, "REF", "R", "S", "I", "202053", "2020", "53", q, None, "f") for q in qtys]
    rows.append(("US", None, "REF", "R", "S", "I", "202153", "2021", "53", "1", None, "f"))
    raw = spark.createDataFrame(rows, "regionSeg1 string, productSeg1 string, productSeg2 string, regionSeg2 string, regionSeg3 string, productSeg3 string, yearweek string, year string, week string, qty string, received_at timestamp, source_file string")
    typed = sorted(r["qty"] for r in sales.sales_typed(raw).collect())
    assert typed == [-3.0, 12.0, 15.0, 15.0]
    reasons = [r["reason"] for r in sales.sales_quarantine(raw).orderBy("qty").collect()]
    assert reasons.count("bad_qty") == 8 and reasons.count("missing_qty") == 1 and reasons.count("bad_yearweek") == 1


def test_ingest_refuses_to_overwrite_its_input(spark, small_dir, scratch_dir):
    path = os.path.join(scratch_dir, "sales")
    tables.read_table(spark, small_dir, "sell_out_weekly").write.parquet(path)
    raw = spark.read.parquet(path)
    with pytest.raises(ValueError):
        ingest.ingest(raw, path, os.path.join(scratch_dir, "q"))
    assert spark.read.parquet(path).count() == raw.count()


def test_ingest_twice_gives_same_tables(spark, small_dir, scratch_dir):
    raw = tables.read_table(spark, small_dir, "sell_out_weekly")
    a, qa = ingest.ingest(raw, os.path.join(scratch_dir, "s"), os.path.join(scratch_dir, "q"))
    first = (a.count(), qa.count())
    b, qb = ingest.ingest(raw, os.path.join(scratch_dir, "s"), os.path.join(scratch_dir, "q"))
    assert (b.count(), qb.count()) == first and first[0] + first[1] == raw.count()


def test_create_table_fails_when_it_exists(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    keyed.create_table(spark, CATALOG_SCHEMA, path)
    with pytest.raises(Exception):
        keyed.create_table(spark, CATALOG_SCHEMA, path)
    back = keyed.read_keyed(spark, path, CATALOG_SCHEMA)
    assert back.count() == 0 and back.schema == CATALOG_SCHEMA


def test_spread_keeps_rows(spark, small_dir):
    raw = tables.read_table(spark, small_dir, "sell_out_weekly")
    assert raw.count() == spark.read.parquet(tables.table_path(small_dir, "sell_out_weekly")).count()
    assert raw.agg(F.countDistinct("source_file")).first()[0] > 0


def test_csv_keeps_line_breaks(spark, scratch_dir):
    rows = [("a\nb", 1), ("c\r\nd", 2), ("e\rf", 3), (None, 4), ("", 5)]
    df = spark.createDataFrame(rows, "name string, n int")
    files.export_single_csv(df, os.path.join(scratch_dir, "lines"))
    back = files.read_csv_typed(spark, os.path.join(scratch_dir, "lines"), df.schema)
    assert sorted((r["n"], r["name"]) for r in back.collect()) == [(n, name) for name, n in rows]


def test_odd_line_ends_after_a_quantity_are_quarantined(spark):
    # Made-up quantities that end in characters which are line ends to a regular expression only.
    rows = [("US", None, "REF", "R", "S", "I", "202401", "2024", "1", q, None, "f") for q in ("12\u0085", "12\u2028", "12\u2029", "12\n")]
    raw = spark.createDataFrame(rows, RAW_SALES_SCHEMA)
    assert [r["qty"] for r in sales.sales_typed(raw).collect()] == [12.0]
    assert [r["reason"] for r in sales.sales_quarantine(raw).collect()] == ["bad_qty"] * 3


def test_overwriting_an_input_is_refused_however_it_is_written(spark, scratch_dir):
    path = os.path.join(scratch_dir, "my table")
    spark.range(5).write.parquet(path)
    table = spark.read.parquet(path)
    for same in (path, f"file:{path}", f"{path}/", scratch_dir):
        with pytest.raises(ValueError):
            tables.publish_parquet(table, same)
    staged = tables.publish_parquet(table, os.path.join(scratch_dir, "staged"))
    with pytest.raises(ValueError):
        tables.publish_parquet(staged, path, inputs=[path])
    assert spark.read.parquet(path).count() == 5
