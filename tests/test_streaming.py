"""Streaming jobs over a landing folder: exactly-once results across a stop and restart."""

from __future__ import annotations

import datetime as dt
import os

from sellwave.schema import RAW_SALES_SCHEMA
from sellwave.streaming import jobs as J
from sellwave.streaming import versions as V


def _deliver(spark, folder, rows):
    spark.createDataFrame(rows, RAW_SALES_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _row(item, yw, qty, day):
    # Made-up delivered row for the test.
    return ("US", None, "REF", "RT-US-01", "US01S001", item, str(yw), str(yw // 100), str(yw % 100), qty, dt.datetime(2024, 1, day), f"file-{day}")


def test_ingest_and_totals_resume_after_restart(spark, scratch_dir):
    source = os.path.join(scratch_dir, "source")
    first = [_row("I1", 202401, "5", 1), _row("I1", 202401, "5", 1), _row("I2", 202402, "bad", 2)]
    second = [_row("I1", 202403, " 7", 3), _row("I3", 202153, "1", 4), _row("I2", 202401, "-2", 5)]
    _deliver(spark, source, first)
    paths = {k: os.path.join(scratch_dir, k) for k in ("sales", "quarantine", "ck", "totals", "ck2", "latest", "ck3")}

    def run():
        J.wait_all(J.start_sales_ingest(spark, source, paths["sales"], paths["quarantine"], paths["ck"]))
        J.wait_all(J.start_segment_week_totals(spark, source, paths["totals"], paths["ck2"]))
        J.wait_all(J.start_latest_week(spark, source, paths["latest"], paths["ck3"]))

    run()
    _deliver(spark, source, second)
    run()
    run()
    sales = spark.read.parquet(paths["sales"])
    assert sorted((r["productSeg3"], r["yearweek"], r["qty"]) for r in sales.collect()) == [
        ("I1", 202401, 5.0), ("I1", 202401, 5.0), ("I1", 202403, 7.0), ("I2", 202401, -2.0)
    ]
    reasons = sorted(r["reason"] for r in spark.read.parquet(paths["quarantine"]).collect())
    assert reasons == ["bad_qty", "bad_yearweek"]
    totals = {(r["yearweek"]): (r["rows"], r["qty_sum"]) for r in J.read_segment_week_totals(spark, paths["totals"]).collect()}
    assert totals == {202401: (3, 8.0), 202403: (1, 7.0)}
    latest = V.read_latest(spark, paths["latest"]).first()
    assert (latest["latest_yearweek"], latest["rows_seen"]) == (202403, 4)
