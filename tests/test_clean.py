"""Clean sales, their revenue and delivery completeness on hand-made rows, and the laws they keep."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sellwave.operators import clean as C
from sellwave.operators import revenue as R
from sellwave.plans.base import lineage_sales
from sellwave.schema import CATALOG_SCHEMA, SERIES
from sellwave.sources.tables import publish_parquet, read_table

from .cases import sales

SITES = "idx long, site_code string, country_code string, retailer_code string"


def _received(rows, day):
    return rows.withColumn("received_at", F.lit(dt.datetime(2024, 1, day)))


def _masters(spark):
    sites = spark.createDataFrame([(1, "T1", "A99", "S9"), (2, "T1", "A01", "S1"), (3, "T2", "A02", "S2")], SITES)
    items = [(n, "n", code, group, price, 1, None, "active") for n, code, group, price in [(1, "I1", "OLD", 1.0), (2, "I1", "PG01", 5.0), (3, "I2", "PG02", None)]]
    return sites, spark.createDataFrame(items, CATALOG_SCHEMA)


def test_codes_meet_before_deliveries_are_merged(spark):
    first = _received(sales(spark, [("I1", 202401, 3), ("I1", 202401, 3), ("I9", 202401, 7, {"productSeg2": None, "regionSeg3": "T8"})]), 9)
    later = _received(sales(spark, [("I1", 202401, 2, {"regionSeg2": "S1 ", "productSeg2": None}), ("I1", 202401, 4)]), 10)
    rows = {r["productSeg3"]: r for r in C.clean_sales(first.unionByName(later), *_masters(spark)).collect()}
    assert (rows["I1"]["qty"], rows["I1"]["deliveries"], rows["I1"]["productSeg2"], rows["I1"]["regionSeg2"]) == (4.0, 4, "PG01", "S1")
    assert (rows["I9"]["qty"], rows["I9"]["productSeg2"], rows["I9"]["regionSeg3"]) == (7.0, None, "T8")


def test_repeated_rows_change_only_the_count_of_deliveries(spark, odd_dir):
    rows = lineage_sales(spark, odd_dir)
    masters = [read_table(spark, odd_dir, name) for name in ("site_directory", "item_catalog")]
    once, twice = (C.clean_sales(r, *masters) for r in (rows, rows.unionByName(rows)))
    assert once.drop("deliveries").exceptAll(twice.drop("deliveries")).isEmpty()
    assert once.count() == twice.count() and 2 * once.agg(F.sum("deliveries")).first()[0] == twice.agg(F.sum("deliveries")).first()[0]


def test_prices_change_at_the_close_of_a_week(spark):
    close = dt.datetime(2024, 1, 8)  # the Monday after 2024-W01
    second = dt.timedelta(seconds=1)
    history = spark.createDataFrame(
        [("A", 1, 1.0, None, close), ("A", 1, 2.0, close, None), ("B", 2, 3.0, None, close + second), ("B", 2, 4.0, close + second, None),
         ("C", 3, 5.0, close - second, close), ("D", 4, 6.0, None, None), ("D", 5, None, close, None)],
        "item_code string, idx long, unit_price double, valid_from timestamp, valid_to timestamp",
    )
    got = {(r["productSeg3"], r["yearweek"]): r["price"] for r in R.weekly_prices(history, 202352, 202402).collect()}
    assert got == {
        ("A", 202352): 1.0, ("A", 202401): 2.0, ("A", 202402): 2.0, ("B", 202352): 3.0, ("B", 202401): 3.0, ("B", 202402): 4.0,
        ("D", 202352): 6.0, ("D", 202401): None, ("D", 202402): None,
    }
    clean = sales(spark, [("A", 202401, 3), ("A", 202401, -1, {"regionSeg3": "T2"}), ("D", 202401, 5), ("X", 202401, 7)])
    row = R.sales_revenue(clean, R.weekly_prices(history, 202401, 202401)).first()
    assert (row["qty_sum"], row["revenue"], row["unpriced_qty"]) == (14.0, 4.0, 12.0)


def test_silent_retailers_keep_their_rows(spark):
    rows = [("I1", 202050, 1), ("I1", 202052, 0), ("I2", 202050, 1), ("I2", 202102, 1), ("I3", 202102, 1, {"regionSeg2": "S2"})]
    got = {(r["regionSeg2"], r["yearweek"]): (r["expected"], r["delivered"]) for r in C.delivery_completeness(sales(spark, rows), F.lit(202103)).collect()}
    # 2020 has 53 weeks, so 202102 is five weeks after 202050: by then I2 is no longer expected.
    assert got == {
        ("S1", 202051): (2, 0), ("S1", 202052): (2, 1), ("S1", 202053): (2, 0), ("S1", 202101): (2, 0), ("S1", 202102): (1, 0),
        ("S1", 202103): (2, 0), ("S2", 202103): (1, 0),
    }


def test_publishing_again_replaces_the_table(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    publish_parquet(sales(spark, [("I1", 202401, 1)]), path)
    again = publish_parquet(sales(spark, [("I2", 202401, 1)]), path)
    assert [r["productSeg3"] for r in again.collect()] == ["I2"] and set(SERIES) <= set(again.columns)


def test_the_bridge_leads_from_last_year_to_this_year(spark):
    # A is kept and its price changes, B is dropped, C is new, D has no price, and E sold too long ago.
    rows = sales(spark, [("A", 202210, 10), ("A", 202310, 20), ("B", 202210, 5), ("C", 202310, 7), ("D", 202310, 9), ("E", 202110, 3)])
    prices = [("A", 202210, 2.0), ("A", 202310, 3.0), ("B", 202210, 4.0), ("C", 202310, 1.0), ("D", 202310, None), ("E", 202110, 1.0)]
    table = spark.createDataFrame(prices, "productSeg3 string, yearweek int, price double")
    (row,) = R.revenue_bridge(rows, table, F.lit(202310)).collect()
    assert tuple(row)[2:] == (40.0, 20.0, 40.0, 60.0, 67.0)
