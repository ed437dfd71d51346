"""Jobs that check delivered sales against themselves and against the master tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sellwave.operators import approx as A
from sellwave.operators import quality as Q
from sellwave.plans.base import (
    HISTORY_SQL,
    SALES_LINEAGE_SQL,
    SALES_TYPED_SQL,
    SERIES_COLS_SQL,
    history_rows,
    lineage_sales,
    monday_sql,
    raw_sales,
    typed_sales,
)
from sellwave.schema import RAW_SALES
from sellwave.sources.tables import read_table


def duplicate_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rows identical in all twelve columns, with their number of copies."""
    return Q.duplicate_rows(raw_sales(spark, data_dir))


DUPLICATE_SALES_ROWS_SQL = f"""
SELECT {', '.join(RAW_SALES)}, count(*) AS copies FROM sell_out_weekly GROUP BY ALL HAVING count(*) > 1
"""


def restated_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series-weeks delivered with different quantities, with first and last values."""
    return Q.restated_weeks(lineage_sales(spark, data_dir))


RESTATED_WEEKS_SQL = f"""
WITH s AS ({SALES_LINEAGE_SQL}),
g AS (SELECT {SERIES_COLS_SQL}, yearweek, count(*) AS rows, count(DISTINCT qty) AS distinct_qty,
             min(received_at) AS t0, max(received_at) AS t1 FROM s GROUP BY ALL HAVING count(DISTINCT qty) >= 2)
SELECT g.{SERIES_COLS_SQL.replace(', ', ', g.')}, g.yearweek, g.rows, g.distinct_qty,
       (SELECT min(qty) FROM s WHERE {' AND '.join(f's.{c} IS NOT DISTINCT FROM g.{c}' for c in SERIES_COLS_SQL.split(', '))}
          AND s.yearweek = g.yearweek AND s.received_at = g.t0) AS first_qty,
       (SELECT max(qty) FROM s WHERE {' AND '.join(f's.{c} IS NOT DISTINCT FROM g.{c}' for c in SERIES_COLS_SQL.split(', '))}
          AND s.yearweek = g.yearweek AND s.received_at = g.t1) AS last_qty
FROM g
"""


def late_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows received more than two weeks after their week closed."""
    return Q.late_rows(lineage_sales(spark, data_dir))


_CLOSE_US = f"(CAST(date_diff('day', DATE '1970-01-01', {monday_sql('yearweek')} + 7) AS BIGINT) * 86400000000)"

LATE_SALES_ROWS_SQL = f"""
SELECT {SERIES_COLS_SQL}, yearweek, qty, received_at,
       CAST((epoch_us(received_at) - {_CLOSE_US}) // 86400000000 AS INTEGER) AS days_late
FROM ({SALES_LINEAGE_SQL})
WHERE epoch_us(received_at) - {_CLOSE_US} > 14 * 86400000000
"""


def orphan_item_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items that sell but have no product-master row."""
    return Q.orphan_items(typed_sales(spark, data_dir), read_table(spark, data_dir, "item_catalog"))


ORPHAN_ITEM_SALES_SQL = f"""
SELECT productSeg3, count(*) AS rows, sum(qty) AS qty_sum FROM ({SALES_TYPED_SQL}) s
WHERE NOT EXISTS (SELECT 1 FROM item_catalog c WHERE c.item_code = s.productSeg3)
GROUP BY productSeg3
"""


def unknown_site_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales whose site is unknown, or whose retailer or country disagree with the directory."""
    return Q.unknown_sites(typed_sales(spark, data_dir), read_table(spark, data_dir, "site_directory"))


UNKNOWN_SITE_SALES_SQL = f"""
SELECT s.regionSeg1, s.regionSeg2, s.regionSeg3,
       CASE WHEN d.site_code IS NULL THEN 'unknown_site' ELSE 'mismatch' END AS problem, s.rows
FROM (SELECT regionSeg1, regionSeg2, regionSeg3, count(*) AS rows FROM ({SALES_TYPED_SQL}) GROUP BY ALL) s
LEFT JOIN site_directory d ON d.site_code = s.regionSeg3
WHERE d.site_code IS NULL OR d.retailer_code IS DISTINCT FROM s.regionSeg2 OR d.country_code IS DISTINCT FROM s.regionSeg1
"""


def site_week_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly units per site with the site's name, retailer and country."""
    return Q.site_week_totals(typed_sales(spark, data_dir), read_table(spark, data_dir, "site_directory"))


SITE_WEEK_TOTALS_SQL = f"""
SELECT s.regionSeg3, s.yearweek, s.rows, s.qty_sum, d.name AS site_name, d.retailer_code, d.country_code
FROM (SELECT regionSeg3, yearweek, count(*) AS rows, sum(qty) AS qty_sum FROM ({SALES_TYPED_SQL}) GROUP BY ALL) s
LEFT JOIN site_directory d ON d.site_code = s.regionSeg3
"""


def segment_week_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows and units per segment and week: the batch form of the running totals."""
    return Q.segment_week_totals(typed_sales(spark, data_dir))


SEGMENT_WEEK_TOTALS_SQL = f"""
SELECT regionSeg1, productSeg2, regionSeg3, yearweek, count(*) AS rows, sum(qty) AS qty_sum
FROM ({SALES_TYPED_SQL}) GROUP BY ALL
"""


def approx_series_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct series in each segment."""
    return A.approx_series_per_segment(typed_sales(spark, data_dir))


def approx_weekly_qty_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of weekly quantity per segment."""
    return A.approx_quantiles(history_rows(spark, data_dir))


def approx_segment_week_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly totals per segment estimated from a random sample."""
    return A.approx_segment_week_totals(typed_sales(spark, data_dir))


# Exact counterparts of the approximate jobs, for checking their error bounds.
EXACT_SERIES_PER_SEGMENT_SQL = f"""
SELECT regionSeg1, productSeg2, regionSeg3, count(*) AS series_count
FROM (SELECT DISTINCT {SERIES_COLS_SQL} FROM ({SALES_TYPED_SQL})) GROUP BY ALL
"""
EXACT_SEGMENT_WEEK_TOTALS_SQL = f"""
SELECT regionSeg1, productSeg2, regionSeg3, yearweek, count(*) AS rows, sum(qty) AS qty_sum, sum(abs(qty)) AS abs_sum
FROM ({SALES_TYPED_SQL}) GROUP BY ALL
"""
SEGMENT_QTY_VALUES_SQL = f"""
SELECT regionSeg1, productSeg2, regionSeg3, list_sort(list(qty)) AS qtys FROM ({HISTORY_SQL}) GROUP BY ALL
"""
