"""Jobs on conformed sales: the clean table, its revenue, and how completely weeks were delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellwave.operators import clean as C
from sellwave.operators import revenue as R
from sellwave.operators.series import latest_week_value
from sellwave.plans.base import LATEST_WEEK_SQL, SALES_LINEAGE_SQL, SERIES_COLS_SQL, lineage_sales, monday_sql, series_match_sql, typed_sales
from sellwave.plans.catalog import CATALOG_HISTORY_SQL, catalog_history_rows
from sellwave.session import published_dir
from sellwave.sources.tables import publish_parquet, read_table, table_path


def clean_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    masters = (read_table(spark, data_dir, name) for name in ("site_directory", "item_catalog"))
    return C.clean_sales(lineage_sales(spark, data_dir), *masters)


def clean_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per series and week with conformed codes and the latest quantity; the table is replaced."""
    inputs = [table_path(data_dir, name) for name in ("sell_out_weekly", "site_directory", "item_catalog")]
    return publish_parquet(clean_sales_rows(spark, data_dir), published_dir(spark, "clean-sales"), inputs=inputs)


CLEAN_SALES_TABLE_SQL = f"""
WITH rows AS (
  SELECT coalesce(d.country_code, s.regionSeg1) AS regionSeg1, s.productSeg1,
         CASE WHEN c.item_code IS NULL THEN s.productSeg2 ELSE c.group_code END AS productSeg2,
         coalesce(d.retailer_code, s.regionSeg2) AS regionSeg2, s.regionSeg3, s.productSeg3, s.yearweek, s.qty, s.received_at
  FROM ({SALES_LINEAGE_SQL}) s
  LEFT JOIN (SELECT * FROM site_directory QUALIFY row_number() OVER (PARTITION BY site_code ORDER BY idx DESC) = 1) d ON d.site_code = s.regionSeg3
  LEFT JOIN (SELECT * FROM item_catalog QUALIFY row_number() OVER (PARTITION BY item_code ORDER BY idx DESC) = 1) c ON c.item_code = s.productSeg3)
SELECT {SERIES_COLS_SQL}, yearweek, yearweek // 100 AS year, yearweek % 100 AS week, qty, received_at,
       count(*) OVER (PARTITION BY {SERIES_COLS_SQL}, yearweek) AS deliveries
FROM rows QUALIFY row_number() OVER (PARTITION BY {SERIES_COLS_SQL}, yearweek ORDER BY received_at DESC, qty DESC) = 1
"""


def sales_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly revenue per country and product group at the list prices in force when each week closed."""
    first, last = typed_sales(spark, data_dir).agg(F.min("yearweek"), F.max("yearweek")).first()
    prices = R.weekly_prices(catalog_history_rows(spark, data_dir), first or 0, last or 0)
    return R.sales_revenue(clean_sales_rows(spark, data_dir), prices)


# Each sale looks for its version by a range of times, the way the price is defined.
_PRICED_SALES = f"""
sales AS (SELECT row_number() OVER () AS n, *, CAST({monday_sql('yearweek')} + 7 AS TIMESTAMP) AT TIME ZONE 'UTC' AS closed FROM ({CLEAN_SALES_TABLE_SQL})),
priced AS (
  SELECT n, arg_max(struct_pack(price := h.unit_price), h.idx) AS top FROM sales s JOIN ({CATALOG_HISTORY_SQL}) h
    ON h.item_code = s.productSeg3 AND (h.valid_from IS NULL OR h.valid_from <= s.closed) AND (h.valid_to IS NULL OR h.valid_to > s.closed)
  GROUP BY n)"""

SALES_REVENUE_SQL = f"""
WITH {_PRICED_SALES}
SELECT regionSeg1, productSeg2, yearweek, sum(qty) AS qty_sum, coalesce(sum(qty * top.price), 0.0) AS revenue,
       coalesce(sum(qty) FILTER (top.price IS NULL), 0.0) AS unpriced_qty
FROM sales LEFT JOIN priced USING (n) GROUP BY ALL
"""


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """How revenue moved from one year to the next: products dropped, quantities, prices, products added."""
    first, last = (week or 0 for week in typed_sales(spark, data_dir).agg(F.min("yearweek"), F.max("yearweek")).first())
    # The two years reach back into the calendar year before last at most.
    prices = R.weekly_prices(catalog_history_rows(spark, data_dir), max(first, (last // 100 - 2) * 100 + 1), last)
    return R.revenue_bridge(clean_sales_rows(spark, data_dir), prices, F.lit(last))


REVENUE_BRIDGE_SQL = f"""
WITH {_PRICED_SALES},
aged AS (
  SELECT s.*, top.price AS price, date_diff('day', {monday_sql('yearweek')}, {monday_sql('(SELECT latest_yearweek FROM (' + LATEST_WEEK_SQL + '))')}) // 364 AS age
  FROM sales s JOIN priced USING (n) WHERE top.price IS NOT NULL),
products AS (
  SELECT regionSeg1, productSeg2, productSeg3,
         coalesce(sum(qty) FILTER (age = 1), 0.0) AS q0, coalesce(sum(qty * price) FILTER (age = 1), 0.0) AS r0,
         coalesce(sum(qty) FILTER (age = 0), 0.0) AS q1, coalesce(sum(qty * price) FILTER (age = 0), 0.0) AS r1
  FROM aged WHERE age IN (0, 1) GROUP BY ALL)
SELECT regionSeg1, productSeg2, sum(r0) AS last_year, coalesce(sum(r0) FILTER (q0 > 0 AND q1 > 0), 0.0) AS after_dropped,
       coalesce(sum(q1 * r0 / q0) FILTER (q0 > 0 AND q1 > 0), 0.0) AS after_volume,
       coalesce(sum(r1) FILTER (q0 > 0 AND q1 > 0), 0.0) AS after_price, sum(r1) AS this_year
FROM products GROUP BY ALL
"""


def delivery_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per retailer and week, the share of the series expected from the four weeks before that were delivered."""
    return C.delivery_completeness(clean_sales_rows(spark, data_dir), latest_week_value(typed_sales(spark, data_dir)))


DELIVERY_COMPLETENESS_SQL = f"""
WITH clean AS ({CLEAN_SALES_TABLE_SQL}),
wanted AS (
  SELECT DISTINCT {SERIES_COLS_SQL}, CAST(yearweek({monday_sql('yearweek')} + CAST(7 * ahead AS INTEGER)) AS INTEGER) AS yearweek
  FROM clean, (SELECT unnest([1, 2, 3, 4]) AS ahead))
SELECT w.regionSeg1, w.regionSeg2, w.yearweek, count(*) AS expected, count(c.yearweek) AS delivered, count(c.yearweek) / count(*) AS completeness
FROM wanted w LEFT JOIN clean c ON {series_match_sql('w', 'c')} AND w.yearweek = c.yearweek
WHERE w.yearweek <= (SELECT latest_yearweek FROM ({LATEST_WEEK_SQL})) GROUP BY ALL
"""
