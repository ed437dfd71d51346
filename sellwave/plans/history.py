"""Jobs over the weekly history: validation, calendars, spans, gap filling, recent window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellwave.functions import weeks
from sellwave.operators import series as S
from sellwave.plans.base import (
    FILLED_SALES_SQL,
    HISTORY_SQL,
    LATEST_WEEK_SQL,
    MISSING_WEEKS_SQL,
    RECENT_SQL,
    SALES_TYPED_SQL,
    SERIES_COLS_SQL,
    VALID_QTY_SQL,
    VALID_YEARWEEK_SQL,
    WEEK_SPINE_SQL,
    history_rows,
    latest,
    monday_sql,
    raw_sales,
    typed_sales,
)
from sellwave.sources.sales import sales_quarantine as quarantine_rows

# Gaps, in weeks, at which every sales week label is moved forward and back.
SHIFT_GAPS = [1, 4, 52, 104]


def sales_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid delivered rows as typed sales; invalid rows go to :func:`sales_quarantine`."""
    return typed_sales(spark, data_dir)


def sales_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rows failing validation, unchanged, with the first failing reason."""
    return quarantine_rows(raw_sales(spark, data_dir))


SALES_QUARANTINE_SQL = f"""
SELECT *, CASE WHEN NOT {VALID_YEARWEEK_SQL} THEN 'bad_yearweek'
               WHEN qty IS NULL THEN 'missing_qty' ELSE 'bad_qty' END AS reason
FROM sell_out_weekly
WHERE NOT ({VALID_YEARWEEK_SQL} AND {VALID_QTY_SQL})
"""


def _distinct_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_sales(spark, data_dir).select("yearweek").distinct()


def iso_weeks_in_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of ISO weeks of each year present in the valid sales."""
    years = typed_sales(spark, data_dir).select(weeks.yearweek_year("yearweek").alias("year")).distinct()
    return years.select("year", weeks.iso_weeks_in_year("year").alias("weeks"))


ISO_WEEKS_IN_YEAR_SQL = f"""
SELECT DISTINCT year, CAST(week(make_date(year, 12, 28)) AS INTEGER) AS weeks FROM ({SALES_TYPED_SQL})
"""


def _shifted(spark: SparkSession, data_dir: str, forward: bool) -> DataFrame:
    gaps = F.explode(F.array(*[F.lit(g) for g in SHIFT_GAPS])).alias("gap")
    rows = _distinct_weeks(spark, data_dir).select("yearweek", gaps)
    move = weeks.yearweek_add if forward else weeks.yearweek_sub
    return rows.select("yearweek", "gap", move(F.col("yearweek"), F.col("gap")).alias("result"))


def yearweek_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sales week label moved forward by 1, 4, 52 and 104 weeks."""
    return _shifted(spark, data_dir, True)


def yearweek_sub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sales week label moved back by 1, 4, 52 and 104 weeks."""
    return _shifted(spark, data_dir, False)


def _shift_sql(sign: str) -> str:
    return f"""
SELECT yearweek, gap, CAST(yearweek({monday_sql('yearweek')} {sign} 7 * gap) AS INTEGER) AS result
FROM (SELECT DISTINCT yearweek FROM ({SALES_TYPED_SQL})), (SELECT unnest([{', '.join(map(str, SHIFT_GAPS))}]) AS gap)
"""


YEARWEEK_ADD_SQL = _shift_sql("+")
YEARWEEK_SUB_SQL = _shift_sql("-")


def yearweek_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid week label split into ISO year and week, with the week as two-digit text."""
    labels = raw_sales(spark, data_dir).select("yearweek").where(weeks.is_valid_yearweek_text(F.col("yearweek")))
    yw = F.col("yearweek").cast("int")
    return labels.select(yw.alias("yearweek")).distinct().select(
        "yearweek",
        weeks.yearweek_year("yearweek").alias("year"),
        weeks.yearweek_week("yearweek").alias("week"),
        weeks.week_text(weeks.yearweek_week("yearweek")).alias("week_text"),
    )


YEARWEEK_PARTS_SQL = f"""
SELECT DISTINCT CAST(yearweek AS INTEGER) AS yearweek, CAST(substr(yearweek, 1, 4) AS INTEGER) AS year,
       CAST(substr(yearweek, 5, 2) AS INTEGER) AS week, substr(yearweek, 5, 2) AS week_text
FROM sell_out_weekly WHERE {VALID_YEARWEEK_SQL}
"""


def series_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last week of each series and its distinct observed weeks."""
    return S.series_span(typed_sales(spark, data_dir))


SERIES_SPAN_SQL = f"""
SELECT {SERIES_COLS_SQL}, min(yearweek) AS first_yearweek, max(yearweek) AS last_yearweek,
       list_sort(list_distinct(list(yearweek))) AS weeks
FROM ({SALES_TYPED_SQL}) GROUP BY ALL
"""


def week_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ISO week from each series' first observed week to its last."""
    return S.week_spine(S.series_span(typed_sales(spark, data_dir)))


def missing_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks inside each series' span that have no row."""
    return S.missing_weeks(typed_sales(spark, data_dir))


def fill_missing_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sales plus a zero row for each week missing inside a series' span."""
    return S.fill_missing_weeks(typed_sales(spark, data_dir))


def drop_week_53(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows: the filled sales without week 53."""
    return history_rows(spark, data_dir)


def latest_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest valid sales week, the forecast origin."""
    return S.latest_week(typed_sales(spark, data_dir))


def recent_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows in the four ISO weeks ending at the latest week."""
    return S.recent_history(typed_sales(spark, data_dir), latest(spark, data_dir))


# The series and week inspected by the slice job: the hot online store's refrigerators.
SLICE_KEY = {"region_seg1": "US", "product_seg2": "REF", "region_seg2": "RT-US-01", "region_seg3": "US01S001"}
SLICE_YEARWEEK = 202309


def series_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled rows of one retailer site and product group in one early-year week."""
    filled = S.fill_missing_weeks(typed_sales(spark, data_dir))
    return S.series_slice(filled, **SLICE_KEY, yearweek=SLICE_YEARWEEK, max_week=10)


SERIES_SLICE_SQL = f"""
SELECT * FROM ({FILLED_SALES_SQL})
WHERE regionSeg1 = 'US' AND productSeg2 = 'REF' AND regionSeg2 = 'RT-US-01' AND regionSeg3 = 'US01S001'
  AND yearweek = 202309 AND week <= 10
"""


def extend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four zero weeks after each series' own last week."""
    return S.extend_series(typed_sales(spark, data_dir), horizon=4)


EXTEND_SERIES_SQL = f"""
SELECT {SERIES_COLS_SQL}, yw AS yearweek, yw // 100 AS year, yw % 100 AS week, 0.0 AS qty, 0.0 AS fcst
FROM (SELECT {SERIES_COLS_SQL}, CAST(yearweek({monday_sql('l')} + 7 * h) AS INTEGER) AS yw
      FROM (SELECT {SERIES_COLS_SQL}, max(yearweek) AS l FROM ({SALES_TYPED_SQL}) GROUP BY ALL),
           (SELECT unnest([1, 2, 3, 4]) AS h))
"""


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How densely each series is observed between its first and last week."""
    return S.series_coverage(typed_sales(spark, data_dir))


SERIES_COVERAGE_SQL = f"""
SELECT {SERIES_COLS_SQL}, first_yearweek, last_yearweek, span_weeks, observed_weeks,
       span_weeks - observed_weeks AS missing_weeks, observed_weeks / span_weeks AS coverage
FROM (SELECT {SERIES_COLS_SQL}, min(yearweek) AS first_yearweek, max(yearweek) AS last_yearweek,
             CAST(count(DISTINCT yearweek) AS INTEGER) AS observed_weeks,
             CAST(date_diff('day', {monday_sql('min(yearweek)')}, {monday_sql('max(yearweek)')}) / 7 + 1 AS INTEGER) AS span_weeks
      FROM ({SALES_TYPED_SQL}) GROUP BY ALL)
"""


def stale_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series with no row in the recent window, and how many weeks they have been silent."""
    sales = typed_sales(spark, data_dir)
    L = S.latest_week_value(sales)
    return S.stale_series(sales, S.recent_history(sales, L), L)


STALE_SERIES_SQL = f"""
WITH recent AS ({RECENT_SQL}), lw AS ({LATEST_WEEK_SQL})
SELECT {SERIES_COLS_SQL}, l AS last_yearweek,
       CAST(date_diff('day', {monday_sql('l')}, {monday_sql('(SELECT latest_yearweek FROM lw)')}) / 7 AS INTEGER) AS weeks_silent
FROM (SELECT {SERIES_COLS_SQL}, max(yearweek) AS l FROM ({SALES_TYPED_SQL}) GROUP BY ALL) s
WHERE NOT EXISTS (SELECT 1 FROM recent r WHERE {' AND '.join(f'r.{c} IS NOT DISTINCT FROM s.{c}' for c in SERIES_COLS_SQL.split(', '))})
"""

# DuckDB statements of the jobs above that restate shared inputs.
SALES_TYPED_JOB_SQL = SALES_TYPED_SQL
WEEK_SPINE_JOB_SQL = WEEK_SPINE_SQL
MISSING_WEEKS_JOB_SQL = MISSING_WEEKS_SQL
FILL_MISSING_WEEKS_SQL = FILLED_SALES_SQL
DROP_WEEK_53_SQL = HISTORY_SQL
LATEST_WEEK_JOB_SQL = LATEST_WEEK_SQL
RECENT_WEEKS_SQL = RECENT_SQL
