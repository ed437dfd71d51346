"""Inputs shared by the jobs, and DuckDB SQL fragments that state the same inputs independently.

Each job takes ``(spark, data_dir)``: ``data_dir`` holds one Parquet file per table
(``sell_out_weekly``, ``item_catalog``, ``catalog_changes``, ``site_directory``).  The SQL
constants restate the same inputs in DuckDB's dialect over views named like the tables;
the tests run them side by side with the Spark jobs.  They use DuckDB's own calendar
functions (``week``, ``yearweek``, ``isodow``) and ``generate_series``, so they check the
week arithmetic rather than repeat it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from sellwave.functions.weeks import yearweek_sub
from sellwave.operators.series import history, latest_week_value
from sellwave.sources.sales import delivered_between, sales_typed, sales_with_lineage
from sellwave.sources.tables import read_table


def raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sell_out_weekly")


def typed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_typed(raw_sales(spark, data_dir))


def window_sales(spark: SparkSession, data_dir: str, latest: Column, lookback: int) -> DataFrame:
    """Typed sales of the ``lookback`` weeks ending at ``latest``; data of other weeks is skipped where it is stored apart."""
    return sales_typed(delivered_between(raw_sales(spark, data_dir), yearweek_sub(latest, lookback - 1), latest))


def lineage_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_with_lineage(raw_sales(spark, data_dir))


def history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return history(typed_sales(spark, data_dir))


def latest(spark: SparkSession, data_dir: str):
    return latest_week_value(typed_sales(spark, data_dir))


SERIES_COLS_SQL = "regionSeg1, productSeg1, productSeg2, regionSeg2, regionSeg3, productSeg3"
SEGMENT_COLS_SQL = "regionSeg1, productSeg2, regionSeg3"
PROFILE_COLS_SQL = "regionSeg1, productSeg2, regionSeg2, regionSeg3"
SALES_COLS_SQL = SERIES_COLS_SQL + ", yearweek, year, week, qty"


def monday_sql(yw: str) -> str:
    """DuckDB expression: the Monday of ISO week ``yw`` (an integer YYYYWW)."""
    jan4 = f"make_date(({yw}) // 100, 1, 4)"
    return f"({jan4} - CAST(isodow({jan4}) - 1 AS INTEGER) + CAST(7 * (({yw}) % 100 - 1) AS INTEGER))"


def series_match_sql(a: str, b: str, cols: str = SERIES_COLS_SQL) -> str:
    return " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in cols.split(", "))


VALID_YEARWEEK_SQL = (
    "coalesce(regexp_full_match(yearweek, '[0-9]{6}') "
    "AND TRY_CAST(substr(yearweek, 1, 4) AS INTEGER) >= 1 "
    "AND TRY_CAST(substr(yearweek, 5, 2) AS INTEGER) BETWEEN 1 AND "
    "week(make_date(TRY_CAST(substr(yearweek, 1, 4) AS INTEGER), 12, 28)), false)"
)
VALID_QTY_SQL = r"coalesce(regexp_full_match(qty, '\s*-?[0-9]+(\.[0-9]+)?\s*'), false)"
QTY_VALUE_SQL = r"TRY_CAST(regexp_extract(qty, '^\s*(-?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE)"

# Valid delivered rows as typed sales: the ten columns, calendar derived from yearweek.
SALES_TYPED_SQL = f"""
SELECT {SERIES_COLS_SQL},
       TRY_CAST(yearweek AS INTEGER) AS yearweek,
       TRY_CAST(yearweek AS INTEGER) // 100 AS year,
       TRY_CAST(yearweek AS INTEGER) % 100 AS week,
       {QTY_VALUE_SQL} AS qty
FROM sell_out_weekly
WHERE {VALID_YEARWEEK_SQL} AND {VALID_QTY_SQL}
"""

# Valid rows with their load lineage.
SALES_LINEAGE_SQL = f"""
SELECT {SERIES_COLS_SQL},
       TRY_CAST(yearweek AS INTEGER) AS yearweek,
       TRY_CAST(yearweek AS INTEGER) // 100 AS year,
       TRY_CAST(yearweek AS INTEGER) % 100 AS week,
       {QTY_VALUE_SQL} AS qty, received_at, source_file
FROM sell_out_weekly
WHERE {VALID_YEARWEEK_SQL} AND {VALID_QTY_SQL}
"""

def week_spine_sql(typed: str, extra: str = "") -> str:
    """Per series (and ``extra`` grouping columns), every week of its span as a generated
    date series, labelled by DuckDB."""
    cols = SERIES_COLS_SQL + extra
    return f"""
WITH typed AS ({typed}),
spans AS (SELECT {cols}, min(yearweek) AS f, max(yearweek) AS l FROM typed GROUP BY ALL)
SELECT {cols}, CAST(yearweek(d) AS INTEGER) AS yearweek
FROM (SELECT {cols},
             unnest(generate_series(CAST({monday_sql('f')} AS TIMESTAMP), CAST({monday_sql('l')} AS TIMESTAMP), INTERVAL 7 DAY)) AS d
      FROM spans)
"""


def missing_weeks_sql(typed: str, extra: str = "") -> str:
    """Spine weeks for which the series has no typed row."""
    match = series_match_sql("t", "p", SERIES_COLS_SQL + extra)
    return f"""
WITH typed AS ({typed}), spine AS ({week_spine_sql(typed, extra)})
SELECT p.* FROM spine p
WHERE NOT EXISTS (SELECT 1 FROM typed t WHERE {match} AND t.yearweek = p.yearweek)
"""


def filled_sql(typed: str, extra: str = "") -> str:
    """Typed rows plus a zero row per missing week."""
    cols = SERIES_COLS_SQL + extra
    return f"""
WITH typed AS ({typed}), missing AS ({missing_weeks_sql(typed, extra)})
SELECT {cols}, yearweek, year, week, qty FROM typed
UNION ALL
SELECT {cols}, yearweek, yearweek // 100 AS year, yearweek % 100 AS week, 0.0 AS qty FROM missing
"""


def history_sql(typed: str, extra: str = "") -> str:
    """History rows: filled rows without week 53."""
    return f"SELECT * FROM ({filled_sql(typed, extra)}) WHERE week <= 52"


WEEK_SPINE_SQL = week_spine_sql(SALES_TYPED_SQL)
MISSING_WEEKS_SQL = missing_weeks_sql(SALES_TYPED_SQL)
FILLED_SALES_SQL = filled_sql(SALES_TYPED_SQL)
HISTORY_SQL = history_sql(SALES_TYPED_SQL)

# The forecast origin L.
LATEST_WEEK_SQL = f"SELECT max(yearweek) AS latest_yearweek FROM ({SALES_TYPED_SQL})"

# The first week of the recent window (exclusive): L minus four ISO weeks, by DuckDB's calendar.
WINDOW_START_SQL = f"(SELECT CAST(yearweek({monday_sql('latest_yearweek')} - 28) AS INTEGER) FROM ({LATEST_WEEK_SQL}))"

# History rows in the four ISO weeks ending at L.
RECENT_SQL = f"""
SELECT h.* FROM ({HISTORY_SQL}) h
WHERE h.yearweek > {WINDOW_START_SQL} AND h.yearweek <= (SELECT latest_yearweek FROM ({LATEST_WEEK_SQL}))
"""
