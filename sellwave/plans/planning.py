"""Jobs for demand planning: seasonal decomposition, the demand plan, forecast ranges and the best method per series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellwave.functions.weeks import week_ordinal, yearweek_from_ordinal
from sellwave.operators import backtest as B
from sellwave.operators import decomposition as D
from sellwave.operators import planning as P
from sellwave.operators.catalog import apply_changes
from sellwave.operators.launches import new_item_forecast as launch_forecast
from sellwave.operators.series import latest_week_value, series_by_week, series_sales, series_until
from sellwave.plans.base import (
    HISTORY_SQL,
    LATEST_WEEK_SQL,
    SALES_TYPED_SQL,
    SEGMENT_COLS_SQL,
    SERIES_COLS_SQL,
    VALID_YEARWEEK_SQL,
    monday_sql,
    series_match_sql,
    typed_sales,
    window_sales,
)
from sellwave.plans.catalog import CATALOG_HISTORY_SQL
from sellwave.plans.forecast import (
    EXPONENTIAL_SMOOTHING_FORECAST_SQL,
    FUTURE_WEEKS_SQL,
    HORIZON,
    LOOKBACK,
    OLDEST_ORIGIN,
    PROFILE_MEAN_FORECAST_SQL,
    SEASONAL_FORECAST_SQL,
    backtest_sql,
    seasonal_forecast,
)
from sellwave.schema import SERIES
from sellwave.session import materialize
from sellwave.sources.tables import read_table

_L = f"(SELECT latest_yearweek FROM ({LATEST_WEEK_SQL}))"


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every segment's weekly sales split into trend, season and remainder."""
    return D.seasonal_decomposition(D.segment_weeks(typed_sales(spark, data_dir)))


# Each week looks for the weeks around it by number, and the weights of the average are spelled out.
SEASONAL_DECOMPOSITION_SQL = f"""
WITH sums AS (SELECT {SEGMENT_COLS_SQL}, yearweek, sum(qty) AS qty FROM ({HISTORY_SQL}) GROUP BY ALL),
spans AS (SELECT {SEGMENT_COLS_SQL}, min(yearweek) AS f, max(yearweek) AS l FROM sums GROUP BY ALL),
spine AS (
  SELECT {SEGMENT_COLS_SQL}, CAST(yearweek(d) AS INTEGER) AS yearweek
  FROM (SELECT {SEGMENT_COLS_SQL}, unnest(generate_series(CAST({monday_sql('f')} AS TIMESTAMP), CAST({monday_sql('l')} AS TIMESTAMP), INTERVAL 7 DAY)) AS d FROM spans)),
y AS (
  SELECT p.*, coalesce(s.qty, 0.0) AS y, row_number() OVER (PARTITION BY {', '.join('p.' + c for c in SEGMENT_COLS_SQL.split(', '))} ORDER BY p.yearweek) AS i
  FROM spine p LEFT JOIN sums s ON {series_match_sql('p', 's', SEGMENT_COLS_SQL)} AND p.yearweek = s.yearweek WHERE p.yearweek % 100 <= 52),
trends AS (
  SELECT {', '.join('a.' + c for c in SEGMENT_COLS_SQL.split(', '))}, a.yearweek, a.y,
         CASE WHEN count(*) = 53 THEN sum(b.y * CASE WHEN abs(a.i - b.i) = 26 THEN 0.5 ELSE 1 END) / 52 END AS trend
  FROM y a JOIN y b ON {series_match_sql('a', 'b', SEGMENT_COLS_SQL)} AND b.i BETWEEN a.i - 26 AND a.i + 26 GROUP BY ALL),
raws AS (SELECT {SEGMENT_COLS_SQL}, yearweek % 100 AS week, avg(y - trend) AS raw FROM trends WHERE trend IS NOT NULL GROUP BY ALL),
seasons AS (SELECT *, raw - avg(raw) OVER (PARTITION BY {SEGMENT_COLS_SQL}) AS season FROM raws)
SELECT t.* EXCLUDE (y), y AS qty_sum, season, y - trend - season AS remainder
FROM trends t LEFT JOIN seasons s ON {series_match_sql('t', 's', SEGMENT_COLS_SQL)} AND t.yearweek % 100 = s.week
"""


def demand_plan_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The season-adjusted forecast in units and money at four levels, from each site up to the grand total."""
    latest = latest_week_value(typed_sales(spark, data_dir))
    units = F.coalesce("fcst_time_series", "fcst").alias("units")
    future = seasonal_forecast(spark, data_dir).where(F.col("yearweek") > latest).select(*SERIES, "yearweek", units)
    catalog = apply_changes(*(read_table(spark, data_dir, name) for name in ("item_catalog", "catalog_changes")))
    return P.demand_plan_rollup(future, P.current_prices(catalog))


_PLAN_ROWS = f"""
SELECT f.*, coalesce(fcst_time_series, fcst) AS units, p.unit_price FROM ({SEASONAL_FORECAST_SQL}) f
LEFT JOIN (SELECT * FROM ({CATALOG_HISTORY_SQL}) WHERE valid_to IS NULL QUALIFY row_number() OVER (PARTITION BY item_code ORDER BY idx DESC) = 1) p
  ON p.item_code = f.productSeg3
WHERE yearweek > {_L}
"""

DEMAND_PLAN_ROLLUP_SQL = f"WITH plan AS ({_PLAN_ROWS})" + " UNION ALL ".join(
    f"""
SELECT {level} AS level, {', '.join(c if place < level else f'NULL AS {c}' for place, c in enumerate(SEGMENT_COLS_SQL.split(', ')))}, yearweek,
       count(*) AS series_count, sum(units) AS units, coalesce(sum(units * unit_price), 0.0) AS value,
       coalesce(sum(units) FILTER (unit_price IS NULL), 0.0) AS unpriced_units
FROM plan GROUP BY {', '.join(['yearweek', *SEGMENT_COLS_SQL.split(', ')[:level]])}
"""
    for level in range(4)
)


def forecast_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flat four-week forecast with a range from the series' own errors at twelve past origins."""
    sales = typed_sales(spark, data_dir)
    latest = latest_week_value(sales)
    last = week_ordinal(latest)
    counts = materialize(B.weekly_counts(sales, after=yearweek_from_ordinal(last - OLDEST_ORIGIN - LOOKBACK)), "weekly-counts")
    origins = F.concat(F.sequence(last - OLDEST_ORIGIN, last - HORIZON), F.array(last))
    return P.forecast_ranges(B.backtest_rows(counts, origins, HORIZON, LOOKBACK), latest)


_PAST_ORIGINS = f"SELECT CAST(yearweek({monday_sql('latest_yearweek')} - CAST(7 * k AS INTEGER)) AS INTEGER) AS origin FROM ({LATEST_WEEK_SQL}), (SELECT unnest(range(4, 16)) AS k)"

FORECAST_RANGES_SQL = f"""
WITH errors AS (
  SELECT {SERIES_COLS_SQL}, step, list_sort(list(actual - forecast)) AS e FROM ({backtest_sql(_PAST_ORIGINS)}) GROUP BY ALL),
future AS (SELECT *, CAST(date_diff('day', {monday_sql(_L)}, {monday_sql('yearweek')}) // 7 AS INTEGER) AS step FROM ({FUTURE_WEEKS_SQL}))
SELECT {', '.join('f.' + c for c in SERIES_COLS_SQL.split(', '))}, f.yearweek, f.fcst, coalesce(len(e), 0) AS origins,
       f.fcst + e[CAST(ceil(len(e) / 10) AS INTEGER)] AS low, f.fcst + e[CAST(len(e) - floor(len(e) / 10) AS INTEGER)] AS high
FROM future f LEFT JOIN errors r ON {series_match_sql('f', 'r')} AND f.step = r.step
"""


def best_method_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four weeks ahead by the method that forecast each series' last four weeks best."""
    series = materialize(series_sales(typed_sales(spark, data_dir)), "series-sales")
    weeks = series_by_week(series)
    latest = latest_week_value(weeks)
    # Worked out once: as an expression it would be repeated in every week that the forecasts derive from it.
    origin = F.lit(spark.range(1).select(yearweek_from_ordinal(week_ordinal(latest) - HORIZON)).first()[0])
    tested = P.method_forecasts(series_until(series, origin), window_sales(spark, data_dir, origin, LOOKBACK), origin, HORIZON, LOOKBACK)
    actual = weeks.where(F.col("yearweek") > origin).select(*SERIES, "yearweek", F.col("qty").alias("actual"))
    best = materialize(P.best_methods(tested, actual), "best-methods")
    return P.best_method_forecast(P.method_forecasts(series, window_sales(spark, data_dir, latest, LOOKBACK), latest, HORIZON, LOOKBACK), best)


_METHODS_SQL = f"""
SELECT {', '.join('s.' + c for c in SERIES_COLS_SQL.split(', '))}, s.yearweek, s.fcst AS flat, s.fcst_time_series AS seasonal, e.fcst AS smoothing, p.forecast AS profile
FROM ({SEASONAL_FORECAST_SQL}) s
JOIN ({EXPONENTIAL_SMOOTHING_FORECAST_SQL}) e ON {series_match_sql('s', 'e')} AND s.yearweek = e.yearweek
JOIN ({PROFILE_MEAN_FORECAST_SQL}) p ON {series_match_sql('s', 'p')}
WHERE s.yearweek > {_L}
"""
_TEST_ORIGIN = f"(SELECT CAST(yearweek({monday_sql('latest_yearweek')} - 28) AS INTEGER) FROM ({LATEST_WEEK_SQL}))"

# The past forecasts are the statements above over the sales up to the test's origin, which must have some in that week.
BEST_METHOD_FORECAST_SQL = f"""
WITH past_sales AS (SELECT * FROM sell_out_weekly WHERE {VALID_YEARWEEK_SQL} AND TRY_CAST(yearweek AS INTEGER) <= {_TEST_ORIGIN}),
tested AS ({_METHODS_SQL.replace('FROM sell_out_weekly', 'FROM past_sales')}),
sold AS (SELECT {SERIES_COLS_SQL}, yearweek, sum(qty) AS actual FROM ({SALES_TYPED_SQL}) GROUP BY ALL),
gaps AS (
  SELECT t.*, coalesce(actual, 0.0) AS actual FROM tested t
  LEFT JOIN sold a ON {series_match_sql('t', 'a')} AND t.yearweek = a.yearweek),
errors AS (
  SELECT {SERIES_COLS_SQL}, sum(abs(actual - flat)) AS flat, CASE WHEN count(seasonal) = 4 THEN sum(abs(actual - seasonal)) END AS seasonal,
         sum(abs(actual - smoothing)) AS smoothing, sum(abs(actual - profile)) AS profile
  FROM gaps GROUP BY ALL),
best AS (
  SELECT *, least(flat, seasonal, smoothing, profile) + 0.000001 AS bar,
         CASE WHEN flat <= bar THEN 'flat' WHEN seasonal <= bar THEN 'seasonal' WHEN smoothing <= bar THEN 'smoothing' ELSE 'profile' END AS method
  FROM errors)
SELECT {', '.join('n.' + c for c in SERIES_COLS_SQL.split(', '))}, n.yearweek, coalesce(b.method, 'flat') AS method,
       CASE b.method WHEN 'flat' THEN b.flat WHEN 'seasonal' THEN b.seasonal WHEN 'smoothing' THEN b.smoothing WHEN 'profile' THEN b.profile END AS test_error,
       coalesce(CASE b.method WHEN 'seasonal' THEN n.seasonal WHEN 'smoothing' THEN n.smoothing WHEN 'profile' THEN n.profile END, n.flat) AS fcst
FROM ({_METHODS_SQL}) n LEFT JOIN best b ON {series_match_sql('n', 'b')}
"""


def new_item_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next four weeks of products that began to sell in the last weeks or are about to, from comparable launches."""
    sales = typed_sales(spark, data_dir)
    bounds = sales.agg(F.min("yearweek"), F.max("yearweek")).first()
    return launch_forecast(sales, read_table(spark, data_dir, "item_catalog"), tuple(week or 1 for week in bounds), HORIZON)
