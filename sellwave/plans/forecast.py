"""Jobs that publish the flat and season-adjusted forecasts and their accuracy."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellwave.functions.weeks import week_ordinal, yearweek_from_ordinal
from sellwave.operators import backtest as B
from sellwave.operators import forecast as FC
from sellwave.operators import series as S
from sellwave.operators.seasonality import segment_means
from sellwave.plans.base import (
    HISTORY_SQL,
    LATEST_WEEK_SQL,
    PROFILE_COLS_SQL,
    RECENT_SQL,
    SALES_COLS_SQL,
    SALES_TYPED_SQL,
    SEGMENT_COLS_SQL,
    SERIES_COLS_SQL,
    history_sql,
    monday_sql,
    typed_sales,
    window_sales,
)
from sellwave.session import materialize, published_dir
from sellwave.sources.tables import publish_parquet, table_path

LOOKBACK = 4
HORIZON = 4
#: Weeks before L of the rolling backtest's first origin.
OLDEST_ORIGIN = 15


class ForecastInputs:
    """The history, the origin L and the recent rows of one data folder.

    All history comes from one written table with a row per series, which holds each week once, however often it was
    delivered.  Only the recent weeks are read row by row.  They and the profile are written once too.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.sales = typed_sales(spark, data_dir)
        self.series = materialize(S.series_sales(self.sales), "series-sales")
        self.weeks = S.series_by_week(self.series)
        self.hist = S.weekly_history(self.weeks)
        self.latest = S.latest_week_value(self.weeks)
        self._window = window_sales(spark, data_dir, self.latest, LOOKBACK)

    @cached_property
    def recent(self) -> DataFrame:
        return materialize(S.recent_history(self._window, self.latest, LOOKBACK, weeks=self.weeks), "recent-weeks")

    def leveled_flat(self) -> DataFrame:
        return FC.leveled_flat_forecast(self.recent, self.latest, HORIZON)

    def flat(self) -> DataFrame:
        return FC.flat_forecast(self.recent, self.latest, HORIZON)

    def profile(self) -> DataFrame:
        return materialize(FC.profile_for_forecast(self.hist, self.latest, LOOKBACK, HORIZON), "forecast-profile")


def _recent(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Column]:
    """The recent rows and L, for jobs that need no other history and so no copy of the sales."""
    sales = typed_sales(spark, data_dir)
    latest = S.latest_week_value(sales)
    return S.recent_history(window_sales(spark, data_dir, latest, LOOKBACK), latest, LOOKBACK, weeks=sales), latest


def _backtest(spark: SparkSession, data_dir: str, oldest: int) -> DataFrame:
    """The flat forecast at each origin from ``oldest`` weeks before L to four weeks before it.

    The weekly counts that it needs are written once, as levels and actuals both read them.
    """
    sales = typed_sales(spark, data_dir)
    last = week_ordinal(S.latest_week_value(sales))
    counts = materialize(B.weekly_counts(sales, after=yearweek_from_ordinal(last - oldest - LOOKBACK)), "weekly-counts")
    return B.backtest_rows(counts, F.sequence(last - oldest, last - HORIZON), HORIZON, LOOKBACK)


def recent_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' mean quantity over its rows in the four most recent weeks."""
    return FC.recent_level(_recent(spark, data_dir)[0])


def future_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four weeks after L for each series with a level, carrying the level."""
    recent, latest = _recent(spark, data_dir)
    return FC.future_weeks(FC.recent_level(recent), latest, HORIZON).drop("level")


def flat_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent rows with zero forecast, then four future weeks at each series' level."""
    recent, latest = _recent(spark, data_dir)
    return FC.flat_forecast(materialize(recent, "recent-weeks"), latest, HORIZON)


def attach_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flat-forecast row with its rounded week-of-year profile value."""
    f = ForecastInputs(spark, data_dir)
    return FC.attach_profile(f.flat(), f.profile())


def seasonal_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast rows with their series' mean rounded profile value over the recent rows."""
    f = ForecastInputs(spark, data_dir)
    return FC.seasonal_baseline(FC.attach_profile(f.flat(), f.profile()), f.latest)


def seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat forecast scaled by the week-of-year profile against the recent baseline."""
    f = ForecastInputs(spark, data_dir)
    baselined = FC.seasonal_baseline(FC.attach_profile(f.flat(), f.profile()), f.latest)
    return FC.seasonal_forecast(baselined, f.latest)


def profile_mean_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alternative forecast: the mean unrounded profile value over each series' rows."""
    f = ForecastInputs(spark, data_dir)
    return FC.profile_mean_forecast(f.flat(), f.profile())


def forecast_result_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fourteen-column result table, written (replacing the last version) and read back."""
    f = ForecastInputs(spark, data_dir)
    baselined = FC.seasonal_baseline(FC.attach_profile(f.leveled_flat(), f.profile()), f.latest)
    seasonal = FC.seasonal_forecast(baselined, f.latest, keep=["level"])
    table = FC.forecast_result_table(seasonal, segment_means(f.hist), f.latest)
    return publish_parquet(table, published_dir(spark, "forecast-result-table"), inputs=[table_path(data_dir, "sell_out_weekly")])


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat forecast made four weeks before L, against the actual sales of those weeks."""
    return _backtest(spark, data_dir, HORIZON).select(*S.SERIES, "yearweek", "forecast", "actual", "abs_error")


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat-forecast backtest at each of the twelve origins L-15 .. L-4, summarized."""
    return B.accuracy_by_origin(_backtest(spark, data_dir, OLDEST_ORIGIN))


def forecast_accuracy_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rolling-origin backtest summarized per segment, origin and step."""
    return B.accuracy_by_segment(_backtest(spark, data_dir, OLDEST_ORIGIN))


def exponential_smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple exponential smoothing (alpha 0.3) of weekly totals, four weeks ahead."""
    f = ForecastInputs(spark, data_dir)
    active = f.recent.select(*S.SERIES).distinct()
    smoothed = B.smoothed_level(f.series)
    level = smoothed.join(active, [smoothed[k].eqNullSafe(active[k]) for k in S.SERIES], "left_semi")
    rows = FC.future_weeks(level, f.latest, HORIZON)
    return rows.select(*S.SERIES, "yearweek", "fcst")


_LVL = f"SELECT {SERIES_COLS_SQL}, avg(qty) AS level FROM ({RECENT_SQL}) GROUP BY ALL"
_L = f"(SELECT latest_yearweek FROM ({LATEST_WEEK_SQL}))"

RECENT_LEVEL_SQL = _LVL

FUTURE_WEEKS_SQL = f"""
SELECT {SERIES_COLS_SQL}, yw AS yearweek, yw // 100 AS year, yw % 100 AS week, 0.0 AS qty, level AS fcst
FROM (SELECT *, CAST(yearweek({monday_sql(_L)} + 7 * h) AS INTEGER) AS yw
      FROM ({_LVL}), (SELECT unnest([1, 2, 3, 4]) AS h))
"""

FLAT_FORECAST_SQL = f"""
SELECT {SALES_COLS_SQL}, 0.0 AS fcst FROM ({RECENT_SQL})
UNION ALL
SELECT {SALES_COLS_SQL}, fcst FROM ({FUTURE_WEEKS_SQL})
"""

_PROFILE = f"SELECT {PROFILE_COLS_SQL}, week, avg(qty) AS qty_mean FROM ({HISTORY_SQL}) GROUP BY ALL"
_PROFILE_JOIN = " AND ".join(f"f.{c} IS NOT DISTINCT FROM p.{c}" for c in PROFILE_COLS_SQL.split(", ")) + " AND f.week = p.week"

ATTACH_PROFILE_SQL = f"""
SELECT f.*, floor(p.qty_mean * 100 + 0.5) / 100 AS seasonality
FROM ({FLAT_FORECAST_SQL}) f LEFT JOIN ({_PROFILE}) p ON {_PROFILE_JOIN}
"""

SEASONAL_BASELINE_SQL = f"""
SELECT *, avg(CASE WHEN yearweek <= {_L} THEN seasonality END) OVER (PARTITION BY {SERIES_COLS_SQL}) AS baseline
FROM ({ATTACH_PROFILE_SQL})
"""

SEASONAL_FORECAST_SQL = f"""
SELECT {SALES_COLS_SQL}, fcst, seasonality,
       CASE WHEN yearweek <= {_L} THEN 0.0 WHEN baseline IS NULL THEN NULL WHEN baseline = 0 THEN 0.0
            ELSE fcst * seasonality / baseline END AS fcst_time_series
FROM ({SEASONAL_BASELINE_SQL})
"""

PROFILE_MEAN_FORECAST_SQL = f"""
SELECT {', '.join('f.' + c for c in SERIES_COLS_SQL.split(', '))}, coalesce(avg(p.qty_mean), 0.0) AS forecast
FROM ({FLAT_FORECAST_SQL}) f LEFT JOIN ({_PROFILE}) p ON {_PROFILE_JOIN}
GROUP BY ALL
"""

_SEG_JOIN = " AND ".join(f"s.{c} IS NOT DISTINCT FROM m.{c}" for c in SEGMENT_COLS_SQL.split(", "))
_SER_JOIN = " AND ".join(f"s.{c} IS NOT DISTINCT FROM l.{c}" for c in SERIES_COLS_SQL.split(", "))

FORECAST_RESULT_TABLE_SQL = f"""
SELECT s.regionSeg1 AS REGIONSEG1, s.productSeg2 AS PRODUCTSEG2, s.regionSeg2 AS REGIONSEG2,
       s.regionSeg3 AS REGIONSEG3, s.productSeg3 AS PRODUCTSEG3, s.yearweek AS YEARWEEK, s.year AS YEAR,
       s.week AS WEEK, s.qty AS QTY, l.level AS MA,
       CASE WHEN s.yearweek > {_L} THEN NULL WHEN m.qty_mean IS NULL OR m.qty_mean = 0 THEN 0.0
            ELSE s.qty / m.qty_mean END AS SEASONALITY,
       s.fcst AS FCST, s.seasonality AS NEW_SEASONALITY, s.fcst_time_series AS NEW_FCST
FROM ({SEASONAL_FORECAST_SQL}) s
LEFT JOIN ({_LVL}) l ON {_SER_JOIN}
LEFT JOIN (SELECT {SEGMENT_COLS_SQL}, avg(qty) AS qty_mean FROM ({HISTORY_SQL}) GROUP BY ALL) m ON {_SEG_JOIN}
"""


def backtest_sql(origins: str) -> str:
    """Brute force: cut the typed rows at each origin, rebuild the history, take the level."""
    cut = f"""SELECT t.*, o.origin FROM ({SALES_TYPED_SQL}) t,
              ({origins}) o WHERE t.yearweek <= o.origin"""
    hist = history_sql(cut, ", origin")
    level = f"""
SELECT {SERIES_COLS_SQL}, origin, avg(qty) AS level FROM ({hist}) h
WHERE h.yearweek > CAST(yearweek({monday_sql('h.origin')} - 28) AS INTEGER) AND h.yearweek <= h.origin
GROUP BY ALL"""
    target = f"""
SELECT lv.*, st.h AS step, CAST(yearweek({monday_sql('lv.origin')} + 7 * st.h) AS INTEGER) AS yearweek
FROM ({level}) lv, (SELECT unnest([1, 2, 3, 4]) AS h) st"""
    actual = f"SELECT {SERIES_COLS_SQL}, yearweek, sum(qty) AS actual FROM ({SALES_TYPED_SQL}) GROUP BY ALL"
    on = " AND ".join(f"g.{c} IS NOT DISTINCT FROM a.{c}" for c in SERIES_COLS_SQL.split(", "))
    return f"""
SELECT g.*, g.level AS forecast, coalesce(a.actual, 0.0) AS actual, abs(coalesce(a.actual, 0.0) - g.level) AS abs_error
FROM ({target}) g LEFT JOIN ({actual}) a ON {on} AND g.yearweek = a.yearweek
"""


_ORIGIN_BACK = f"CAST(yearweek({monday_sql('latest_yearweek')} - CAST(7 * k AS INTEGER)) AS INTEGER)"

FORECAST_BACKTEST_SQL = f"""
SELECT {SERIES_COLS_SQL}, yearweek, forecast, actual, abs_error
FROM ({backtest_sql(f"SELECT {_ORIGIN_BACK} AS origin FROM ({LATEST_WEEK_SQL}), (SELECT 4 AS k)")})
"""

ROLLING_ORIGIN_BACKTEST_SQL = f"""
SELECT origin AS origin_yearweek, CAST(step AS INTEGER) AS step, count(*) AS series_count,
       sum(abs_error) AS abs_error_sum, sum(actual) AS actual_sum,
       CASE WHEN sum(actual) = 0 THEN NULL ELSE sum(abs_error) / sum(actual) END AS wape
FROM ({backtest_sql(f"SELECT {_ORIGIN_BACK} AS origin FROM ({LATEST_WEEK_SQL}), (SELECT unnest(range(4, 16)) AS k)")})
GROUP BY ALL
"""

FORECAST_ACCURACY_BY_SEGMENT_SQL = f"""
SELECT {SEGMENT_COLS_SQL}, origin AS origin_yearweek, CAST(step AS INTEGER) AS step, count(*) AS series_count,
       sum(abs_error) AS abs_error_sum, sum(actual) AS actual_sum,
       CASE WHEN sum(actual) = 0 THEN NULL ELSE sum(abs_error) / sum(actual) END AS wape
FROM ({backtest_sql(f"SELECT {_ORIGIN_BACK} AS origin FROM ({LATEST_WEEK_SQL}), (SELECT unnest(range(4, 16)) AS k)")})
GROUP BY ALL
"""

EXPONENTIAL_SMOOTHING_FORECAST_SQL = f"""
WITH RECURSIVE weekly AS (
  SELECT *, row_number() OVER (PARTITION BY {SERIES_COLS_SQL} ORDER BY yearweek) AS t
  FROM (SELECT {SERIES_COLS_SQL}, yearweek, sum(qty) AS q FROM ({HISTORY_SQL}) GROUP BY ALL)),
smooth AS (
  SELECT {SERIES_COLS_SQL}, t, q AS s FROM weekly WHERE t = 1
  UNION ALL
  SELECT {', '.join('w.' + c for c in SERIES_COLS_SQL.split(', '))}, w.t, 0.3 * w.q + 0.7 * sm.s
  FROM smooth sm JOIN weekly w ON {' AND '.join(f'w.{c} IS NOT DISTINCT FROM sm.{c}' for c in SERIES_COLS_SQL.split(', '))} AND w.t = sm.t + 1),
final AS (SELECT {SERIES_COLS_SQL}, arg_max(s, t) AS level FROM smooth GROUP BY ALL),
active AS (SELECT DISTINCT {SERIES_COLS_SQL} FROM ({RECENT_SQL}))
SELECT {', '.join('f.' + c for c in SERIES_COLS_SQL.split(', '))},
       CAST(yearweek({monday_sql(_L)} + 7 * h) AS INTEGER) AS yearweek, f.level AS fcst
FROM final f, (SELECT unnest([1, 2, 3, 4]) AS h)
WHERE EXISTS (SELECT 1 FROM active a WHERE {' AND '.join(f'a.{c} IS NOT DISTINCT FROM f.{c}' for c in SERIES_COLS_SQL.split(', '))})
"""
