"""Forecasts prepared for planners: rolled up in units and money, with likely ranges, and by each series' best method."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellwave.operators import backtest as B
from sellwave.operators import forecast as FC
from sellwave.operators.joins import attach_by_key
from sellwave.operators.revenue import value_columns
from sellwave.operators.series import recent_history, series_by_week, weekly_history
from sellwave.schema import SEGMENT, SERIES
from sellwave.session import materialize

#: Forecasting methods; of equally good ones the first is taken.
METHODS = ("flat", "seasonal", "smoothing", "profile")
#: Errors that differ by no more than this count as equal.
SAME_ERROR = 0.000001


def current_prices(catalog: DataFrame) -> DataFrame:
    """The list ``price`` of each item code, from its catalog row with the largest key, even if that has none."""
    top = catalog.groupBy(F.col("item_code").alias("productSeg3")).agg(F.max_by(F.struct("unit_price"), "idx").alias("_top"))
    return top.select("productSeg3", F.col("_top.unit_price").alias("price"))


def demand_plan_rollup(future: DataFrame, prices: DataFrame) -> DataFrame:
    """Forecast units and value per week: in all (level 0), per country (1), also per product group (2) and also per site (3).

    ``future`` has a row per series and week with its ``units``.  Dimensions that a level pools are NULL; a missing product group is
    a group of its own.  Everything is added up per site first, so the upper levels add up a few rows.
    """
    items = future.groupBy(*SEGMENT, "productSeg3", "yearweek").agg(F.count(F.lit(1)).alias("series_count"), F.sum("units").alias("units"))
    value, unpriced = value_columns("units")
    sums = [F.sum("series_count").alias("series_count"), F.sum("units").alias("units")]
    sites = items.join(prices, "productSeg3", "left").groupBy(*SEGMENT, "yearweek").agg(*sums, value.alias("value"), unpriced.alias("unpriced_units"))
    week, levels = F.col("yearweek"), [F.col(c) for c in SEGMENT]
    pooled = sum((F.grouping(c).cast("int") for c in SEGMENT), F.lit(0))
    rolled = sites.groupingSets([[week, *levels[:size]] for size in range(4)], week, *levels).agg(
        (F.lit(3) - pooled).cast("int").alias("level"), *sums, F.sum("value").alias("value"), F.sum("unpriced_units").alias("unpriced_units")
    )
    return rolled.select("level", *SEGMENT, "yearweek", "series_count", "units", "value", "unpriced_units")


def forecast_ranges(tests: DataFrame, latest: Column) -> DataFrame:
    """Each flat forecast made at ``latest`` with a range from the series' errors at earlier origins.

    ``tests`` holds the backtest rows of the earlier origins and those of ``latest`` itself, whose actual sales do not count.  The range
    leaves out a tenth of the errors on either side.
    """
    now = F.col("origin_yearweek") == latest
    rows = tests.groupBy(*SERIES, "step").agg(
        F.max(F.when(now, F.col("yearweek"))).alias("yearweek"),
        F.max(F.when(now, F.col("forecast"))).alias("fcst"),
        F.array_sort(F.collect_list(F.when(~now, F.col("actual") - F.col("forecast")))).alias("_errors"),
    )
    origins = F.size("_errors")
    # The least error with at least k tenths of all errors at or below it, counted in whole numbers.
    error = lambda tenths: F.get("_errors", (F.floor((origins * tenths + 9) / 10) - 1).cast("int"))
    return rows.where("fcst is not null").select(
        *SERIES, "yearweek", "fcst", origins.alias("origins"),
        *(F.when(origins > 0, F.col("fcst") + error(tenths)).alias(name) for name, tenths in (("low", 1), ("high", 9))),
    )


def method_forecasts(series: DataFrame, window: DataFrame, latest: Column, horizon: int = 4, lookback: int = 4) -> DataFrame:
    """Per series with a level at ``latest`` and week after it, the forecast of every method.

    ``series`` has the ``series_sales`` up to ``latest``, and ``window`` the delivered rows of the last ``lookback`` of them.
    The recent rows, the flat forecast and the profile are written once, as several methods start from them.
    """
    weeks = series_by_week(series)
    hist = weekly_history(weeks)
    recent = materialize(recent_history(window, latest, lookback, weeks=weeks), "recent-weeks")
    flat = materialize(FC.leveled_flat_forecast(recent, latest, horizon), "flat-forecast")
    profile = materialize(FC.profile_for_forecast(hist, latest, lookback, horizon), "forecast-profile")
    attached = FC.attach_profile(flat, profile)
    seasonal = FC.seasonal_forecast(FC.seasonal_baseline(attached, latest), latest).where(F.col("yearweek") > latest)
    rows = seasonal.select(*SERIES, "yearweek", F.col("fcst").alias("flat"), F.col("fcst_time_series").alias("seasonal"))
    smoothed = B.smoothed_level(series).withColumnRenamed("level", "smoothing")
    pooled = FC.profile_mean_forecast(flat, profile).withColumnRenamed("forecast", "profile")
    rows = attach_by_key(rows, smoothed, SERIES, sized=False)
    return attach_by_key(rows, pooled, SERIES, sized=False).select(*SERIES, "yearweek", *METHODS)


def best_methods(tested: DataFrame, actual: DataFrame) -> DataFrame:
    """Per series, the ``method`` with the least total error over all tested weeks, and that ``test_error``.

    ``actual`` has the quantity sold per series and week; weeks without a row sold nothing.  A method that lacks a forecast is out.
    """
    rows = attach_by_key(tested, actual, [*SERIES, "yearweek"], sized=False)
    gap = lambda method: F.abs(F.coalesce("actual", F.lit(0.0)) - F.col(method))
    totals = [F.when(F.count(method) == F.count(F.lit(1)), F.sum(gap(method))).alias(method) for method in METHODS]
    errors = F.array(*(F.struct(F.lit(method).alias("method"), F.col(method).alias("error")) for method in METHODS))
    least = F.least(*METHODS)
    best = F.get(F.filter(errors, lambda e: e["error"] <= least + SAME_ERROR), F.lit(0))
    return rows.groupBy(*SERIES).agg(*totals).select(*SERIES, best.alias("_best")).select(*SERIES, "_best.method", F.col("_best.error").alias("test_error"))


def best_method_forecast(forecasts: DataFrame, best: DataFrame) -> DataFrame:
    """Each series' forecast by its best method, or the flat one where there is none."""
    rows = attach_by_key(forecasts, best, SERIES, sized=False).withColumn("method", F.coalesce("method", F.lit(METHODS[0])))
    chosen = F.coalesce(*(F.when(F.col("method") == method, F.col(method)) for method in METHODS), F.col(METHODS[0]))
    return rows.select(*SERIES, "yearweek", "method", "test_error", chosen.alias("fcst"))
