"""Forecast accuracy at past origins, and exponential smoothing, in one pass per series.

Cutting the sales at an origin ``O`` and rebuilding the history would repeat the whole fill
once per origin.  Instead each series is reduced once to its weekly totals (an array of at
most the history length), and the level at every origin is evaluated from that array with
higher-order functions.  At a cut ``O`` a series' history in the window ``(O-4, O]`` holds
its observed rows there (week 53 excluded) and a zero row for each unobserved week that
lies inside its span *as seen at O* -- between its first week and its last week up to O.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellwave.functions.weeks import week_ordinal, yearweek_from_ordinal, yearweek_week
from sellwave.operators.series import history_quantities, weekly_totals
from sellwave.schema import SEGMENT, SERIES


def weekly_counts(sales: DataFrame, after: Column | None = None, keys: list[str] = SERIES) -> DataFrame:
    """Per series and week: history rows (week 53 excluded), their qty, and all rows' qty.

    With ``after``, a week label, the weeks up to it are pooled in one row per series whose
    ``yearweek`` is NULL.  ``first`` is the ordinal of the earliest week in each row.
    """
    kept = F.col("yearweek") if after is None else F.when(F.col("yearweek") > after, F.col("yearweek"))
    weeks = sales.select(*keys, kept.alias("yearweek"), F.col("yearweek").alias("_week"), "week", "qty")
    return weeks.groupBy(*keys, "yearweek").agg(
        week_ordinal(F.min("_week")).alias("first"),
        F.count(F.when(F.col("week") <= 52, 1)).alias("rows52"),
        F.sum(F.when(F.col("week") <= 52, F.col("qty")).otherwise(0.0)).alias("qty52"),
        F.sum("qty").alias("qty_all"),
    )


def weekly_arrays(per_week: DataFrame, keys: list[str] = SERIES) -> DataFrame:
    """Per series: its first week, its separately counted weeks (ordinals, ``seen``), and an
    array of (ordinal, rows52, qty52) for each of these."""
    weeks = per_week.select(*keys, "first", week_ordinal("yearweek").alias("ord"), "rows52", "qty52")
    return weeks.groupBy(*keys).agg(
        F.collect_list(F.when(F.col("ord").isNotNull(), F.struct("ord", "rows52", "qty52"))).alias("obs"),
        F.collect_list("ord").alias("seen"),
        F.min("first").alias("first"),
    )


def _with_levels(per_origin: DataFrame, keys: list[str], lookback: int) -> DataFrame:
    """The recent level at each row's origin ``_o`` (an ordinal), NULL without history.

    Each step is its own projection, so the per-series arrays are scanned once per origin.
    """
    o = F.col("_o")
    start = o - lookback
    window_rows = per_origin.select(
        *keys,
        "_o",
        "seen",
        "first",
        F.filter("obs", lambda x: (x["ord"] > start) & (x["ord"] <= o)).alias("_in"),
        F.array_max(F.filter("seen", lambda w: w <= o)).alias("_last_at"),
    )
    candidates = F.sequence(start + 1, o)
    counted = window_rows.select(
        *keys,
        "_o",
        F.aggregate("_in", F.lit(0).cast("long"), lambda acc, x: acc + x["rows52"]).alias("_rows"),
        F.aggregate("_in", F.lit(0.0), lambda acc, x: acc + x["qty52"]).alias("_total"),
        F.when(F.col("_last_at").isNull(), F.lit(0)).otherwise(
            F.size(
                F.filter(
                    candidates,
                    lambda w: (w >= F.col("first"))
                    & (w <= F.col("_last_at"))
                    & ~F.array_contains(F.col("seen"), w)
                    & (yearweek_week(yearweek_from_ordinal(w)) <= 52),
                )
            )
        ).alias("_fillers"),
    )
    n = F.col("_rows") + F.col("_fillers")
    return counted.select(*keys, "_o", F.when(n > 0, F.col("_total") / n).alias("level"))


def backtest_rows(per_week: DataFrame, origins: Column, horizon: int = 4, lookback: int = 4, keys: list[str] = SERIES) -> DataFrame:
    """Per series, origin and step: the level at the origin and the actual of O+step.

    ``per_week`` must count every week later than ``lookback`` weeks before the earliest origin.
    Levels come from each series' week arrays; actuals are looked up by joining the
    targets with the weekly totals on series and week (0.0 where the series sold nothing).
    """
    arrays = weekly_arrays(per_week, keys)
    per_origin = arrays.select(*keys, "obs", "seen", "first", F.explode(origins).alias("_o"))
    leveled = _with_levels(per_origin, keys, lookback).where(F.col("level").isNotNull())
    steps = leveled.select(*keys, "_o", "level", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    targets = steps.select(
        *keys,
        yearweek_from_ordinal(F.col("_o")).alias("origin_yearweek"),
        F.col("step").cast("int").alias("step"),
        yearweek_from_ordinal(F.col("_o") + F.col("step")).alias("yearweek"),
        F.col("level").alias("forecast"),
    )
    actuals = per_week.select(*[F.col(k).alias(f"_a_{k}") for k in keys], F.col("yearweek").alias("_a_yw"), "qty_all")
    cond = [targets[k].eqNullSafe(actuals[f"_a_{k}"]) for k in keys] + [targets["yearweek"] == actuals["_a_yw"]]
    joined = targets.join(actuals, cond, "left")
    return joined.select(
        *keys, "origin_yearweek", "step", "yearweek", "forecast", F.coalesce(F.col("qty_all"), F.lit(0.0)).alias("actual")
    ).withColumn("abs_error", F.abs(F.col("actual") - F.col("forecast")))


def accuracy_by_origin(rows: DataFrame) -> DataFrame:
    """Per origin and step: series count, absolute error, actuals and WAPE."""
    agg = rows.groupBy("origin_yearweek", "step").agg(
        F.count(F.lit(1)).alias("series_count"),
        F.sum("abs_error").alias("abs_error_sum"),
        F.sum("actual").alias("actual_sum"),
    )
    wape = F.when(F.col("actual_sum") != 0, F.col("abs_error_sum") / F.col("actual_sum"))
    return agg.select("origin_yearweek", "step", "series_count", "abs_error_sum", "actual_sum", wape.alias("wape"))


def smoothed_level(hist: DataFrame, alpha: float = 0.3, keys: list[str] = SERIES) -> DataFrame:
    """Simple exponential smoothing of each series' weekly totals, in week order.

    ``s1 = q1`` and ``s_t = alpha * q_t + (1 - alpha) * s_(t-1)``; the fold runs over a
    sorted per-series array, so the arithmetic follows the recursion exactly.  ``hist`` has
    history rows or, to save shuffling them, the row per series of ``series_sales``; there the
    level is NULL if the series only sold in a week 53.
    """
    if "weeks" in hist.columns:
        arrays = history_quantities(hist, keys)
    else:
        weeks = weekly_totals(hist, keys).groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("yearweek", "q"))).alias("_weeks"))
        arrays = weeks.select(*keys, F.col("_weeks.q").alias("qs"))
    fold = F.aggregate(
        "qs",
        F.lit(None).cast("double"),
        lambda acc, q: F.when(acc.isNull(), q).otherwise(F.lit(alpha) * q + F.lit(1.0 - alpha) * acc),
    )
    return arrays.select(*keys, fold.alias("level"))


def accuracy_by_segment(rows: DataFrame, keys: list[str] = SEGMENT) -> DataFrame:
    """Per segment, origin and step: series count, absolute error, actuals and WAPE."""
    agg = rows.groupBy(*keys, "origin_yearweek", "step").agg(
        F.count(F.lit(1)).alias("series_count"),
        F.sum("abs_error").alias("abs_error_sum"),
        F.sum("actual").alias("actual_sum"),
    )
    wape = F.when(F.col("actual_sum") != 0, F.col("abs_error_sum") / F.col("actual_sum"))
    return agg.select(*keys, "origin_yearweek", "step", "series_count", "abs_error_sum", "actual_sum", wape.alias("wape"))
