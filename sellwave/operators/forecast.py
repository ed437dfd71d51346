"""The flat moving-average forecast and its seasonal adjustment.

``L`` is the latest valid week (a scalar subquery column, computed once per query).  The
recent window is the ``lookback`` ISO weeks ending at ``L``; a series' level is the mean of
its recent history rows (dividing by the rows present, repeats counting), and the future
weeks ``L+1 .. L+horizon`` all carry it.  The seasonal adjustment scales future weeks by the
week-of-year profile against the mean profile value of the series' recent rows.

Per-series values (level, baseline) are grouped means joined back by series, so repeated
deliveries of one series are combined map-side rather than gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellwave.functions.numbers import ratio_or_zero, round_two_places
from sellwave.functions.weeks import yearweek_add, yearweek_sub, yearweek_week, yearweek_year
from sellwave.operators.joins import attach_by_key
from sellwave.operators.seasonality import weekly_profile
from sellwave.operators.series import horizon_steps
from sellwave.schema import PROFILE, SALES, SEGMENT, SERIES

FLAT_COLUMNS = SALES + ["fcst"]


def recent_level(recent: DataFrame, keys: list[str] = SERIES) -> DataFrame:
    """Each series' moving-average level over its recent rows."""
    return recent.groupBy(*keys).agg(F.avg("qty").alias("level"))


def future_weeks(level: DataFrame, latest: Column, horizon: int = 4, keys: list[str] = SERIES) -> DataFrame:
    """``horizon`` rows after ``L`` per series with a level: qty 0 and fcst = level."""
    steps = level.select(*keys, "level", horizon_steps(horizon).alias("_step"))
    yw = yearweek_add(latest, F.col("_step"))
    return steps.select(
        *keys,
        yw.alias("yearweek"),
        yearweek_year(yw).alias("year"),
        yearweek_week(yw).alias("week"),
        F.lit(0.0).alias("qty"),
        F.col("level").alias("fcst"),
        "level",
    )


def leveled_flat_forecast(recent: DataFrame, latest: Column, horizon: int = 4) -> DataFrame:
    """Flat-forecast rows with the series level kept as a working column ``level``.

    The level is a grouped mean (combined map-side) joined back to the recent rows by
    series; adaptive execution splits the join's partitions if one series was delivered
    many times over.
    """
    level = recent_level(recent)
    recent_rows = attach_by_key(recent, level, SERIES, how="left", name="level", sized=False)
    return recent_rows.select(*SALES, F.lit(0.0).alias("fcst"), "level").unionByName(future_weeks(level, latest, horizon))


def flat_forecast(recent: DataFrame, latest: Column, horizon: int = 4) -> DataFrame:
    """Recent rows with fcst 0, then ``horizon`` future weeks carrying each series' level."""
    future = future_weeks(recent_level(recent), latest, horizon)
    return recent.select(*SALES, F.lit(0.0).alias("fcst")).unionByName(future.select(*FLAT_COLUMNS))


def forecast_weeks_of_year(latest: Column, lookback: int = 4, horizon: int = 4) -> Column:
    """Array of the weeks of the year that the recent and future rows fall in."""
    offsets = [yearweek_sub(latest, k) for k in range(lookback - 1, 0, -1)] + [latest]
    offsets += [yearweek_add(latest, k) for k in range(1, horizon + 1)]
    return F.array(*[yearweek_week(o) for o in offsets])


def profile_for_forecast(hist: DataFrame, latest: Column, lookback: int = 4, horizon: int = 4) -> DataFrame:
    """The weekly profile restricted to the weeks of the year the forecast touches.

    A profile week pools only history rows of that week, so filtering the weeks before the
    aggregate gives the same values as filtering after it while aggregating ~8/52 of rows.
    """
    wanted = forecast_weeks_of_year(latest, lookback, horizon)
    return weekly_profile(hist.where(F.array_contains(wanted, F.col("week"))))


def attach_profile(flat: DataFrame, profile: DataFrame, rounded: bool = True) -> DataFrame:
    """Each forecast row with its profile value for its key and week (NULL without a match).

    Both sides are small aggregates (a few rows per series, a few weeks per profile key),
    so the join is left to adaptive execution, which broadcasts the profile at run time
    when its measured size allows and keeps a sort-merge join otherwise.
    """
    values = profile.select(*PROFILE, "week", (round_two_places("qty_mean") if rounded else F.col("qty_mean")).alias("seasonality"))
    return attach_by_key(flat, values, PROFILE + ["week"], how="left", name="profile", sized=False)


def seasonal_baseline(attached: DataFrame, latest: Column) -> DataFrame:
    """Add ``baseline``: the mean non-NULL seasonality over the series' recent rows.

    A grouped mean over the recent rows (combined map-side), joined back to every row of
    the series, future rows included.
    """
    recent = attached.where(F.col("yearweek") <= latest)
    baseline = recent.groupBy(*SERIES).agg(F.avg("seasonality").alias("baseline"))
    return attach_by_key(attached, baseline, SERIES, how="left", name="baseline", sized=False)


def season_adjusted(baselined: DataFrame, latest: Column) -> Column:
    """``fcst_time_series``: 0 on recent rows; on future rows fcst * seasonality / baseline,
    0 when the baseline is 0 and NULL when either value is missing."""
    b = F.col("baseline")
    return (
        F.when(F.col("yearweek") <= latest, F.lit(0.0))
        .when(b.isNull(), F.lit(None).cast("double"))
        .when(b == 0.0, F.lit(0.0))
        .otherwise(F.col("fcst") * F.col("seasonality") / b)
    )


def seasonal_forecast(baselined: DataFrame, latest: Column, keep: list[str] | None = None) -> DataFrame:
    """The flat forecast with seasonality and the season-adjusted forecast."""
    extra = keep or []
    return baselined.select(*FLAT_COLUMNS, "seasonality", season_adjusted(baselined, latest).alias("fcst_time_series"), *extra)


def profile_mean_forecast(flat: DataFrame, profile: DataFrame) -> DataFrame:
    """Per series, the mean unrounded profile value matched by its rows; 0.0 when none."""
    attached = attach_profile(flat, profile, rounded=False)
    return attached.groupBy(*SERIES).agg(F.coalesce(F.avg("seasonality"), F.lit(0.0)).alias("forecast"))


def forecast_result_table(seasonal: DataFrame, stats: DataFrame, latest: Column) -> DataFrame:
    """The fourteen-column result table; ``seasonal`` must carry the working column ``level``."""
    with_mean = attach_by_key(seasonal, stats.select(*SEGMENT, "qty_mean"), SEGMENT, how="left", name="segment-mean", sized=False)
    index = F.when(F.col("yearweek") > latest, F.lit(None).cast("double")).otherwise(ratio_or_zero("qty", "qty_mean"))
    return with_mean.select(
        F.col("regionSeg1").alias("REGIONSEG1"),
        F.col("productSeg2").alias("PRODUCTSEG2"),
        F.col("regionSeg2").alias("REGIONSEG2"),
        F.col("regionSeg3").alias("REGIONSEG3"),
        F.col("productSeg3").alias("PRODUCTSEG3"),
        F.col("yearweek").alias("YEARWEEK"),
        F.col("year").alias("YEAR"),
        F.col("week").alias("WEEK"),
        F.col("qty").alias("QTY"),
        F.col("level").alias("MA"),
        index.alias("SEASONALITY"),
        F.col("fcst").alias("FCST"),
        F.col("seasonality").alias("NEW_SEASONALITY"),
        F.col("fcst_time_series").alias("NEW_FCST"),
    )
