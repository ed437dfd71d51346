"""Weekly series operators: spans, week spines, gap filling and the recent window.

A series is the six dimensions; NULL is an ordinary key value (``groupBy`` and
``eqNullSafe`` treat NULLs as equal).  A single series holds at most one row per week
plus repeats, so every shuffle keyed on the series is balanced even when one site or
country holds a large share of all rows; the per-series arrays below are bounded by the
length of the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellwave.functions.weeks import (
    week_ordinal,
    weeks_between,
    yearweek_add,
    yearweek_from_ordinal,
    yearweek_sub,
    yearweek_week,
    yearweek_year,
)
from sellwave.schema import SALES, SERIES
from sellwave.session import gathered, materialize


def _calendar(yw: Column) -> list[Column]:
    return [yw.alias("yearweek"), yearweek_year(yw).alias("year"), yearweek_week(yw).alias("week")]


def series_span(sales: DataFrame, keys: list[str] = SERIES) -> DataFrame:
    """First and last week of each series and its distinct observed weeks, ascending."""
    return sales.groupBy(*keys).agg(
        F.min("yearweek").alias("first_yearweek"),
        F.max("yearweek").alias("last_yearweek"),
        F.array_sort(F.collect_set("yearweek")).alias("weeks"),
    )


def series_span_ends(sales: DataFrame, keys: list[str] = SERIES) -> DataFrame:
    """First and last week of each series."""
    return sales.groupBy(*keys).agg(F.min("yearweek").alias("first_yearweek"), F.max("yearweek").alias("last_yearweek"))


def week_spine(span: DataFrame, keys: list[str] = SERIES) -> DataFrame:
    """Every ISO week from each series' first to its last week, inclusive."""
    ordinals = F.sequence(week_ordinal("first_yearweek"), week_ordinal("last_yearweek"))
    return span.select(*keys, F.explode(ordinals).alias("_ord")).select(
        *keys, yearweek_from_ordinal("_ord").alias("yearweek")
    )


def weeks_by_year(sales: DataFrame, keys: list[str] = SERIES) -> DataFrame:
    """Per series and ISO ``_year``, the weeks that have a row: week n is bit n of the number ``_weeks``.

    ``_first`` and ``_last`` are the labels of the earliest and latest of them.  A series is one row
    per year however many weeks it has and however many copies were delivered.
    """
    week = F.call_function("shiftleft", F.lit(1).cast("long"), yearweek_week("yearweek"))
    return sales.groupBy(*keys, yearweek_year("yearweek").alias("_year")).agg(
        F.bit_or(week).alias("_weeks"), F.min("yearweek").alias("_first"), F.max("yearweek").alias("_last")
    )


def successive_weeks(sales: DataFrame, keys: list[str] = SERIES) -> DataFrame:
    """Every week of a series that has a row, once, as the ordinal ``_ord``, with that of the series' next such week as ``_next``.

    Only the years of a series are sorted, not its weeks.  ``_next`` is NULL in the last week.
    """
    following = F.lead("_first").over(Window.partitionBy(*keys).orderBy("_year"))
    years = weeks_by_year(sales, keys).select(*keys, "_year", "_weeks", week_ordinal(following).alias("_after"))
    start = week_ordinal(F.col("_year") * 100 + 1)
    there = F.filter(F.sequence(start, start + 52), lambda _, place: F.getbit("_weeks", place + 1) == 1)
    listed = years.select(*keys, "_after", there.alias("_ord"))
    following_weeks = F.concat(F.slice("_ord", 2, 53), F.array("_after")).alias("_next")
    return listed.select(*keys, "_ord", following_weeks).select(*keys, F.inline(F.arrays_zip("_ord", "_next")))


def _gap_ordinals(sales: DataFrame, keys: list[str]) -> DataFrame:
    """Per series, the week ordinals inside its span that have no row."""
    pairs = successive_weeks(gathered(sales.select(*keys, "yearweek"), keys), keys).where(F.col("_next") > F.col("_ord") + 1)
    return pairs.select(*keys, F.explode(F.sequence(F.col("_ord") + 1, F.col("_next") - 1)).alias("_ord"))


def missing_weeks(sales: DataFrame, keys: list[str] = SERIES) -> DataFrame:
    """Weeks strictly inside each series' span with no row, one row per series and week."""
    return _gap_ordinals(sales, keys).select(*keys, yearweek_from_ordinal("_ord").alias("yearweek"))


def fill_missing_weeks(sales: DataFrame, keys: list[str] = SERIES) -> DataFrame:
    """All input rows unchanged plus a ``qty = 0`` row for each missing week.

    Only gaps inside a series' own span are filled; week 53 is filled where the year has
    one.  The input rows pass through without a shuffle; the zero rows come from the
    distinct weeks of each series (see ``successive_weeks``), for which only the series and week
    of each row are shuffled.  A hot site spreads over its many series.  There is no join with the sales.
    """
    return sales.select(*SALES).unionByName(_zero_weeks(sales, keys))


def _zero_weeks(sales: DataFrame, keys: list[str] = SERIES) -> DataFrame:
    return _gap_ordinals(sales, keys).select(*keys, *_calendar(yearweek_from_ordinal("_ord")), F.lit(0.0).alias("qty")).select(*SALES)


def drop_week_53(filled: DataFrame) -> DataFrame:
    """History rows: the filled rows with ``week <= 52``; real week-53 sales are dropped too."""
    return filled.where(F.col("week") <= 52)


def history(sales: DataFrame) -> DataFrame:
    """Typed sales, gap-filled, then without week 53: the rows that statistics use."""
    return drop_week_53(fill_missing_weeks(sales))


def reread_history(sales: DataFrame) -> DataFrame:
    """``history`` for jobs that read it several times: the rows of missing weeks are found once and written."""
    return drop_week_53(sales.select(*SALES).unionByName(materialize(_zero_weeks(sales), "missing-weeks")))


def series_sales(sales: DataFrame, keys: list[str] = SERIES) -> DataFrame:
    """One row per series: the weeks delivered for it, in order, in an array ``weeks`` with each week's count of ``rows`` and their summed ``qty``.

    Jobs write this table and take all history from it: gaps, past cuts and smoothing then need no further shuffle.
    """
    rows = gathered(sales.select(*keys, "yearweek", "qty"), keys)
    totals = rows.groupBy(*keys, "yearweek").agg(F.count(F.lit(1)).alias("rows"), F.sum("qty").alias("qty"))
    return totals.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("yearweek", "rows", "qty"))).alias("weeks"))


def series_until(series: DataFrame, latest: Column, keys: list[str] = SERIES) -> DataFrame:
    """``series_sales`` as they were at week ``latest``; series that began later are left out."""
    return series.select(*keys, F.filter("weeks", lambda week: week["yearweek"] <= latest).alias("weeks")).where(F.size("weeks") > 0)


def _with_next(*columns: str) -> Column:
    """The array ``weeks`` with these columns and the series' next delivered week as ``next``, NULL in the last."""
    following = F.slice("weeks.yearweek", 2, F.size("weeks")).alias("next")
    return F.arrays_zip(*(F.col(f"weeks.{c}").alias(c) for c in columns), following)


def series_by_week(series: DataFrame, keys: list[str] = SERIES) -> DataFrame:
    """``series_sales`` as one row per series and week, with the series' next delivered week as ``next``, NULL in the last."""
    weeks = series.select(*keys, F.inline(_with_next("yearweek", "rows", "qty")))
    return weeks.select(*keys, *_calendar(F.col("yearweek")), "rows", "qty", "next")


def weekly_sales(sales: DataFrame, keys: list[str] = SERIES) -> DataFrame:
    """One row per series and week that was delivered: how many ``rows`` it had, their summed ``qty`` and the ``next`` such week."""
    return series_by_week(series_sales(sales, keys), keys)


def weekly_history(weeks: DataFrame, keys: list[str] = SERIES) -> DataFrame:
    """The history of ``weekly_sales``: gaps count as one row that sold nothing, and week 53 is dropped.

    Means over it, weighted by ``rows``, are those over ``history`` of the delivered rows.
    """
    start, end = week_ordinal("yearweek") + 1, week_ordinal("next") - 1
    ordinals = weeks.where((F.col("next") != F.col("yearweek") + 1) & (start <= end)).select(*keys, F.explode(F.sequence(start, end)).alias("_ord"))
    gaps = ordinals.select(*keys, *_calendar(yearweek_from_ordinal("_ord")), F.lit(1).cast("long").alias("rows"), F.lit(0.0).alias("qty"))
    return drop_week_53(weeks.drop("next").unionByName(gaps))


def history_quantities(series: DataFrame, keys: list[str] = SERIES) -> DataFrame:
    """Per series of ``series_sales``, the quantities ``qs`` of its history weeks in order, 0.0 in gaps.

    Without week 53 every year has 52 weeks, so the weeks of a gap are counted from the labels.
    """

    def with_gap(week: Column) -> Column:
        label, following = week["yearweek"], week["next"]
        before = yearweek_year(label) * 52 + F.least(yearweek_week(label), F.lit(52))
        silent = yearweek_year(following) * 52 + yearweek_week(following) - before - 1
        sold = F.when(yearweek_week(label) <= 52, F.array(week["qty"])).otherwise(F.array().cast("array<double>"))
        return F.concat(sold, F.array_repeat(F.lit(0.0), F.coalesce(silent, F.lit(0))))

    return series.select(*keys, F.flatten(F.transform(_with_next("yearweek", "qty"), with_gap)).alias("qs"))


def weekly_totals(hist: DataFrame, keys: list[str] = SERIES) -> DataFrame:
    """One row per series and history week: the week's total quantity.  ``weekly_history`` has such rows already."""
    if "rows" in hist.columns:
        return hist.select(*keys, "yearweek", "week", F.col("qty").alias("q"))
    return hist.groupBy(*keys, "yearweek", "week").agg(F.sum("qty").alias("q"))


def latest_week(sales: DataFrame) -> DataFrame:
    """One row, ``latest_yearweek``: the forecast origin L, taken from valid raw rows."""
    return sales.agg(F.max("yearweek").alias("latest_yearweek"))


def latest_week_value(sales: DataFrame) -> Column:
    """L as a literal: one small aggregate is run first and its single value is returned.

    With L a literal, the window bounds, the target weeks of the profile and the future
    week labels are constant-folded by the optimizer instead of being derived per row.
    Returns NULL when there is no valid row.
    """
    value = latest_week(sales).first()[0]
    return F.lit(value).cast("int")


def recent_weeks(hist: DataFrame, latest: Column, lookback: int = 4) -> DataFrame:
    """History rows in the ``lookback`` ISO weeks ending at ``latest``, repeats kept."""
    if lookback < 1:
        raise ValueError("lookback must be at least 1")
    return hist.where((F.col("yearweek") > yearweek_sub(latest, lookback)) & (F.col("yearweek") <= latest))


def recent_history(
    sales: DataFrame, latest: Column, lookback: int = 4, keys: list[str] = SERIES, weeks: DataFrame | None = None
) -> DataFrame:
    """``recent_weeks(history(sales), latest, lookback)`` without filling the older weeks.

    A week of the window is a gap when its series has no row in it, but an earlier one and a
    later one.  One grouped pass gives each series' first and last week and which weeks of the
    window it has, so older rows leave one partial row per series and task.  With ``weeks``, which
    has every week of every series, ``sales`` needs to hold the window's rows only.
    """
    if lookback < 1:
        raise ValueError("lookback must be at least 1")
    week = F.col("yearweek")
    window = [yearweek_sub(latest, back) for back in range(lookback)]
    rows = drop_week_53(sales.where((week > yearweek_sub(latest, lookback)) & (week <= latest)))
    seen = [F.max(week == label).alias(f"_seen{back}") for back, label in enumerate(window)]
    spans = (sales if weeks is None else weeks).groupBy(*keys).agg(F.min(week).alias("_first"), F.max(week).alias("_last"), *seen)
    gaps = [
        F.when(~F.col(f"_seen{back}") & (F.col("_first") < label) & (F.col("_last") > label), label)
        for back, label in enumerate(window)
    ]
    open_weeks = spans.where(F.col("_last") > yearweek_sub(latest, lookback)).select(*keys, F.explode(F.array(*gaps)).alias("_gap"))
    fillers = open_weeks.where(F.col("_gap").isNotNull()).select(*keys, *_calendar(F.col("_gap")), F.lit(0.0).alias("qty"))
    return rows.select(*SALES).unionByName(drop_week_53(fillers).select(*SALES))


def series_slice(
    filled: DataFrame,
    region_seg1: str,
    product_seg2: str,
    region_seg2: str,
    region_seg3: str,
    yearweek: int,
    max_week: int = 10,
) -> DataFrame:
    """Filled rows of one country, group, retailer and site in one week, with week <= max_week."""
    return filled.where(
        (F.col("regionSeg1") == region_seg1)
        & (F.col("productSeg2") == product_seg2)
        & (F.col("regionSeg2") == region_seg2)
        & (F.col("regionSeg3") == region_seg3)
        & (F.col("yearweek") == yearweek)
        & (F.col("week") <= max_week)
    )


def horizon_steps(horizon: int) -> Column:
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    return F.explode(F.sequence(F.lit(1), F.lit(horizon)))


def extend_series(sales: DataFrame, horizon: int = 4, keys: list[str] = SERIES) -> DataFrame:
    """The ``horizon`` weeks after each series' own last week, with qty 0 and fcst 0."""
    last = sales.groupBy(*keys).agg(F.max("yearweek").alias("_last"))
    steps = last.select(*keys, "_last", horizon_steps(horizon).alias("_step"))
    return steps.select(
        *keys, *_calendar(yearweek_add(F.col("_last"), F.col("_step"))), F.lit(0.0).alias("qty"), F.lit(0.0).alias("fcst")
    )


def series_coverage(sales: DataFrame, keys: list[str] = SERIES) -> DataFrame:
    """How densely each series is observed between its first and last week."""
    agg = weeks_by_year(gathered(sales.select(*keys, "yearweek"), keys), keys).groupBy(*keys).agg(
        F.min("_first").alias("first_yearweek"),
        F.max("_last").alias("last_yearweek"),
        F.sum(F.bit_count("_weeks")).cast("int").alias("observed_weeks"),
    )
    span = (weeks_between("first_yearweek", "last_yearweek") + 1).cast("int")
    return agg.select(
        *keys,
        "first_yearweek",
        "last_yearweek",
        span.alias("span_weeks"),
        "observed_weeks",
        (span - F.col("observed_weeks")).cast("int").alias("missing_weeks"),
        (F.col("observed_weeks") / span).alias("coverage"),
    )


def stale_series(sales: DataFrame, recent: DataFrame, latest: Column, keys: list[str] = SERIES) -> DataFrame:
    """Series with no recent row, their last week and the ISO weeks since it up to L."""
    last = sales.groupBy(*keys).agg(F.max("yearweek").alias("last_yearweek"))
    active = recent.select(*keys).distinct()
    cond = [last[k].eqNullSafe(active[k]) for k in keys]
    stale = last.join(active, cond, "left_anti")
    return stale.select(
        *keys, "last_yearweek", weeks_between(F.col("last_yearweek"), latest).cast("int").alias("weeks_silent")
    )
