"""Weekly totals of a segment split into trend, season and remainder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellwave.functions.weeks import week_ordinal, yearweek_from_ordinal, yearweek_week
from sellwave.operators.series import series_span_ends
from sellwave.schema import SEGMENT

#: Weeks on either side of a week that its trend averages over; the outermost two count half.
HALF_YEAR = 26


def segment_weeks(sales: DataFrame, keys: list[str] = SEGMENT) -> DataFrame:
    """Total ``qty_sum`` of every week from a segment's first to its last history week, week 53 left out.

    Gap filling would only add zeros, so the sales are added up as they are, combined map-side.  It matters for one thing: where a
    series starts or ends with a week 53, its history goes on to the week beside that one.
    """
    ends = series_span_ends(sales).where("first_yearweek < last_yearweek")
    beside = F.array(
        F.when(yearweek_week("first_yearweek") == 53, week_ordinal("first_yearweek") + 1),
        F.when(yearweek_week("last_yearweek") == 53, week_ordinal("last_yearweek") - 1),
    )
    edges = ends.select(*keys, F.explode(beside).alias("_ord")).where("_ord is not null").select(*keys, "_ord", F.lit(0.0).alias("qty"))
    rows = sales.where("week <= 52").select(*keys, week_ordinal("yearweek").alias("_ord"), "qty").unionByName(edges)
    totals = rows.groupBy(*keys, "_ord").agg(F.sum("qty").alias("_sum"))
    # Each week also stands for the empty weeks up to the segment's next one.
    following = F.lead("_ord").over(Window.partitionBy(*keys).orderBy("_ord"))
    weeks = totals.withColumn("_until", F.coalesce(following - 1, "_ord")).select("*", F.explode(F.sequence("_ord", "_until")).alias("_week"))
    qty = F.when(F.col("_week") == F.col("_ord"), F.col("_sum")).otherwise(0.0)
    return weeks.select(*keys, yearweek_from_ordinal("_week").alias("yearweek"), qty.alias("qty_sum")).where(yearweek_week("yearweek") <= 52)


def _centred_mean(value: str, window) -> Column:
    """Mean over a year around each row, NULL where the year is not complete."""
    outer = F.lag(value, HALF_YEAR).over(window) + F.lead(value, HALF_YEAR).over(window)
    return (outer / 2 + F.sum(value).over(window.rowsBetween(1 - HALF_YEAR, HALF_YEAR - 1))) / (2 * HALF_YEAR)


def seasonal_decomposition(weeks: DataFrame, keys: list[str] = SEGMENT) -> DataFrame:
    """Add ``trend``, ``season`` and ``remainder`` to each segment's weekly totals.

    The trend is a centred moving average over 52 weeks, the season the mean distance from it in each week of the year, levelled to
    a mean of zero.  The windows hold one segment each, at most one row per week of history.
    """
    segment, of_year = Window.partitionBy(*keys), Window.partitionBy(*keys, "week")
    rows = weeks.withColumn("week", yearweek_week("yearweek")).withColumn("trend", _centred_mean("qty_sum", segment.orderBy("yearweek")))
    rows = rows.withColumn("_raw", F.avg(F.col("qty_sum") - F.col("trend")).over(of_year))
    once = F.when(F.row_number().over(of_year.orderBy("yearweek")) == 1, F.col("_raw"))
    rows = rows.withColumn("_once", once).withColumn("season", F.col("_raw") - F.avg("_once").over(segment))
    return rows.select(*keys, "yearweek", "qty_sum", "trend", "season", (F.col("qty_sum") - F.col("trend") - F.col("season")).alias("remainder"))
