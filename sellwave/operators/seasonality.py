"""Seasonality statistics: segment statistics, the index, week-of-year profiles.

Segment statistics and profiles are plain grouped aggregates, so Spark combines them
map-side before the shuffle: a hot segment (one site holds about a tenth of all rows) sends
one partial row per task, not its rows.  The index joins the statistics back to the rows
with a size-checked broadcast instead of a window over the segment, which would put a
whole segment into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellwave.functions.numbers import ratio_or_zero, round_two_places
from sellwave.operators.joins import attach_by_key
from sellwave.schema import PROFILE, SALES, SEGMENT


def mean_quantity(hist: DataFrame) -> Column:
    """The mean ``qty`` of delivered rows; a table of weekly totals says in ``rows`` how many each total stands for."""
    return F.sum("qty") / F.sum("rows") if "rows" in hist.columns else F.avg("qty")


def segment_means(hist: DataFrame, keys: list[str] = SEGMENT) -> DataFrame:
    """Mean ``qty`` per segment."""
    return hist.groupBy(*keys).agg(mean_quantity(hist).alias("qty_mean"))


def segment_stats(hist: DataFrame, keys: list[str] = SEGMENT) -> DataFrame:
    """Row count, sum, mean and population standard deviation of ``qty`` per segment."""
    agg = hist.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("size"),
        F.sum("qty").alias("qty_sum"),
        F.stddev_pop("qty").alias("stdev"),
    )
    return agg.select(*keys, "size", "qty_sum", (F.col("qty_sum") / F.col("size")).alias("qty_mean"), "stdev")


def seasonality_index(hist: DataFrame, stats: DataFrame, keys: list[str] = SEGMENT) -> DataFrame:
    """Each history row with its segment's size, mean and deviation and ``qty / mean``."""
    lookup = stats.select(*keys, "size", "qty_mean", "stdev")
    joined = attach_by_key(hist, lookup, keys, how="inner", name="segment-stats")
    return joined.select(*SALES, "size", "qty_mean", "stdev", ratio_or_zero("qty", "qty_mean").alias("seasonality"))


def seasonality_report(hist: DataFrame) -> DataFrame:
    """The seasonality report: every history row with its segment statistics and index."""
    return seasonality_index(hist, segment_stats(hist))


def weekly_profile(hist: DataFrame, keys: list[str] = PROFILE) -> DataFrame:
    """Mean ``qty`` for each week of the year per profile key, pooling items and years."""
    return hist.groupBy(*keys, "week").agg(mean_quantity(hist).alias("qty_mean"))


def profile_slice(
    profile: DataFrame, region_seg1: str, product_seg2: str, region_seg2: str, region_seg3: str
) -> DataFrame:
    """One profile key's weeks, flattened to the four key columns, week and qty_mean."""
    return profile.where(
        (F.col("regionSeg1") == region_seg1)
        & (F.col("productSeg2") == product_seg2)
        & (F.col("regionSeg2") == region_seg2)
        & (F.col("regionSeg3") == region_seg3)
    ).select(*PROFILE, "week", "qty_mean")


def rounded_profile(profile: DataFrame) -> DataFrame:
    """Profile rows with ``rounded`` = qty_mean to two places, halves toward +infinity."""
    return profile.select(*PROFILE, "week", "qty_mean", round_two_places("qty_mean").alias("rounded"))


def relative_profile(profile: DataFrame, keys: list[str] = PROFILE) -> DataFrame:
    """Each profile week's mean over the mean of its key's weekly means (0.0 when 0)."""
    key_mean = profile.groupBy(*keys).agg(F.avg("qty_mean").alias("_m"))
    joined = attach_by_key(profile, key_mean, keys, how="inner", name="profile-key-mean", sized=False)
    return joined.select(*keys, "week", ratio_or_zero("qty_mean", "_m").alias("ratio"))


def segment_week_index(hist: DataFrame, stats: DataFrame, keys: list[str] = SEGMENT) -> DataFrame:
    """Per segment and week of the year: mean qty in that week over the segment mean."""
    weekly = hist.groupBy(*keys, "week").agg(F.avg("qty").alias("week_mean"))
    joined = attach_by_key(weekly, stats.select(*keys, "qty_mean"), keys, how="inner", name="segment-mean")
    return joined.select(*keys, "week", "week_mean", ratio_or_zero("week_mean", "qty_mean").alias("week_index"))


def anomaly_weeks(indexed: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Index rows more than ``threshold`` population deviations away from the segment mean."""
    flagged = indexed.where((F.col("stdev") > 0) & (F.abs(F.col("qty") - F.col("qty_mean")) > threshold * F.col("stdev")))
    return flagged.select(*SALES, "qty_mean", "stdev", ((F.col("qty") - F.col("qty_mean")) / F.col("stdev")).alias("z"))


def segment_year_week_index(hist: DataFrame, stats: DataFrame, keys: list[str] = SEGMENT) -> DataFrame:
    """Per segment, year and week: mean qty of that week in that year over the segment mean."""
    weekly = hist.groupBy(*keys, "year", "week").agg(F.avg("qty").alias("week_mean"))
    joined = attach_by_key(weekly, stats.select(*keys, "qty_mean"), keys, how="inner", name="segment-mean")
    return joined.select(*keys, "year", "week", "week_mean", ratio_or_zero("week_mean", "qty_mean").alias("week_index"))


def profile_coverage(hist: DataFrame, keys: list[str] = PROFILE) -> DataFrame:
    """Per profile key: weeks of the year with history, years they come from, and rows."""
    return hist.groupBy(*keys).agg(
        F.countDistinct("week").cast("int").alias("weeks_with_history"),
        F.countDistinct("year").cast("int").alias("years"),
        F.count(F.lit(1)).alias("rows"),
    )
