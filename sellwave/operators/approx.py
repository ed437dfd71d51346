"""Approximate aggregates: distinct series, quantiles and sampled totals per segment.

All three run as single grouped aggregates with fixed-size sketches (HyperLogLog++ and
Greenwald-Khanna), so their shuffles carry one partial sketch per task and group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellwave.schema import SEGMENT, SERIES

# Relative standard deviation of the distinct-series sketch; four of them stay within an error of 2%.
DISTINCT_RSD = 0.005
# Rank accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# Share of the rows that the sampled totals look at.  It keeps totals of 1,000 rows within 5%;
# where all groups are larger, a lower rate does as well.
SAMPLE_RATE = 0.95


def series_identity(keys: list[str] = SERIES) -> Column:
    """One text value per series that differs whenever any dimension differs (NULL too)."""
    parts = [F.coalesce(F.concat(F.length(k).cast("string"), F.lit(":"), F.col(k)), F.lit("~")) for k in keys]
    return F.concat_ws("|", *parts)


def approx_series_per_segment(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct series per segment."""
    return sales.groupBy(*SEGMENT).agg(F.approx_count_distinct(series_identity(), rsd).alias("series_count"))


def approx_quantiles(hist: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of weekly quantity per segment."""
    q = F.percentile_approx("qty", [0.5, 0.9], accuracy)
    return hist.groupBy(*SEGMENT).agg(q.alias("_q")).select(*SEGMENT, F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"))


def approx_segment_week_totals(sales: DataFrame, rate: float = SAMPLE_RATE, seed: int = 17) -> DataFrame:
    """Estimated weekly totals per segment from a random sample of rows, in one pass.

    Every row is sampled at the same rate; a group's total is its number of rows times the
    mean of its sampled ones.  Every group with rows appears, with 0 if none was sampled.
    """
    drawn = sales.select(*SEGMENT, "yearweek", F.when(F.rand(seed) < rate, F.col("qty")).alias("_qty"))
    return drawn.groupBy(*SEGMENT, "yearweek").agg(
        (F.count(F.lit(1)) * F.coalesce(F.avg("_qty"), F.lit(0.0))).alias("qty_sum_est")
    )
