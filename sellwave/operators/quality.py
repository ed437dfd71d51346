"""Data-quality checks on delivered sales: copies, restatements, lateness, unknown keys.

Each check aggregates before it joins: the sales are reduced to one row per item, site or
series-week first (map-side combined), and only those small results meet the master
tables.  A site that holds a large share of all rows therefore never concentrates rows in
one task.  The site directory is read from a Parquet file whose size the planner knows,
so it is broadcast by the planner's own size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellwave.functions.weeks import week_monday
from sellwave.operators.joins import attach_by_key
from sellwave.schema import RAW_SALES, SERIES
from sellwave.session import gathered

_DAY_MICROS = 86_400 * 1_000_000


def duplicate_rows(raw: DataFrame, columns: list[str] = RAW_SALES) -> DataFrame:
    """Rows delivered more than once, identical in every column, with their copy count."""
    return gathered(raw.select(*columns), columns).groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def restated_weeks(sales: DataFrame, keys: list[str] = SERIES) -> DataFrame:
    """Series-weeks holding two or more distinct quantities, with first and last values.

    Rows are first combined per distinct quantity (count, earliest and latest arrival),
    then per series-week; both steps are fixed-size aggregates combined map-side, so even
    a series-week delivered very many times holds no growing buffer.  Ties on the earliest
    (latest) arrival take the smallest (largest) quantity, which is what ordering by
    ``(arrival, qty)`` gives for both ends.
    """
    per_qty = sales.groupBy(*keys, "yearweek", "qty").agg(
        F.count(F.lit(1)).alias("_n"), F.min("received_at").alias("_t0"), F.max("received_at").alias("_t1")
    )
    agg = per_qty.groupBy(*keys, "yearweek").agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_qty"),
        F.min_by("qty", F.struct(F.col("_t0"), F.col("qty"))).alias("first_qty"),
        F.max_by("qty", F.struct(F.col("_t1"), F.col("qty"))).alias("last_qty"),
    )
    return agg.where(F.col("distinct_qty") >= 2)


def week_close_micros(yw: str = "yearweek"):
    """Microseconds since the epoch of 00:00 UTC on the Monday after week ``yw``."""
    return (F.unix_date(F.date_add(week_monday(yw), 7)).cast("long") * _DAY_MICROS)


def late_rows(sales: DataFrame, grace_days: int = 14, keys: list[str] = SERIES) -> DataFrame:
    """Rows received more than ``grace_days`` after their week closed, with whole days late."""
    delay = F.unix_micros(F.col("received_at")) - week_close_micros()
    late = sales.withColumn("_delay", delay).where(F.col("_delay") > grace_days * _DAY_MICROS)
    return late.select(
        *keys, "yearweek", "qty", "received_at", F.floor(F.col("_delay") / _DAY_MICROS).cast("int").alias("days_late")
    )


def orphan_items(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Items sold with no product-master row: their row count and total quantity."""
    per_item = sales.groupBy("productSeg3").agg(F.count(F.lit(1)).alias("rows"), F.sum("qty").alias("qty_sum"))
    codes = catalog.select(F.col("item_code").alias("productSeg3")).where(F.col("productSeg3").isNotNull()).distinct()
    return per_item.join(codes, "productSeg3", "left_anti")


def _site_lookup(sites: DataFrame) -> DataFrame:
    return sites.select(
        F.col("site_code").alias("regionSeg3"),
        F.col("name").alias("site_name"),
        "retailer_code",
        "country_code",
    )


def unknown_sites(sales: DataFrame, sites: DataFrame) -> DataFrame:
    """Country, retailer and site combinations the site directory does not confirm."""
    combos = sales.groupBy("regionSeg1", "regionSeg2", "regionSeg3").agg(F.count(F.lit(1)).alias("rows"))
    lookup = _site_lookup(sites).where(F.col("regionSeg3").isNotNull()).withColumn("_known", F.lit(True))
    joined = attach_by_key(combos, lookup, ["regionSeg3"], how="left", name="site-directory", sized=False)
    differs = ~F.coalesce(F.col("retailer_code") == F.col("regionSeg2"), F.lit(False)) | ~F.coalesce(
        F.col("country_code") == F.col("regionSeg1"), F.lit(False)
    )
    problem = F.when(F.col("_known").isNull(), F.lit("unknown_site")).when(differs, F.lit("mismatch"))
    return joined.select("regionSeg1", "regionSeg2", "regionSeg3", problem.alias("problem"), "rows").where(
        F.col("problem").isNotNull()
    )


def site_week_totals(sales: DataFrame, sites: DataFrame) -> DataFrame:
    """Units sold per site and week, with the site's name, retailer and country."""
    totals = sales.groupBy("regionSeg3", "yearweek").agg(F.count(F.lit(1)).alias("rows"), F.sum("qty").alias("qty_sum"))
    lookup = _site_lookup(sites).where(F.col("regionSeg3").isNotNull())
    joined = attach_by_key(totals, lookup, ["regionSeg3"], how="left", name="site-directory", sized=False)
    return joined.select("regionSeg3", "yearweek", "rows", "qty_sum", "site_name", "retailer_code", "country_code")


def segment_week_totals(sales: DataFrame) -> DataFrame:
    """Valid rows and units sold per segment and week (map-side combined)."""
    return sales.groupBy("regionSeg1", "productSeg2", "regionSeg3", "yearweek").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("qty").alias("qty_sum")
    )
