"""Forecasts for products that have hardly sold yet, from how comparable products started."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellwave.functions.weeks import week_ordinal, yearweek_from_ordinal
from sellwave.session import materialize

PRODUCT = ["regionSeg1", "productSeg2", "productSeg3"]
#: A product that has been on sale for fewer weeks is new; from then on its own level forecasts as well.
NEW_WEEKS = 4
#: Products selling within so many weeks of the oldest sale may have been launched before it.
KNOWN_AFTER = 13
#: How long ago a product that has not sold yet may have been launched by the catalog.
WAITING_WEEKS = 26
#: Starts of all groups that count as much as one group's own starts.
SHARED_STARTS = 5


def product_weeks(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Quantity per country, product and week (``_ord``), with the week of the product's first sale there (``_first``).

    The group is the catalog's, so that a product delivered under several groups does not look like several launches.
    """
    totals = sales.groupBy("regionSeg1", "productSeg3", week_ordinal("yearweek").alias("_ord")).agg(F.sum("qty").alias("qty"), F.max("productSeg2").alias("_sold_as"))
    groups = catalog.groupBy(F.col("item_code").alias("productSeg3")).agg(F.max_by("group_code", "idx").alias("_group"))
    product = Window.partitionBy("regionSeg1", "productSeg3")
    return totals.join(groups, "productSeg3", "left").select(
        "regionSeg1", F.coalesce("_group", F.max("_sold_as").over(product)).alias("productSeg2"), "productSeg3", "_ord", "qty", F.min("_ord").over(product).alias("_first")
    )


def start_curves(weeks: DataFrame, oldest: Column, latest: Column, ages: int) -> DataFrame:
    """Mean weekly quantity of a product group's launches at each ``age`` from 0, drawn towards that of all groups.

    A launch counts at the ages it has reached by ``latest``; weeks without sales count as 0.
    """
    launched = weeks.where(F.col("_first") >= oldest + KNOWN_AFTER)
    reached = F.sequence(F.lit(0), F.least(latest - F.col("_first"), F.lit(ages - 1)))
    starts = launched.where("_ord = _first").select("productSeg2", F.explode(reached).alias("age"), F.lit(0.0).alias("qty"), F.lit(1).alias("start"))
    sold = launched.where(F.col("_ord") < F.col("_first") + ages).select("productSeg2", (F.col("_ord") - F.col("_first")).alias("age"), "qty", F.lit(0).alias("start"))
    groups = starts.unionByName(sold).groupBy("productSeg2", "age").agg(F.sum("qty").alias("qty"), F.sum("start").alias("starts"))
    every = Window.partitionBy("age")
    shared = F.sum("qty").over(every) / F.sum("starts").over(every)
    return groups.select("productSeg2", "age", ((F.col("qty") + SHARED_STARTS * shared) / (F.col("starts") + SHARED_STARTS)).alias("curve"))


def new_item_forecast(sales: DataFrame, catalog: DataFrame, bounds: tuple[int, int], horizon: int = 4) -> DataFrame:
    """Quantities of new products per country in the ``horizon`` weeks after the latest one.

    ``bounds`` are the oldest and the latest ``yearweek`` of the sales.  A product that began to sell less than ``NEW_WEEKS`` weeks ago
    follows its group's start curve, scaled by how it has sold so far against that curve.  An active product that was due lately or
    is due within the horizon, but has sold nowhere, starts on the curve in the first possible week; each country expects the share of it
    that the group's products are sold there with.  Returns ``PRODUCT``, ``yearweek``, ``weeks_seen`` and ``fcst``.
    """
    oldest, latest = (week_ordinal(F.lit(week)) for week in bounds)
    weeks = materialize(product_weeks(sales, catalog), "product-weeks")
    curves = materialize(start_curves(weeks, oldest, latest, NEW_WEEKS + horizon), "start-curves")
    curve = curves.groupBy("productSeg2").agg(F.map_from_entries(F.collect_list(F.struct("age", "curve"))).alias("_curve")).withColumnRenamed("productSeg2", "_group")
    same_group = F.col("productSeg2").eqNullSafe(F.col("_group"))
    at = lambda age: F.coalesce(F.element_at("_curve", age.cast("int")), F.lit(0.0))

    young = weeks.where((F.col("_first") > latest - NEW_WEEKS + 1) & (F.col("_first") >= oldest + KNOWN_AFTER))
    seen = young.groupBy(*PRODUCT).agg(F.sum("qty").alias("_sold"), (latest - F.first("_first") + 1).cast("int").alias("weeks_seen"))
    usual = F.aggregate(F.sequence(F.lit(0), F.col("weeks_seen") - 1), F.lit(0.0), lambda total, age: total + at(age))
    started = seen.join(curve, same_group, "left").withColumn("_scale", F.greatest(F.lit(0.0), F.when(usual > 0, F.col("_sold") / usual).otherwise(1.0)))
    started = started.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_step"))
    known = started.select(*PRODUCT, "_step", "weeks_seen", (F.col("_scale") * at(F.col("weeks_seen") + F.col("_step") - 1)).alias("fcst"))

    products = weeks.where("_ord = _first")
    reach = products.groupBy("regionSeg1", "productSeg2").agg(F.countDistinct("productSeg3").alias("_here"))
    whole = products.groupBy(F.col("productSeg2").alias("_all_group")).agg(F.countDistinct("productSeg3").alias("_all"))
    shares = reach.join(whole, F.col("productSeg2").eqNullSafe(F.col("_all_group"))).select("regionSeg1", "productSeg2", (F.col("_here") / F.col("_all")).alias("_share"))
    due = week_ordinal("launch_yearweek") - latest
    waiting = catalog.where("status = 'active'").groupBy(F.col("item_code").alias("productSeg3")).agg(
        F.max_by(F.struct(F.col("group_code").alias("productSeg2"), due.alias("_due")), "idx").alias("_item")
    )
    waiting = waiting.select("productSeg3", "_item.*").where((F.col("_due") > -WAITING_WEEKS) & (F.col("_due") <= horizon)).join(products, "productSeg3", "left_anti")
    begins = F.greatest(F.col("_due"), F.lit(1))
    unsold = waiting.join(shares, "productSeg2").join(curve, same_group, "left").select("*", F.explode(F.sequence(begins, F.lit(horizon))).alias("_step"))
    fresh = unsold.select(*PRODUCT, "_step", F.lit(0).alias("weeks_seen"), (F.col("_share") * at(F.col("_step") - begins)).alias("fcst"))
    return known.unionByName(fresh).select(*PRODUCT, yearweek_from_ordinal(latest + F.col("_step")).alias("yearweek"), "weeks_seen", "fcst")
