"""Sales valued at the list prices in force when their weeks closed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellwave.functions.weeks import week_ordinal, yearweek_from_ordinal, yearweek_sub

#: Microseconds from the epoch to the close of week 0 of the week ordinal, and from one close to the next.
_FIRST_CLOSE, _WEEK = 11 * 86_400_000_000, 7 * 86_400_000_000


def _first_close_from(instant: Column) -> Column:
    """Ordinal of the first week that closed at an instant or after it."""
    since = F.unix_micros(instant) - _FIRST_CLOSE
    return ((since + F.pmod(-since, F.lit(_WEEK))) / _WEEK).cast("int")


def weekly_prices(history: DataFrame, first: int, last: int) -> DataFrame:
    """The ``price`` of every item in every week from ``first`` to ``last``, as far as the catalog held it when the week closed.

    A version becomes the range of weeks that closed while it was in force.  Versions that came and went
    within a week thereby vanish, and a price is looked up by item and week instead of by a range of times.  Of several
    keys with one item code the largest counts, even if its price is NULL.
    """
    start = F.greatest(F.coalesce(_first_close_from(F.col("valid_from")), F.lit(-(1 << 30))), week_ordinal(F.lit(first)))
    end = F.least(F.coalesce(_first_close_from(F.col("valid_to")) - 1, F.lit(1 << 30)), week_ordinal(F.lit(last)))
    ranges = history.select("item_code", "idx", "unit_price", start.alias("_from"), end.alias("_to")).where("_from <= _to")
    weeks = ranges.select("item_code", "idx", "unit_price", F.explode(F.sequence("_from", "_to")).alias("_week"))
    # Inside a struct a NULL price can win too.
    last_key = weeks.groupBy("item_code", "_week").agg(F.max_by(F.struct("unit_price"), "idx").alias("_top"))
    return last_key.select(F.col("item_code").alias("productSeg3"), yearweek_from_ordinal("_week").alias("yearweek"), F.col("_top.unit_price").alias("price"))


def priced_sales(clean: DataFrame, prices: DataFrame, keys: list[str]) -> DataFrame:
    """Quantity per ``keys``, item and week with its ``price``, NULL where there was none.

    The sales are added up first, so one item's many sites and series meet its price once.
    """
    sold = clean.groupBy(*dict.fromkeys([*keys, "productSeg3", "yearweek"])).agg(F.sum("qty").alias("qty"))
    return sold.join(prices, ["productSeg3", "yearweek"], "left")


def value_columns(amount: str, price: str = "price") -> tuple[Column, Column]:
    """Sums of ``amount`` times the price over the rows that have one, and of ``amount`` over the others."""
    value = F.coalesce(F.sum(F.col(amount) * F.col(price)), F.lit(0.0))
    return value, F.coalesce(F.sum(F.when(F.col(price).isNull(), F.col(amount))), F.lit(0.0))


def sales_revenue(clean: DataFrame, prices: DataFrame) -> DataFrame:
    """Weekly quantity, revenue and unpriced quantity per country and product group; returns reduce all three."""
    revenue, unpriced = value_columns("qty")
    keys = ["regionSeg1", "productSeg2", "yearweek"]
    return priced_sales(clean, prices, keys).groupBy(*keys).agg(F.sum("qty").alias("qty_sum"), revenue.alias("revenue"), unpriced.alias("unpriced_qty"))


def revenue_bridge(clean: DataFrame, prices: DataFrame, latest: Column) -> DataFrame:
    """Per country and product group, the steps from last year's revenue to this year's.

    This year is the 52 weeks ending at ``latest``, last year the 52 before them.  ``after_dropped`` leaves out products that did not
    sell in both years, ``after_volume`` has the others' new quantities at last year's mean prices, and ``after_price`` at this
    year's.  New products make up the rest of ``this_year``.  Sales without a price do not count.
    """
    keys, week = ["regionSeg1", "productSeg2"], F.col("yearweek")
    sales = clean.where((week > yearweek_sub(latest, 104)) & (week <= latest))
    priced = priced_sales(sales, prices, keys).where(F.col("price").isNotNull())
    now = week > yearweek_sub(latest, 52)
    total = lambda year, amount: F.sum(F.when(year, amount).otherwise(0.0))
    revenue = F.col("qty") * F.col("price")
    products = priced.groupBy(*keys, "productSeg3").agg(
        total(~now, F.col("qty")).alias("q0"), total(~now, revenue).alias("r0"), total(now, F.col("qty")).alias("q1"), total(now, revenue).alias("r1")
    )
    kept = (F.col("q0") > 0) & (F.col("q1") > 0)
    return products.groupBy(*keys).agg(
        F.sum("r0").alias("last_year"),
        total(kept, F.col("r0")).alias("after_dropped"),
        total(kept, F.col("q1") * F.col("r0") / F.when(kept, F.col("q0"))).alias("after_volume"),
        total(kept, F.col("r1")).alias("after_price"),
        F.sum("r1").alias("this_year"),
    )
