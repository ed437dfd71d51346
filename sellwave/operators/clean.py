"""One trustworthy sales row per series and week, and how completely the weeks were delivered.

Deliveries repeat rows, restate quantities and sometimes carry codes that the master tables do not confirm.
Codes are conformed first, because rows of one series may have come under different ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellwave.functions.weeks import week_ordinal, yearweek_from_ordinal, yearweek_week, yearweek_year
from sellwave.operators.series import successive_weeks
from sellwave.schema import SERIES
from sellwave.session import gathered

RETAILER = ["regionSeg1", "regionSeg2"]


def _last_by_code(master: DataFrame, code: str, values: list[str], key: str = "idx") -> DataFrame:
    """Per code, the values of its master row with the largest key."""
    return master.where(F.col(code).isNotNull()).groupBy(F.col(code).alias("_code")).agg(F.max_by(F.struct(*values), key).alias("_master"))


def conformed_codes(sales: DataFrame, sites: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sales with country and retailer as the site directory has them, and group as the catalog has it.

    A row whose site or item has no master row keeps its values.  The planner broadcasts a small master and otherwise
    joins by sort-merge, where adaptive execution splits a site or item with very many rows.
    """
    site = _last_by_code(sites, "site_code", ["country_code", "retailer_code"])
    item = _last_by_code(catalog, "item_code", ["group_code"])
    rows = sales.join(site, F.col("regionSeg3") == F.col("_code"), "left")
    rows = rows.withColumns(
        {name: F.when(F.col("_master").isNotNull(), F.col("_master")[code]).otherwise(F.col(name)) for name, code in zip(RETAILER, ["country_code", "retailer_code"], strict=True)}
    ).drop("_code", "_master")
    rows = rows.join(item, F.col("productSeg3") == F.col("_code"), "left")
    return rows.withColumn("productSeg2", F.when(F.col("_master").isNotNull(), F.col("_master.group_code")).otherwise(F.col("productSeg2"))).drop("_code", "_master")


def clean_sales(sales: DataFrame, sites: DataFrame, catalog: DataFrame, keys: list[str] = SERIES) -> DataFrame:
    """One row per series and week with the quantity received last, and how many ``deliveries`` it replaces.

    ``sales`` carries ``received_at``.  Of quantities received at the same time the largest counts; quantities are never
    added up.  The aggregate has a fixed size, so repeated rows never pile up in memory.
    """
    rows = gathered(conformed_codes(sales, sites, catalog), keys)
    last = rows.groupBy(*keys, "yearweek").agg(F.max(F.struct("received_at", "qty")).alias("_last"), F.count(F.lit(1)).alias("deliveries"))
    return last.select(
        *keys, "yearweek", yearweek_year("yearweek").alias("year"), yearweek_week("yearweek").alias("week"),
        F.col("_last.qty").alias("qty"), F.col("_last.received_at").alias("received_at"), "deliveries",
    )


def delivery_completeness(clean: DataFrame, latest: Column, lookback: int = 4, keys: list[str] = SERIES) -> DataFrame:
    """Per retailer and week, how many series were expected and how many of them were delivered.

    A series is expected in a week if it has a row in one of the ``lookback`` weeks before.  Each row answers for the weeks from
    the next one up to the series' next row, as far as ``lookback`` reaches, so every expected week is
    counted once without comparing rows; in most series that is one week a row.
    """
    rows = successive_weeks(clean, keys)
    until = F.least(F.col("_ord") + lookback, F.coalesce("_next", F.col("_ord") + lookback), week_ordinal(latest))
    expected = rows.where(F.col("_ord") < week_ordinal(latest)).select(*RETAILER, "_next", F.explode(F.sequence(F.col("_ord") + 1, until)).alias("_ord"))
    counts = expected.groupBy(*RETAILER, "_ord").agg(
        F.count(F.lit(1)).alias("expected"), F.count(F.when(F.col("_ord") == F.col("_next"), 1)).alias("delivered")
    )
    return counts.select(*RETAILER, yearweek_from_ordinal("_ord").alias("yearweek"), "expected", "delivered", (F.col("delivered") / F.col("expected")).alias("completeness"))
