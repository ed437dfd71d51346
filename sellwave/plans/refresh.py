"""Incremental refresh of the stored seasonality report with newly received sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellwave.operators import refresh as R
from sellwave.operators.seasonality import seasonality_report
from sellwave.operators.series import reread_history
from sellwave.plans.base import lineage_sales
from sellwave.plans.seasonality import SEASONALITY_REPORT_SQL
from sellwave.schema import SALES
from sellwave.session import materialize, work_dir
from sellwave.sources.tables import publish_parquet

# Rows received up to this instant (UTC) were in the stored report.
REFRESH_CUTOFF = "2024-01-01 00:00:00"


def _utc_micros(stamp: str) -> int:
    """Microseconds since the epoch of ``stamp`` read as a UTC wall-clock time."""
    moment = dt.datetime.fromisoformat(stamp).replace(tzinfo=dt.timezone.utc)
    return int(moment.timestamp()) * 1_000_000 + moment.microsecond


def refresh_report_after(spark: SparkSession, data_dir: str, cutoff: str = REFRESH_CUTOFF) -> DataFrame:
    """Build the report from rows received by ``cutoff``, store it, then merge in the later
    rows by rebuilding only the segments they touch; the refreshed report is published."""
    root = work_dir(spark, "report-refresh")
    received = F.unix_micros("received_at") <= F.lit(_utc_micros(cutoff))
    sales = materialize(lineage_sales(spark, data_dir).select(*SALES, received.alias("_stored")), "validated-sales")
    old, new = sales.where("_stored"), sales.where(~F.col("_stored"))
    stored = publish_parquet(seasonality_report(reread_history(old)), f"{root}/v1")
    merged = R.merge_report(stored, sales.select(*SALES), materialize(R.touched_segments(new), "touched-segments"))
    return publish_parquet(merged, f"{root}/v2")


def incremental_seasonality_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seasonality report refreshed with the sales received after the cutoff."""
    return refresh_report_after(spark, data_dir)


# A full rebuild over all rows, which the refreshed report must equal.
INCREMENTAL_SEASONALITY_REFRESH_SQL = SEASONALITY_REPORT_SQL
