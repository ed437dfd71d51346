"""Incremental maintenance of the seasonality report.

A segment's report rows depend only on the sales of that segment (its series are filled
within their own spans, and its statistics pool only its own rows).  New rows therefore
change only the segments they belong to: those segments are rebuilt from all their sales,
and every other segment keeps its stored rows, which already equal a full rebuild.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from sellwave.operators.joins import filter_by_keys
from sellwave.operators.seasonality import seasonality_report
from sellwave.operators.series import reread_history
from sellwave.schema import REPORT_COLUMNS, SEGMENT


def touched_segments(new_sales: DataFrame) -> DataFrame:
    """Distinct segments of the newly arrived valid rows."""
    return new_sales.select(*SEGMENT).distinct()


def rebuild_segments(all_sales: DataFrame, touched: DataFrame) -> DataFrame:
    """The report rows of the ``touched`` segments, rebuilt from all their typed sales."""
    rows = filter_by_keys(all_sales, touched, SEGMENT, keep=True, name="touched-segments")
    return seasonality_report(reread_history(rows)).select(*REPORT_COLUMNS)


def merge_report(stored: DataFrame, all_sales: DataFrame, touched: DataFrame) -> DataFrame:
    """The refreshed report: stored rows of untouched segments plus rebuilt touched ones."""
    kept = filter_by_keys(stored.select(*REPORT_COLUMNS), touched, SEGMENT, keep=False, name="touched-segments")
    return kept.unionByName(rebuild_segments(all_sales, touched))

