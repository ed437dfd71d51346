"""Jobs that publish segment statistics, the seasonality report and week-of-year profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sellwave.operators import seasonality as Z
from sellwave.operators.series import reread_history
from sellwave.plans.base import HISTORY_SQL, PROFILE_COLS_SQL, SALES_COLS_SQL, SEGMENT_COLS_SQL, history_rows, typed_sales
from sellwave.plans.history import SLICE_KEY
from sellwave.session import published_dir, work_dir
from sellwave.sources.files import export_single_csv, read_csv_typed
from sellwave.sources.tables import publish_parquet


def segment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, sum, mean and population deviation of weekly quantity per segment."""
    return Z.segment_stats(history_rows(spark, data_dir))


SEGMENT_STATS_SQL = f"""
SELECT {SEGMENT_COLS_SQL}, count(*) AS size, sum(qty) AS qty_sum, sum(qty) / count(*) AS qty_mean,
       stddev_pop(qty) AS stdev
FROM ({HISTORY_SQL}) GROUP BY ALL
"""


def seasonality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every history row with its segment statistics and index."""
    hist = reread_history(typed_sales(spark, data_dir))
    return Z.seasonality_index(hist, Z.segment_stats(hist))


SEASONALITY_INDEX_SQL = f"""
WITH h AS ({HISTORY_SQL}),
st AS (SELECT {SEGMENT_COLS_SQL}, count(*) AS size, avg(qty) AS qty_mean, stddev_pop(qty) AS stdev FROM h GROUP BY ALL)
SELECT {', '.join('h.' + c for c in SALES_COLS_SQL.split(', '))}, st.size, st.qty_mean, st.stdev,
       CASE WHEN st.qty_mean = 0 THEN 0.0 ELSE h.qty / st.qty_mean END AS seasonality
FROM h JOIN st ON h.regionSeg1 IS NOT DISTINCT FROM st.regionSeg1
  AND h.productSeg2 IS NOT DISTINCT FROM st.productSeg2 AND h.regionSeg3 IS NOT DISTINCT FROM st.regionSeg3
"""


def seasonality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, fill, drop week 53 and index; the report is written and read back."""
    report = Z.seasonality_report(reread_history(typed_sales(spark, data_dir)))
    return publish_parquet(report, work_dir(spark, "seasonality-report"))


SEASONALITY_REPORT_SQL = SEASONALITY_INDEX_SQL


def anomaly_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows more than three population deviations from their segment mean."""
    return Z.anomaly_weeks(seasonality_index(spark, data_dir))


ANOMALY_WEEKS_SQL = f"""
SELECT {SALES_COLS_SQL}, qty_mean, stdev, (qty - qty_mean) / stdev AS z
FROM ({SEASONALITY_INDEX_SQL}) WHERE stdev > 0 AND abs(qty - qty_mean) > 3 * stdev
"""


def weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean weekly quantity per profile key and week of the year."""
    return Z.weekly_profile(history_rows(spark, data_dir))


WEEKLY_PROFILE_SQL = f"SELECT {PROFILE_COLS_SQL}, week, avg(qty) AS qty_mean FROM ({HISTORY_SQL}) GROUP BY ALL"


def round_two_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each profile value rounded to two places, halves toward positive infinity."""
    return Z.rounded_profile(weekly_profile(spark, data_dir))


ROUND_TWO_PLACES_SQL = f"SELECT *, floor(qty_mean * 100 + 0.5) / 100 AS rounded FROM ({WEEKLY_PROFILE_SQL})"


def ratio_or_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative profile: each week's mean over its key's mean of weekly means."""
    return Z.relative_profile(weekly_profile(spark, data_dir))


RATIO_OR_ZERO_SQL = f"""
SELECT {PROFILE_COLS_SQL}, week,
       CASE WHEN m = 0 THEN 0.0 ELSE qty_mean / m END AS ratio
FROM (SELECT *, avg(qty_mean) OVER (PARTITION BY {PROFILE_COLS_SQL}) AS m FROM ({WEEKLY_PROFILE_SQL}))
"""


def profile_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The week-of-year profile of the hot online store's refrigerators."""
    return Z.profile_slice(weekly_profile(spark, data_dir), **SLICE_KEY)


PROFILE_SLICE_SQL = f"""
SELECT * FROM ({WEEKLY_PROFILE_SQL})
WHERE regionSeg1 = 'US' AND productSeg2 = 'REF' AND regionSeg2 = 'RT-US-01' AND regionSeg3 = 'US01S001'
"""


def profile_slice_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same profile slice delivered as one CSV file with a header, replacing the last delivery, read back."""
    sliced = profile_slice(spark, data_dir)
    path = published_dir(spark, "profile-slice")
    export_single_csv(sliced, path)
    return read_csv_typed(spark, path, sliced.schema)


PROFILE_SLICE_EXPORT_SQL = PROFILE_SLICE_SQL


def segment_week_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment, each week of the year's mean quantity over the segment mean."""
    hist = reread_history(typed_sales(spark, data_dir))
    return Z.segment_week_index(hist, Z.segment_stats(hist))


SEGMENT_WEEK_INDEX_SQL = f"""
WITH h AS ({HISTORY_SQL})
SELECT w.{SEGMENT_COLS_SQL.replace(', ', ', w.')}, w.week, w.week_mean,
       CASE WHEN s.qty_mean = 0 THEN 0.0 ELSE w.week_mean / s.qty_mean END AS week_index
FROM (SELECT {SEGMENT_COLS_SQL}, week, avg(qty) AS week_mean FROM h GROUP BY ALL) w
JOIN (SELECT {SEGMENT_COLS_SQL}, avg(qty) AS qty_mean FROM h GROUP BY ALL) s
  ON w.regionSeg1 IS NOT DISTINCT FROM s.regionSeg1 AND w.productSeg2 IS NOT DISTINCT FROM s.productSeg2
 AND w.regionSeg3 IS NOT DISTINCT FROM s.regionSeg3
"""


def seasonality_by_year_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment, the seasonality index of each week of each year: the week's mean
    quantity in that year over the segment's overall mean (0.0 when that mean is 0)."""
    hist = reread_history(typed_sales(spark, data_dir))
    return Z.segment_year_week_index(hist, Z.segment_stats(hist))


SEASONALITY_BY_YEAR_WEEK_SQL = f"""
WITH h AS ({HISTORY_SQL})
SELECT w.{SEGMENT_COLS_SQL.replace(', ', ', w.')}, w.year, w.week, w.week_mean,
       CASE WHEN s.qty_mean = 0 THEN 0.0 ELSE w.week_mean / s.qty_mean END AS week_index
FROM (SELECT {SEGMENT_COLS_SQL}, year, week, avg(qty) AS week_mean FROM h GROUP BY ALL) w
JOIN (SELECT {SEGMENT_COLS_SQL}, avg(qty) AS qty_mean FROM h GROUP BY ALL) s
  ON w.regionSeg1 IS NOT DISTINCT FROM s.regionSeg1 AND w.productSeg2 IS NOT DISTINCT FROM s.productSeg2
 AND w.regionSeg3 IS NOT DISTINCT FROM s.regionSeg3
"""


def profile_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per profile key: how many weeks of the year have history, from how many years."""
    return Z.profile_coverage(history_rows(spark, data_dir))


PROFILE_COVERAGE_SQL = f"""
SELECT {PROFILE_COLS_SQL}, CAST(count(DISTINCT week) AS INTEGER) AS weeks_with_history,
       CAST(count(DISTINCT year) AS INTEGER) AS years, count(*) AS rows
FROM ({HISTORY_SQL}) GROUP BY ALL
"""
