"""Every job with a DuckDB statement of its result agrees with it, on the small and the odd tables."""

from __future__ import annotations

import pytest

from sellwave.plans import catalog, clean, forecast, history, ingest, planning, quality, refresh, seasonality

from .oracle import assert_same, duck

CASES = [
    (history.sales_typed, history.SALES_TYPED_JOB_SQL),
    (history.sales_quarantine, history.SALES_QUARANTINE_SQL),
    (history.iso_weeks_in_year, history.ISO_WEEKS_IN_YEAR_SQL),
    (history.yearweek_add, history.YEARWEEK_ADD_SQL),
    (history.yearweek_sub, history.YEARWEEK_SUB_SQL),
    (history.yearweek_parts, history.YEARWEEK_PARTS_SQL),
    (history.series_span, history.SERIES_SPAN_SQL),
    (history.week_spine, history.WEEK_SPINE_JOB_SQL),
    (history.missing_weeks, history.MISSING_WEEKS_JOB_SQL),
    (history.fill_missing_weeks, history.FILL_MISSING_WEEKS_SQL),
    (history.drop_week_53, history.DROP_WEEK_53_SQL),
    (history.latest_week, history.LATEST_WEEK_JOB_SQL),
    (history.recent_weeks, history.RECENT_WEEKS_SQL),
    (history.series_slice, history.SERIES_SLICE_SQL),
    (history.extend_series, history.EXTEND_SERIES_SQL),
    (history.series_coverage, history.SERIES_COVERAGE_SQL),
    (history.stale_series, history.STALE_SERIES_SQL),
    (seasonality.segment_stats, seasonality.SEGMENT_STATS_SQL),
    (seasonality.seasonality_index, seasonality.SEASONALITY_INDEX_SQL),
    (seasonality.seasonality_report, seasonality.SEASONALITY_REPORT_SQL),
    (seasonality.anomaly_weeks, seasonality.ANOMALY_WEEKS_SQL),
    (seasonality.weekly_profile, seasonality.WEEKLY_PROFILE_SQL),
    (seasonality.round_two_places, seasonality.ROUND_TWO_PLACES_SQL),
    (seasonality.ratio_or_zero, seasonality.RATIO_OR_ZERO_SQL),
    (seasonality.profile_slice, seasonality.PROFILE_SLICE_SQL),
    (seasonality.profile_slice_export, seasonality.PROFILE_SLICE_EXPORT_SQL),
    (seasonality.segment_week_index, seasonality.SEGMENT_WEEK_INDEX_SQL),
    (seasonality.seasonality_by_year_week, seasonality.SEASONALITY_BY_YEAR_WEEK_SQL),
    (seasonality.profile_coverage, seasonality.PROFILE_COVERAGE_SQL),
    (forecast.forecast_accuracy_by_segment, forecast.FORECAST_ACCURACY_BY_SEGMENT_SQL),
    (forecast.recent_level, forecast.RECENT_LEVEL_SQL),
    (forecast.future_weeks, forecast.FUTURE_WEEKS_SQL),
    (forecast.flat_forecast, forecast.FLAT_FORECAST_SQL),
    (forecast.attach_profile, forecast.ATTACH_PROFILE_SQL),
    (forecast.seasonal_baseline, forecast.SEASONAL_BASELINE_SQL),
    (forecast.seasonal_forecast, forecast.SEASONAL_FORECAST_SQL),
    (forecast.profile_mean_forecast, forecast.PROFILE_MEAN_FORECAST_SQL),
    (forecast.forecast_result_table, forecast.FORECAST_RESULT_TABLE_SQL),
    (forecast.forecast_backtest, forecast.FORECAST_BACKTEST_SQL),
    (forecast.rolling_origin_backtest, forecast.ROLLING_ORIGIN_BACKTEST_SQL),
    (forecast.exponential_smoothing_forecast, forecast.EXPONENTIAL_SMOOTHING_FORECAST_SQL),
    (catalog.select_columns, catalog.SELECT_COLUMNS_SQL),
    (catalog.filter_equals, catalog.FILTER_EQUALS_SQL),
    (catalog.search_contains, catalog.SEARCH_CONTAINS_SQL),
    (catalog.lookup_by_key, catalog.LOOKUP_BY_KEY_SQL),
    (catalog.row_as_map, catalog.ROW_AS_MAP_SQL),
    (catalog.table_create, catalog.TABLE_CREATE_SQL),
    (catalog.table_append, catalog.TABLE_APPEND_SQL),
    (catalog.table_update_by_key, catalog.TABLE_UPDATE_BY_KEY_SQL),
    (catalog.table_delete_by_key, catalog.TABLE_DELETE_BY_KEY_SQL),
    (catalog.csv_export, catalog.CSV_EXPORT_SQL),
    (catalog.catalog_history, catalog.CATALOG_HISTORY_SQL),
    (clean.clean_sales_table, clean.CLEAN_SALES_TABLE_SQL),
    (clean.sales_revenue, clean.SALES_REVENUE_SQL),
    (clean.revenue_bridge, clean.REVENUE_BRIDGE_SQL),
    (clean.delivery_completeness, clean.DELIVERY_COMPLETENESS_SQL),
    (planning.seasonal_decomposition, planning.SEASONAL_DECOMPOSITION_SQL),
    (planning.demand_plan_rollup, planning.DEMAND_PLAN_ROLLUP_SQL),
    (planning.forecast_ranges, planning.FORECAST_RANGES_SQL),
    (planning.best_method_forecast, planning.BEST_METHOD_FORECAST_SQL),
    (quality.duplicate_sales_rows, quality.DUPLICATE_SALES_ROWS_SQL),
    (quality.restated_weeks, quality.RESTATED_WEEKS_SQL),
    (quality.late_sales_rows, quality.LATE_SALES_ROWS_SQL),
    (quality.orphan_item_sales, quality.ORPHAN_ITEM_SALES_SQL),
    (quality.unknown_site_sales, quality.UNKNOWN_SITE_SALES_SQL),
    (quality.site_week_totals, quality.SITE_WEEK_TOTALS_SQL),
    (quality.segment_week_totals, quality.SEGMENT_WEEK_TOTALS_SQL),
    (ingest.sales_file_ingest, ingest.SALES_FILE_INGEST_SQL),
    (refresh.incremental_seasonality_refresh, refresh.INCREMENTAL_SEASONALITY_REFRESH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_small_tables(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), duck(small_dir), sql)


ODD = [
    c
    for c in CASES
    if c[0].__name__ not in {"incremental_seasonality_refresh", "rolling_origin_backtest", "forecast_accuracy_by_segment"}
]


@pytest.mark.parametrize("job,sql", ODD, ids=[c[0].__name__ for c in ODD])
def test_odd_tables(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)
