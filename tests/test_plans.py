"""Plan checks: no Python in the core plans, filters reach the scan, no collect of data."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from pyspark.sql import functions as F

from sellwave.operators import backtest as B
from sellwave.operators.series import weekly_sales
from sellwave.plans import clean, forecast, history, quality, seasonality
from sellwave.plans.base import typed_sales, window_sales


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_core_plans_have_no_python(spark, small_dir):
    for job in (seasonality.seasonality_index, forecast.seasonal_forecast, history.fill_missing_weeks):
        plan = _plan(job(spark, small_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(history.latest_week(spark, small_dir))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scan and all("source_file" not in line and "received_at" not in line for line in scan)


def test_segment_stats_combine_before_shuffle(spark, small_dir):
    plan = _plan(seasonality.segment_stats(spark, small_dir))
    assert "partial_" in plan


def test_index_broadcasts_statistics_and_keeps_rows_in_place(spark, small_dir):
    plan = _plan(seasonality.seasonality_index(spark, small_dir))
    head = plan.split("\n\n")[0]
    assert "BroadcastHashJoin" in head and "SortMergeJoin" not in head
    exchanges = [line for line in plan.splitlines() if "hashpartitioning(" in line]
    assert all("productSeg3" in line for line in exchanges), exchanges


def test_fill_has_no_join(spark, small_dir):
    head = _plan(history.fill_missing_weeks(spark, small_dir)).split("\n\n")[0]
    assert "Join" not in head


def test_recent_weeks_are_filtered_in_the_scan(spark, small_dir):
    plan = _plan(window_sales(spark, small_dir, F.lit(202402), 4))
    pushed = next(line for line in plan.splitlines() if "PushedFilters" in line)
    assert "GreaterThanOrEqual(yearweek,202351)" in pushed and "LessThanOrEqual(yearweek,202402)" in pushed


def test_forecasts_write_one_row_per_series_and_week(spark, scratch_dir, small_dir):
    source = spark.read.parquet(f"{small_dir}/sell_out_weekly.parquet")
    repeated = source.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(5)))).drop("_copy")
    repeated.write.parquet(f"{scratch_dir}/sell_out_weekly.parquet")
    once, often = (forecast.ForecastInputs(spark, folder) for folder in (small_dir, scratch_dir))
    assert often.weeks.count() == once.weeks.count() < source.count()
    assert often.profile().count() == once.profile().count()


@pytest.mark.parametrize(
    "job",
    [
        quality.duplicate_sales_rows,
        clean.clean_sales_rows,
        history.series_coverage,
        history.missing_weeks,
        lambda spark, folder: weekly_sales(typed_sales(spark, folder)),
    ],
    ids=["duplicates", "clean", "coverage", "missing", "weekly"],
)
def test_rows_are_shuffled_before_they_are_grouped(spark, small_dir, job):
    tree = _plan(job(spark, small_dir)).split("\n\n")[0].splitlines()
    sales = tree[: next(n for n, line in enumerate(tree) if "Scan parquet" in line)]
    assert "Exchange" in next(line for line in reversed(sales) if "Exchange" in line or "Aggregate" in line)


def test_seasonality_index_writes_no_copy_of_the_sales(spark, small_dir):
    read = seasonality.seasonality_index(spark, small_dir).inputFiles()
    assert any("sell_out_weekly" in path for path in read) and not any("typed-sales" in path for path in read)


def test_history_of_written_series_needs_no_shuffle(spark, small_dir):
    inputs = forecast.ForecastInputs(spark, small_dir)
    for table in (inputs.hist, B.smoothed_level(inputs.series)):
        assert "Exchange" not in _plan(table)
