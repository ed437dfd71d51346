"""Approximate aggregates stay inside their stated error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from sellwave.operators.approx import approx_segment_week_totals
from sellwave.plans import quality

from .oracle import duck


def _key(r):
    return (r["regionSeg1"], r["productSeg2"], r["regionSeg3"])


def test_series_per_segment(spark, small_dir):
    got = {_key(r): r["series_count"] for r in quality.approx_series_per_segment(spark, small_dir).collect()}
    rel = duck(small_dir).sql(quality.EXACT_SERIES_PER_SEGMENT_SQL)
    exact = {(a, b, c): n for a, b, c, n in rel.fetchall()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.02 * exact[k] + 1 for k in exact)


def test_quantiles_are_values_near_their_rank(spark, small_dir):
    got = {_key(r): (r["q50"], r["q90"]) for r in quality.approx_weekly_qty_quantiles(spark, small_dir).collect()}
    values = {(a, b, c): q for a, b, c, q in duck(small_dir).sql(quality.SEGMENT_QTY_VALUES_SQL).fetchall()}
    assert set(got) == set(values)
    for k, qs in values.items():
        n = len(qs)
        for est, p in zip(got[k], (0.5, 0.9)):
            assert est in qs
            positions = [i + 1 for i, v in enumerate(qs) if v == est]
            assert min(abs(pos - p * n) for pos in positions) <= 0.01 * n + 1


def test_sampled_totals_cover_every_group(spark, small_dir):
    got = {(*_key(r), r["yearweek"]) for r in quality.approx_segment_week_totals(spark, small_dir).collect()}
    assert got == {row[:4] for row in duck(small_dir).sql(quality.EXACT_SEGMENT_WEEK_TOTALS_SQL).fetchall()}


def test_sampled_totals_of_large_groups_are_close(spark):
    rows = spark.range(0, 200_000).select(
        F.lit("US").alias("regionSeg1"), F.lit("REF").alias("productSeg2"), F.pmod("id", F.lit(100)).cast("string").alias("regionSeg3"),
        F.lit(202401).alias("yearweek"), F.pmod(F.xxhash64("id"), F.lit(50)).cast("double").alias("qty"),
    )
    exact = {r["regionSeg3"]: r["total"] for r in rows.groupBy("regionSeg3").agg(F.sum("qty").alias("total")).collect()}
    got = {r["regionSeg3"]: r["qty_sum_est"] for r in approx_segment_week_totals(rows).collect()}
    assert got.keys() == exact.keys() and all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
