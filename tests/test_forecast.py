"""The flat and seasonal forecasts on the documented cases, and the backtests."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from sellwave.functions.weeks import week_ordinal
from sellwave.operators import backtest as B
from sellwave.operators import forecast as FC
from sellwave.operators import series as S

from .cases import sales


def _seasonal(df, latest):
    hist = S.history(df)
    recent = S.recent_history(df, latest)
    flat = FC.flat_forecast(recent, latest)
    baselined = FC.seasonal_baseline(FC.attach_profile(flat, FC.profile_for_forecast(hist, latest)), latest)
    return FC.seasonal_forecast(baselined, latest)


def test_case_b_seasonal_forecast(spark):
    rows = [("I1", 201524 + k, 10 * (k + 1)) for k in range(8)] + [("I1", 201624 + k, 30 + 10 * k) for k in range(4)]
    df = sales(spark, rows)
    assert S.fill_missing_weeks(df).count() == 57 and S.history(df).count() == 56
    out = {r["yearweek"]: r for r in _seasonal(df, F.lit(201627)).collect()}
    assert sorted(out) == [201624, 201625, 201626, 201627, 201628, 201629, 201630, 201631]
    assert [out[w]["seasonality"] for w in sorted(out)] == [20.0, 30.0, 40.0, 50.0, 50.0, 60.0, 70.0, 80.0]
    assert all(out[w]["fcst"] == 0.0 and out[w]["fcst_time_series"] == 0.0 for w in (201624, 201625, 201626, 201627))
    got = [round(out[w]["fcst_time_series"], 6) for w in (201628, 201629, 201630, 201631)]
    assert got == [64.285714, 77.142857, 90.0, 102.857143]
    assert all(out[w]["fcst"] == 45.0 for w in (201628, 201629, 201630, 201631))


def test_case_c_duplicates_stale_and_missing_profile(spark):
    df = sales(spark, [("I1", 201548, 4), ("I1", 201548, 8), ("I1", 201551, 8), ("I2", 201540, 7)])
    out = _seasonal(df, F.lit(201551)).collect()
    assert len(out) == 9 and {r["productSeg3"] for r in out} == {"I1"}
    future = sorted((r["yearweek"], r["fcst"], r["seasonality"], r["fcst_time_series"]) for r in out if r["yearweek"] > 201551)
    assert future == [(201552, 4.0, None, None), (201553, 4.0, None, None), (201601, 4.0, None, None), (201602, 4.0, None, None)]


def test_recent_level_divides_by_rows_present(spark):
    df = sales(spark, [("I1", 201548, 4), ("I1", 201548, 8), ("I1", 201551, 8)])
    recent = S.recent_weeks(S.history(df), F.lit(201551))
    assert FC.recent_level(recent).first()["level"] == 4.0


def test_zero_baseline_gives_zero(spark):
    df = sales(spark, [("I1", 201601 + k, 0.0) for k in range(8)])
    out = _seasonal(df, F.lit(201604)).collect()
    future = [r["fcst_time_series"] for r in out if r["yearweek"] > 201604]
    assert future == [0.0, 0.0, 0.0, 0.0]


def _brute_level(rows, origin_yw, spark):
    cut = sales(spark, [r for r in rows if r[1] <= origin_yw])
    recent = S.recent_weeks(S.history(cut), F.lit(origin_yw))
    got = FC.recent_level(recent).collect()
    return got[0]["level"] if got else None


def test_backtest_levels_match_cut_and_rebuild(spark):
    rows = [("I1", 202040, 5), ("I1", 202044, 9), ("I1", 202053, 30), ("I1", 202102, 4), ("I1", 202102, 6), ("I1", 202110, 1)]
    df = sales(spark, rows)
    per_week = B.weekly_counts(df)
    origins = [202045, 202047, 202053, 202101, 202103, 202105]
    ords = [r[0] for r in spark.createDataFrame([(o,) for o in origins], "o int").select(week_ordinal("o")).collect()]
    got = B.backtest_rows(per_week, F.array(*[F.lit(o) for o in ords])).where(F.col("step") == 1).collect()
    by_origin = {r["origin_yearweek"]: r["forecast"] for r in got}
    for o in origins:
        expected = _brute_level(rows, o, spark)
        if expected is None:
            assert o not in by_origin
        else:
            assert math.isclose(by_origin[o], expected), (o, by_origin.get(o), expected)


def test_backtest_is_the_same_with_older_weeks_pooled(spark):
    draw = random.Random(5)
    rows = [(f"I{i}", yw, draw.randint(1, 9)) for i in range(12) for yw in range(202101, 202141) if draw.random() < 0.15 + i / 20]
    df = sales(spark, rows)
    ords = [r[0] for r in spark.createDataFrame([(o,) for o in (202120, 202128)], "o int").select(week_ordinal("o")).collect()]
    origins = F.array(*map(F.lit, ords))
    whole, pooled = (B.backtest_rows(B.weekly_counts(df, after), origins) for after in (None, F.lit(202116)))
    assert whole.count() > 0 and sorted(map(str, whole.collect())) == sorted(map(str, pooled.collect()))


def test_smoothing_follows_the_recursion(spark):
    qs = [10.0, 0.0, 20.0, 5.0]
    df = sales(spark, [("I1", 202001 + k, q) for k, q in enumerate(qs)])
    level = B.smoothed_level(S.history(df)).first()["level"]
    s = qs[0]
    for q in qs[1:]:
        s = 0.3 * q + 0.7 * s
    assert level == s
