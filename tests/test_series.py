"""Gap filling, spans and the recent window on hand-computed cases."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from sellwave.operators import series as S

from .cases import sales


def _missing(spark, weeks):
    df = sales(spark, [("I1", w, 1) for w in weeks])
    return sorted(r["yearweek"] for r in S.missing_weeks(df).collect())


def test_missing_weeks_cases(spark):
    assert _missing(spark, [201601]) == []
    assert _missing(spark, [201550, 201553]) == [201551, 201552]
    assert _missing(spark, [202051, 202102]) == [202052, 202053, 202101]
    assert _missing(spark, [202152, 202201]) == []


def test_fill_keeps_rows_repeats_and_sum(spark):
    df = sales(spark, [("I1", 201548, 4), ("I1", 201548, 8), ("I1", 201551, 8), ("I2", 201540, 7)])
    filled = S.fill_missing_weeks(df)
    rows = sorted((r["productSeg3"], r["yearweek"], r["qty"]) for r in filled.collect())
    assert rows == [
        ("I1", 201548, 4.0), ("I1", 201548, 8.0), ("I1", 201549, 0.0), ("I1", 201550, 0.0), ("I1", 201551, 8.0),
        ("I2", 201540, 7.0),
    ]
    again = S.fill_missing_weeks(filled)
    assert again.count() == filled.count()
    assert filled.agg(F.sum("qty")).first()[0] == df.agg(F.sum("qty")).first()[0]


def test_null_keys_form_their_own_series(spark):
    df = sales(spark, [("I1", 201601, 1), ("I1", 201603, 1, {"productSeg2": None})])
    assert S.missing_weeks(df).count() == 0
    assert S.series_span(df).count() == 2


def test_week_53_is_filled_then_dropped(spark):
    df = sales(spark, [("I1", 201551, 10), ("I1", 201553, 99), ("I1", 201602, 20)])
    hist = S.history(df)
    rows = sorted((r["yearweek"], r["qty"]) for r in hist.collect())
    assert rows == [(201551, 10.0), (201552, 0.0), (201601, 0.0), (201602, 20.0)]


def test_spine_and_coverage(spark):
    df = sales(spark, [("I1", 202051, 1), ("I1", 202102, 2), ("I1", 202102, 3)])
    spine = sorted(r["yearweek"] for r in S.week_spine(S.series_span(df)).collect())
    assert spine == [202051, 202052, 202053, 202101, 202102]
    cov = S.series_coverage(df).first()
    assert (cov["span_weeks"], cov["observed_weeks"], cov["missing_weeks"]) == (5, 2, 3)
    assert abs(cov["coverage"] - 0.4) < 1e-12


def test_recent_window_counts_week_53(spark):
    df = sales(spark, [("I1", w, 1) for w in [202050, 202051, 202052, 202053, 202101]])
    hist = S.history(df)
    recent = S.recent_weeks(hist, F.lit(202101))
    assert sorted(r["yearweek"] for r in recent.collect()) == [202051, 202052, 202101]


def test_extend_series_per_series_horizon(spark):
    df = sales(spark, [("I1", 202052, 1), ("I2", 202010, 1)])
    got = sorted((r["productSeg3"], r["yearweek"], r["week"]) for r in S.extend_series(df).collect())
    assert got[:4] == [("I1", 202053, 53), ("I1", 202101, 1), ("I1", 202102, 2), ("I1", 202103, 3)]
    assert [g[1] for g in got[4:]] == [202011, 202012, 202013, 202014]


def test_stale_series(spark):
    df = sales(spark, [("I1", 201548, 4), ("I1", 201551, 8), ("I2", 201540, 7)])
    latest = F.lit(201551)
    stale = S.stale_series(df, S.recent_weeks(S.history(df), latest), latest).collect()
    assert [(r["productSeg3"], r["last_yearweek"], r["weeks_silent"]) for r in stale] == [("I2", 201540, 11)]


def test_heavily_repeated_series_fills_once(spark):
    rows = [("I1", 202001, 1)] * 500 + [("I1", 202005, 2)] * 300 + [("I2", 202003, 4)]
    df = sales(spark, rows)
    filled = S.fill_missing_weeks(df)
    got = sorted((r["productSeg3"], r["yearweek"]) for r in filled.where(F.col("qty") == 0).collect())
    assert got == [("I1", 202002), ("I1", 202003), ("I1", 202004)]
    assert filled.count() == len(rows) + 3


def test_recent_history_is_the_recent_part_of_the_filled_history(spark):
    draw = random.Random(3)
    weeks = [*range(202045, 202054), *range(202101, 202105)]
    rows = [(f"I{i}", yw, draw.randint(-2, 9)) for i in range(40) for yw in weeks if draw.random() < 0.35 for _ in range(draw.choice((1, 1, 2)))]
    df = sales(spark, rows)
    for latest, lookback in ((202104, 4), (202102, 4), (202104, 9), (202104, 1)):
        cut = df.where(F.col("yearweek") <= latest)
        expected = S.recent_weeks(S.history(cut), F.lit(latest), lookback)
        got = S.recent_history(cut, F.lit(latest), lookback)
        assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))


def test_weekly_history_stands_for_all_history_rows(spark):
    draw = random.Random(8)
    rows = [(f"I{i}", yw, draw.randint(0, 9)) for i in range(6) for yw in (*range(202045, 202054), *range(202101, 202112)) for _ in range(draw.randint(0, 3))]
    df = sales(spark, [*rows, ("I9", 202053, 4)])
    sums = [F.count("*"), F.sum("qty")]
    expected = S.history(df).groupBy("productSeg3", "yearweek", "year", "week").agg(*sums).collect()
    got = S.weekly_history(S.weekly_sales(df)).select("productSeg3", "yearweek", "year", "week", "rows", "qty").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, expected))


def test_successive_weeks_across_years_and_repeats(spark):
    df = sales(spark, [("I1", yw, 1) for yw in (202051, 202053, 202053, 202101, 202302)] + [("I2", 202153 - 1, 1)])
    rows = S.successive_weeks(df).select("productSeg3", *(S.yearweek_from_ordinal(c).alias(c) for c in ("_ord", "_next"))).collect()
    assert sorted((tuple(r) for r in rows), key=str) == [
        ("I1", 202051, 202053), ("I1", 202053, 202101), ("I1", 202101, 202302), ("I1", 202302, None), ("I2", 202152, None)
    ]
    assert S.weeks_by_year(df).count() == 4


def test_reread_history_looks_for_missing_weeks_once(spark, capsys):
    df = sales(spark, [("I1", 202051, 3), ("I1", 202102, 4), ("I1", 202102, 4)])
    written = S.reread_history(df)
    assert sorted(map(tuple, written.collect()), key=str) == sorted(map(tuple, S.history(df).collect()), key=str)
    written.explain()
    assert "Window" not in capsys.readouterr().out


def test_series_sales_hold_the_history_in_order(spark):
    draw = random.Random(5)
    weeks = (*range(202050, 202054), *range(202101, 202104), 202153 - 1, 202202)
    rows = [(f"I{i}", yw, draw.randint(1, 9)) for i in range(30) for yw in weeks if draw.random() < 0.4 for _ in range(draw.choice((1, 2)))]
    df = sales(spark, [*rows, ("I90", 202053, 4), ("I91", 202053, 4), ("I91", 202103, 2)])
    for latest in (202202, 202102):
        expected: dict = {}
        hist = S.history(df.where(F.col("yearweek") <= latest))
        for r in hist.groupBy("productSeg3", "yearweek").agg(F.sum("qty").alias("q")).orderBy("yearweek").collect():
            expected.setdefault(r["productSeg3"], []).append(r["q"])
        got = S.history_quantities(S.series_until(S.series_sales(df), F.lit(latest))).collect()
        assert {r["productSeg3"]: r["qs"] for r in got if r["qs"]} == expected
