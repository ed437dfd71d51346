"""Segment statistics and the seasonality index on the documented case."""

from __future__ import annotations

import math

from sellwave.operators import seasonality as Z
from sellwave.operators import series as S

from .cases import sales


def test_case_a_index(spark):
    df = sales(
        spark,
        [
            ("I1", 201551, 10), ("I1", 201553, 99), ("I1", 201602, 20),
            ("I2", 201601, 30, {"regionSeg2": "S2"}),
            ("I3", 201601, 5, {"productSeg2": "PG02"}), ("I3", 201602, -5, {"productSeg2": "PG02"}),
        ],
    )
    report = Z.seasonality_report(S.history(df))
    rows = {(r["productSeg3"], r["yearweek"]): r for r in report.collect()}
    assert len(rows) == 7
    i1 = rows[("I1", 201551)]
    assert i1["size"] == 5 and i1["qty_mean"] == 12.0 and math.isclose(i1["stdev"], 11.661904, abs_tol=1e-6)
    assert [round(rows[("I1", w)]["seasonality"], 6) for w in (201551, 201552, 201601, 201602)] == [0.833333, 0.0, 0.0, 1.666667]
    assert rows[("I2", 201601)]["seasonality"] == 2.5
    i3 = rows[("I3", 201601)]
    assert (i3["size"], i3["qty_mean"], i3["stdev"], i3["seasonality"]) == (2, 0.0, 5.0, 0.0)


def test_index_averages_one(spark):
    df = sales(spark, [("I1", 202001 + k, v) for k, v in enumerate([3, 0, 7, 2, 8])])
    report = Z.seasonality_report(S.history(df)).collect()
    assert math.isclose(sum(r["seasonality"] for r in report) / len(report), 1.0)


def test_relative_profile_and_rounding(spark):
    df = sales(spark, [("I1", 202001, 1.005), ("I1", 202002, 0.0)])
    profile = Z.weekly_profile(S.history(df))
    rounded = {r["week"]: r["rounded"] for r in Z.rounded_profile(profile).collect()}
    assert rounded == {1: 1.0, 2: 0.0}
    zero = sales(spark, [("I1", 202001, 0.0), ("I1", 202002, 0.0)])
    ratios = [r["ratio"] for r in Z.relative_profile(Z.weekly_profile(S.history(zero))).collect()]
    assert ratios == [0.0, 0.0]


def test_anomaly_beyond_three_deviations(spark):
    values = [0.0] * 15 + [10.0]
    df = sales(spark, [("I1", 202001 + k, v) for k, v in enumerate(values)])
    indexed = Z.seasonality_report(S.history(df))
    flagged = Z.anomaly_weeks(indexed).collect()
    assert [r["qty"] for r in flagged] == [10.0]
    assert math.isclose(flagged[0]["z"], (10 - 0.625) / math.sqrt(5.859375))
