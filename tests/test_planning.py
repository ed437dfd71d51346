"""Planning jobs on hand-made sales, and the laws that their results keep."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from sellwave.operators import decomposition as D
from sellwave.operators import launches as N
from sellwave.operators import planning as P
from sellwave.plans import planning
from sellwave.schema import CATALOG_SCHEMA, SEGMENT, SERIES

from .cases import BASE, sales

WEEKS = [year * 100 + week for year in (2021, 2022, 2023) for week in range(1, 53)]


def test_a_straight_trend_with_a_fixed_season_is_taken_apart(spark):
    season = [10.0 if week % 52 < 26 else -10.0 for week in range(52)]
    rows = sales(spark, [("I1", yearweek, 100 + place + season[yearweek % 100 - 1]) for place, yearweek in enumerate(WEEKS)])
    got = D.seasonal_decomposition(D.segment_weeks(rows)).orderBy("yearweek").collect()
    assert [r["yearweek"] for r in got] == WEEKS
    assert [place for place, r in enumerate(got) if r["trend"] is None] == [*range(26), *range(130, 156)]
    for place, r in enumerate(got):
        assert r["season"] == pytest.approx(season[r["yearweek"] % 100 - 1])
        if r["trend"] is not None:
            assert (r["trend"], r["remainder"]) == (pytest.approx(100 + place), pytest.approx(0, abs=1e-9))


def test_segments_reach_as_far_as_their_filled_series(spark):
    # I1 starts in a week 53, so its history begins a week later with an empty week; I2 has only that week and no history.
    rows = sales(spark, [("I1", 202053, 5), ("I1", 202103, 7), ("I2", 202053, 9, {"regionSeg3": "T2"})])
    assert [(r["regionSeg3"], r["yearweek"], r["qty_sum"]) for r in D.segment_weeks(rows).orderBy("yearweek").collect()] == [("T1", 202101, 0.0), ("T1", 202102, 0.0), ("T1", 202103, 7.0)]


def test_all_levels_of_the_plan_add_up(spark, odd_dir):
    plan = planning.demand_plan_rollup(spark, odd_dir).cache()
    totals = plan.groupBy("yearweek", "level").agg(*(F.round(F.sum(c), 6).alias(c) for c in ("series_count", "units", "value", "unpriced_units")))
    assert totals.count() == 16 and totals.drop("level").distinct().count() == 4


def test_a_missing_group_is_not_a_pooled_one(spark):
    future = sales(spark, [("I1", 202401, 0), ("I2", 202401, 0, {"productSeg2": None})]).select(*SERIES, "yearweek", F.lit(2.0).alias("units"))
    prices = P.current_prices(spark.createDataFrame([(1, "n", "I1", "G", 3.0, 1, 1, "active"), (2, "n", "I2", "G", 3.0, 1, 1, "active"), (3, "n", "I2", "G", None, 1, 1, "active")], CATALOG_SCHEMA))
    rows = {(r["level"], r["productSeg2"]): (r["series_count"], r["units"], r["value"], r["unpriced_units"]) for r in P.demand_plan_rollup(future, prices).collect()}
    assert rows[(2, None)] == (1, 2.0, 0.0, 2.0) and rows[(2, "PG01")] == (1, 2.0, 6.0, 0.0) and rows[(0, None)] == (2, 4.0, 6.0, 2.0)


@pytest.mark.parametrize("errors,low,high", [(12, 2, 11), (10, 1, 9), (11, 2, 10), (1, 1, 1), (0, None, None)])
def test_ranges_leave_out_a_tenth_on_either_side(spark, errors, low, high):
    schema = ", ".join(f"{c} string" for c in SERIES) + ", origin_yearweek int, step int, yearweek int, forecast double, actual double"
    series = tuple({**BASE, "productSeg3": "I1"}[c] for c in SERIES)
    past = [(*series, 202300 + n, 1, 202301 + n, 5.0, 5.0 + n) for n in range(errors, 0, -1)]
    row = P.forecast_ranges(spark.createDataFrame([*past, (*series, 202320, 1, 202321, 100.0, 0.0)], schema), F.lit(202320)).first()
    assert (row["yearweek"], row["origins"]) == (202321, errors)
    assert (row["low"], row["high"]) == (low and 100.0 + low, high and 100.0 + high)


def test_the_first_of_equally_good_methods_is_taken(spark):
    schema = ", ".join(f"{c} string" for c in SERIES) + ", yearweek int, flat double, seasonal double, smoothing double, profile double"
    row = lambda item, *values: (*({**BASE, "productSeg3": item}[c] for c in SERIES), 202401, *values)
    tested = spark.createDataFrame([row("A", 3.0, 5.0, 5.0000001, 9.0), row("B", 3.0, None, 1.0, 0.0), row("C", 2.0, 2.0, 2.0, 2.0)], schema)
    actual = sales(spark, [("A", 202401, 5)]).select(*SERIES, "yearweek", F.col("qty").alias("actual"))
    best = P.best_methods(tested, actual)
    assert {r["productSeg3"]: (r["method"], r["test_error"]) for r in best.collect()} == {"A": ("seasonal", 0.0), "B": ("profile", 0.0), "C": ("flat", 2.0)}
    unknown = spark.createDataFrame([row("B", 3.0, None, 1.0, None), row("D", 4.0, 1.0, 1.0, 1.0)], schema)
    assert {r["productSeg3"]: tuple(r)[-3:] for r in P.best_method_forecast(unknown, best).collect()} == {"B": ("profile", 0.0, 3.0), "D": ("flat", None, 4.0)}


def test_held_out_launches_are_forecast_better_than_by_their_level(spark):
    # Made-up launches: strong first weeks that fade, the stronger the product the higher.
    rng = random.Random(8)
    life = [40, 25, 15, 10, 8, 7, 6, 6]
    rows, actual = [("OLD", yearweek, 5) for yearweek in WEEKS], {}
    for number in range(120):
        begin, strength = rng.randrange(20, 110) if number < 100 else 117 - number % 3, rng.uniform(0.5, 2)
        for age, usual in enumerate(life):
            qty = max(0.0, usual * strength + rng.gauss(0, 1))
            if begin + age < 118:
                rows.append((f"I{number}", WEEKS[begin + age], qty))
            elif number >= 100:
                actual[(f"I{number}", WEEKS[begin + age])] = qty
    catalog = [(1, "n", "NEXT", "PG01", 1.0, 1, WEEKS[119], "active"), (2, "n", "GONE", "PG01", 1.0, 1, WEEKS[119], "discontinued"), (3, "n", "LATE", "PG01", 1.0, 1, WEEKS[130], "active")]
    got = N.new_item_forecast(sales(spark, rows), spark.createDataFrame(catalog, CATALOG_SCHEMA), (WEEKS[0], WEEKS[117])).collect()
    level = {item: [qty for code, _, qty in rows if code == item] for item, _ in actual}
    known = [r for r in got if r["weeks_seen"]]
    assert {r["productSeg3"] for r in known} == set(level)
    error = sum(abs(r["fcst"] - actual[(r["productSeg3"], r["yearweek"])]) for r in known)
    flat = sum(abs(sum(level[r["productSeg3"]]) / r["weeks_seen"] - actual[(r["productSeg3"], r["yearweek"])]) for r in known)
    assert error < flat / 2
    waiting = [r for r in got if not r["weeks_seen"]]
    assert [(r["productSeg3"], r["yearweek"]) for r in sorted(waiting, key=lambda r: r["yearweek"])] == [("NEXT", week) for week in WEEKS[119:122]]
    assert max(waiting, key=lambda r: r["fcst"])["yearweek"] == WEEKS[119]


def test_empty_sales(spark):
    none = sales(spark, [("I1", 202401, 1)]).where("false")
    assert D.seasonal_decomposition(D.segment_weeks(none)).collect() == []
    assert N.new_item_forecast(none, spark.createDataFrame([], CATALOG_SCHEMA), (1, 1)).collect() == []
    assert set(SEGMENT) < set(D.segment_weeks(none).columns)
