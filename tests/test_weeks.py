"""ISO week arithmetic against Python's calendar and the documented vectors."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sellwave.functions import numbers, weeks


def _eval(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_weeks_in_year_vectors(spark):
    years = [2014, 2015, 2016, 2020, 2021, 1900, 2000, 2100]
    got = _eval(spark, [(y,) for y in years], "y int", weeks.iso_weeks_in_year("y"))
    assert got == [dt.date(y, 12, 28).isocalendar()[1] for y in years]
    assert got[:5] == [52, 53, 52, 53, 52]


def test_weeks_in_year_matches_calendar_for_three_centuries(spark):
    years = list(range(1900, 2201))
    got = _eval(spark, [(y,) for y in years], "y int", weeks.iso_weeks_in_year("y"))
    assert got == [dt.date(y, 12, 28).isocalendar()[1] for y in years]


def test_add_and_sub_vectors(spark):
    adds = [(201627, 4, 201631), (201552, 1, 201553), (201553, 1, 201601), (201452, 1, 201501), (201517, 104, 201716)]
    subs = [(201627, 4, 201623), (201602, 4, 201551), (201601, 1, 201553), (201501, 1, 201452)]
    got = _eval(spark, [(a, b) for a, b, _ in adds], "yw int, g int", weeks.yearweek_add(F.col("yw"), F.col("g")))
    assert got == [c for _, _, c in adds]
    got = _eval(spark, [(a, b) for a, b, _ in subs], "yw int, g int", weeks.yearweek_sub(F.col("yw"), F.col("g")))
    assert got == [c for _, _, c in subs]
    got = _eval(spark, [(201627, -4)], "yw int, g int", weeks.yearweek_add(F.col("yw"), F.col("g")))
    assert got == [201631]


def test_every_week_round_trips(spark):
    labels = []
    d = dt.date(1990, 1, 1)
    while d.year < 2041:
        y, w, _ = d.isocalendar()
        labels.append(y * 100 + w)
        d += dt.timedelta(days=7)
    df = spark.createDataFrame([(x,) for x in labels], "yw int")
    out = df.select(
        "yw",
        weeks.yearweek_from_ordinal(weeks.week_ordinal("yw")).alias("back"),
        weeks.yearweek_sub(weeks.yearweek_add(F.col("yw"), 7), 7).alias("undo"),
        weeks.week_ordinal("yw").alias("ord"),
    ).orderBy("yw").collect()
    assert all(r["back"] == r["yw"] and r["undo"] == r["yw"] for r in out)
    ords = [r["ord"] for r in out]
    assert ords == list(range(ords[0], ords[0] + len(ords)))


def test_valid_labels(spark):
    texts = ["202053", "202153", "202001", "202000", "20201", "2020011", "abcdef", "٢٠٢٠٠١", None, "000001"]
    got = _eval(spark, [(t,) for t in texts], "t string", weeks.is_valid_yearweek_text("t"))
    assert got == [True, False, True, False, False, False, False, False, False, False]


def test_round_two_places_ties_go_up(spark):
    values = [1.005, 0.285, 0.125, -0.125, 2.0, None]
    got = _eval(spark, [(v,) for v in values], "x double", numbers.round_two_places("x"))
    assert got == [1.0, 0.28, 0.13, -0.12, 2.0, None]


def test_ratio_or_zero(spark):
    rows = [(10.0, 12.0), (5.0, 0.0), (1.0, None)]
    got = _eval(spark, rows, "n double, d double", numbers.ratio_or_zero("n", "d"))
    assert abs(got[0] - 10 / 12) < 1e-12 and got[1:] == [0.0, 0.0]


def test_week_text(spark):
    assert _eval(spark, [(7,), (53,)], "w int", weeks.week_text("w")) == ["07", "53"]


def test_labels_that_only_read_as_a_number_are_not_valid(spark):
    texts = ["000101", "099952", "202053", "202153", "+20231", "-20231", " 20231", "20231 ", "2023.1", "20231.", "-00101", "٢٠٢٣٠١", "202300", "1e2301", "2023011"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.t for r in df.where(weeks.is_valid_yearweek_text("t")).collect()] == ["000101", "099952", "202053"]
