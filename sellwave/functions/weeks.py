"""ISO-8601 week arithmetic as native Spark column expressions.

A sales week is labelled ``YYYYWW`` (an int such as 202053): weeks start on Monday and
week 1 is the week holding the year's first Thursday.  All arithmetic goes through the
week's *ordinal*, the number of whole weeks between 1970-01-05 (a Monday) and the week's
Monday, so that moving across year ends, spans and spines are plain integer operations.
Everything here compiles to JVM expressions inside whole-stage codegen; there is no UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Monday of ISO week 1970-W02, the zero of the week ordinal.
_EPOCH_MONDAY = "1970-01-05"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(a: Column, b: int) -> Column:
    return F.floor(a / F.lit(b)).cast("long")


def _div_nonneg(a: Column, b: int) -> Column:
    """Integer division of a non-negative long (truncation equals floor there)."""
    return (a / F.lit(b)).cast("long")


def iso_weeks_in_year(year: Column | str) -> Column:
    """Number of ISO weeks in ``year`` (1 or later): 53 when 1 January is a Thursday, or a
    Wednesday in a leap year (equivalently, when 28 December falls in week 53); else 52.

    The weekday of 1 January comes from Gauss's rule, in integer arithmetic only.
    """
    y = _col(year).cast("long")
    p = y - 1
    dow = F.pmod(F.lit(1) + p + _div_nonneg(p, 4) - _div_nonneg(p, 100) + _div_nonneg(p, 400), F.lit(7))
    leap = ((F.pmod(y, F.lit(4)) == 0) & (F.pmod(y, F.lit(100)) != 0)) | (F.pmod(y, F.lit(400)) == 0)
    long_year = (dow == 4) | ((dow == 3) & leap)
    return F.when(long_year, F.lit(53)).otherwise(F.lit(52)).cast("int")


def yearweek_year(yw: Column | str) -> Column:
    return _floor_div(_col(yw), 100).cast("int")


def yearweek_week(yw: Column | str) -> Column:
    return F.pmod(_col(yw), F.lit(100)).cast("int")


def is_valid_yearweek_text(text: Column | str) -> Column:
    """True when ``text`` is six ASCII digits ``YYYYWW`` naming an existing ISO week.

    The label is parsed once and the checks are integer comparisons.  Six characters that read as a number of six
    digits are all digits; a smaller number is written out again and compared, as it may have come with a sign or blanks.
    """
    t = _col(text)
    yw = t.try_cast("int")
    shaped = (F.length(t) == 6) & ((yw >= 100000) | (F.lpad(yw.cast("string"), 6, "0") == t))
    year = _div_nonneg(yw.cast("long"), 100)
    week = F.pmod(yw, F.lit(100))
    return F.coalesce(shaped & (year >= 1) & (week >= 1) & ((week <= 52) | (week <= iso_weeks_in_year(year))), F.lit(False))


def week_monday(yw: Column | str) -> Column:
    """Monday (a date) of ISO week ``yw``; 4 January always lies in week 1."""
    y = yearweek_year(yw)
    w = yearweek_week(yw)
    jan4 = F.make_date(y, F.lit(1), F.lit(4))
    return F.date_add(F.date_sub(jan4, F.weekday(jan4)), (w - 1) * 7)


def yearweek_of_date(d: Column | str) -> Column:
    """ISO ``YYYYWW`` label of any date: the year is the one holding that week's Thursday."""
    d = _col(d)
    thursday = F.date_add(d, F.lit(3) - F.weekday(d))
    return (F.year(thursday) * 100 + F.weekofyear(d)).cast("int")


def week_ordinal(yw: Column | str) -> Column:
    """Whole weeks from 1970-W02 to ``yw``; consecutive ISO weeks differ by one."""
    return (F.datediff(week_monday(yw), F.lit(_EPOCH_MONDAY).cast("date")) / 7).cast("int")


def yearweek_from_ordinal(ordinal: Column | str) -> Column:
    return yearweek_of_date(F.date_add(F.lit(_EPOCH_MONDAY).cast("date"), _col(ordinal) * 7))


def yearweek_add(yw: Column | str, gap: Column | int) -> Column:
    """The week ``|gap|`` weeks after ``yw``; the sign of the gap is ignored."""
    g = F.abs(F.lit(gap) if isinstance(gap, int) else gap)
    return yearweek_from_ordinal(week_ordinal(yw) + g)


def yearweek_sub(yw: Column | str, gap: Column | int) -> Column:
    """The week ``|gap|`` weeks before ``yw``; the sign of the gap is ignored."""
    g = F.abs(F.lit(gap) if isinstance(gap, int) else gap)
    return yearweek_from_ordinal(week_ordinal(yw) - g)


def weeks_between(start: Column | str, end: Column | str) -> Column:
    """Number of ISO weeks from ``start`` to ``end`` (0 when equal)."""
    return week_ordinal(end) - week_ordinal(start)


def week_text(week: Column | str) -> Column:
    """Week number as two-digit text with a leading zero ('07', '53')."""
    return F.lpad(_col(week).cast("string"), 2, "0")
