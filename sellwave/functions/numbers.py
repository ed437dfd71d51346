"""Numeric helpers used by the index and the forecast adjustment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_two_places(x: Column | str) -> Column:
    """Round to two decimals with halves toward positive infinity, in double precision.

    This is ``floor(x * 100 + 0.5) / 100``; Spark's ``round`` rounds halves away from zero
    and works in decimal, so 1.005 would give 1.01 and -0.125 would give -0.13.
    """
    return F.floor(_col(x).cast("double") * 100.0 + 0.5).cast("double") / 100.0


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator``, or 0.0 when the divisor is 0 or missing.

    Never an error under ANSI mode and never NULL unless the numerator is NULL.
    """
    n = _col(numerator).cast("double")
    d = _col(denominator).cast("double")
    return F.when(F.coalesce(d, F.lit(0.0)) != 0.0, n / d).otherwise(F.lit(0.0))
