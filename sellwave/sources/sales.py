"""Validation of delivered sales rows: typed rows for the jobs, the rest to quarantine.

A delivered row carries every column as text.  It is valid when ``yearweek`` is six ASCII
digits naming an existing ISO week and ``qty``, with surrounding white space removed, is a
plain decimal number (optional minus sign, digits, optionally a point and digits).  The
calendar columns of a typed row are derived from ``yearweek`` alone, so a padded ``07``
and an unpadded ``7`` in the stored week text give the same week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellwave.functions.weeks import is_valid_yearweek_text, yearweek_week, yearweek_year
from sellwave.schema import LINEAGE, SALES, SERIES

# \z is the very end: $ would also match before a final line end that is not white space here.
_QTY_PATTERN = r"^\s*-?[0-9]+(\.[0-9]+)?\s*\z"
# The white space the pattern allows around a quantity (Java's \s).
_BLANKS = " \t\n\u000b\f\r"


def _qty_ok(qty: Column) -> Column:
    return F.coalesce(qty.rlike(_QTY_PATTERN), F.lit(False))


def _qty_value(qty: Column) -> Column:
    return F.trim(qty, F.lit(_BLANKS)).try_cast("double")


def _checked(raw: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` plus the two checks, each computed once per row."""
    return raw.select(
        *[F.col(c) for c in keep],
        is_valid_yearweek_text(F.col("yearweek")).alias("_yw_ok"),
        _qty_ok(F.col("qty")).alias("_qty_ok"),
    )


def _reason() -> Column:
    return (
        F.when(~F.col("_yw_ok"), F.lit("bad_yearweek"))
        .when(F.col("qty").isNull(), F.lit("missing_qty"))
        .when(~F.col("_qty_ok"), F.lit("bad_qty"))
    )


def rejection_reason(df: DataFrame) -> Column:
    """First failing check of a raw row, or NULL for a valid row."""
    qty = F.col("qty")
    return (
        F.when(~is_valid_yearweek_text(F.col("yearweek")), F.lit("bad_yearweek"))
        .when(qty.isNull(), F.lit("missing_qty"))
        .when(~_qty_ok(qty), F.lit("bad_qty"))
    )


def _typed(raw: DataFrame, extra: list[str]) -> DataFrame:
    checked = _checked(raw, SERIES + ["yearweek", "qty"] + extra).where(F.col("_yw_ok") & F.col("_qty_ok"))
    yw = F.col("yearweek").cast("int")
    return checked.select(
        *[F.col(c) for c in SERIES],
        yw.alias("yearweek"),
        yearweek_year(yw).alias("year"),
        yearweek_week(yw).alias("week"),
        _qty_value(F.col("qty")).alias("qty"),
        *[F.col(c) for c in extra],
    )


def sales_typed(raw: DataFrame) -> DataFrame:
    """Valid rows as the ten typed sales columns, repeats kept, dimensions as stored."""
    return _typed(raw, [])


def delivered_between(raw: DataFrame, first: Column, last: Column) -> DataFrame:
    """Delivered rows, not validated yet, whose week text lies from ``first`` to ``last``.

    A valid week is six digits, so its order as text is its order in time.  The comparison is on the
    stored column, which lets Parquet skip the data of other weeks.
    """
    return raw.where(F.col("yearweek").between(*(F.lpad(week.cast("string"), 6, "0") for week in (first, last))))


def sales_with_lineage(raw: DataFrame) -> DataFrame:
    """Valid typed rows plus ``received_at`` and ``source_file`` unchanged."""
    return _typed(raw, LINEAGE)


def sales_quarantine(raw: DataFrame) -> DataFrame:
    """Invalid rows, all delivered columns unchanged, with the first failing reason."""
    checked = _checked(raw, SALES + LINEAGE)
    return checked.select(*[F.col(c) for c in SALES + LINEAGE], _reason().alias("reason")).where(F.col("reason").isNotNull())


def split_valid_invalid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both outputs of validation; together they hold every input row exactly once."""
    return sales_with_lineage(raw), sales_quarantine(raw)
