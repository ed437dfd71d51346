"""A broadcast filter of fixed size that keeps most unwanted rows out of a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter.  It has at most 2 ** 18 rows of 64 bits, whatever the size of the tables.
FILTER_BITS = 24


def flag_possible(df: DataFrame, key: Column, wanted: DataFrame, wanted_key: Column, flag: str) -> DataFrame:
    """Add a boolean column: false only where the key surely does not occur in ``wanted``."""
    place = lambda column: F.pmod(F.xxhash64(column), F.lit(1 << FILTER_BITS))
    bit = lambda position: F.call_function("shiftleft", F.lit(1).cast("long"), (position % 64).cast("int"))
    places = wanted.select(place(wanted_key).alias("place"))
    table = places.groupBy(F.floor(F.col("place") / 64).alias("_filter_word")).agg(
        F.bit_or(bit(F.col("place"))).alias("_filter_bits")
    )
    here = place(key)
    hit = F.coalesce(F.col("_filter_bits").bitwiseAND(bit(here)) != 0, F.lit(False))
    return (
        df.withColumn("_filter_word", F.floor(here / 64))
        .join(F.broadcast(table), "_filter_word", "left")
        .withColumn(flag, hit)
        .drop("_filter_word", "_filter_bits")
    )


def possibly_in(df: DataFrame, key: Column, wanted: DataFrame, wanted_key: Column) -> DataFrame:
    """The rows of ``df`` whose key may occur in ``wanted``: all that do, and a few that do not.

    The keys are hashed into a bit table of fixed size, which is small enough to broadcast at
    any scale, so large columns of unwanted rows never reach a shuffle.  A join on the key must
    follow where the answer has to be exact.
    """
    return flag_possible(df, key, wanted, wanted_key, "_possible").where("_possible").drop("_possible")


def without(df: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """The rows of ``df`` whose key is not in the column of that name of ``dropped``.

    Only the rows that the filter cannot clear are joined, so most rows never enter a shuffle.
    """
    flagged = flag_possible(df, F.col(key), dropped, F.col(key), "_possible")
    doubtful = flagged.where("_possible").join(dropped.select(key), key, "left_anti").select(*df.columns)
    return flagged.where(~F.col("_possible")).select(*df.columns).unionByName(doubtful)
