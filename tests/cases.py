"""Small hand-built inputs for the unit tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sellwave.schema import TYPED_SALES_SCHEMA

BASE = {"regionSeg1": "A01", "productSeg1": None, "productSeg2": "PG01", "regionSeg2": "S1", "regionSeg3": "T1"}


def sales(spark: SparkSession, rows: list[tuple], **overrides) -> DataFrame:
    """Typed sales rows from ``(item, yearweek, qty)`` or ``(item, yearweek, qty, dims)``."""
    out = []
    for r in rows:
        item, yw, qty = r[:3]
        dims = {**BASE, **overrides, **(r[3] if len(r) > 3 else {})}
        out.append(
            (
                dims["regionSeg1"], dims["productSeg1"], dims["productSeg2"], dims["regionSeg2"], dims["regionSeg3"], item,
                yw, yw // 100, yw % 100, float(qty),
            )
        )
    return spark.createDataFrame(out, TYPED_SALES_SCHEMA)
