"""Batch ingest of delivered sales: validate, quarantine, publish typed rows with lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellwave.plans.base import SALES_LINEAGE_SQL
from sellwave.schema import LINEAGE, RAW_SALES_SCHEMA, SALES
from sellwave.session import published_dir
from sellwave.sources.files import read_csv_text
from sellwave.sources.sales import sales_quarantine, sales_with_lineage
from sellwave.sources.tables import publish_parquet, read_table


def as_delivered_text(df: DataFrame) -> DataFrame:
    """The twelve delivered columns bound by name, the ten sales columns as text."""
    missing = [c for c in SALES + LINEAGE if c not in df.columns]
    if missing:
        raise ValueError(f"delivered sales lack columns {missing}")
    return df.select(*[F.col(c).cast("string").alias(c) for c in SALES], *[F.col(c) for c in LINEAGE])


def ingest(raw: DataFrame, sales_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Write typed valid rows and quarantined invalid rows; return both tables read back.

    Both destinations are replaced; a destination that the input reads is refused, so the
    previous version of a table can never be destroyed while it is being read.
    """
    delivered = as_delivered_text(raw)
    quarantined = publish_parquet(sales_quarantine(delivered), quarantine_path)
    typed = publish_parquet(sales_with_lineage(delivered), sales_path)
    return typed, quarantined


def sales_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed sales table with load lineage, after quarantining invalid rows; both tables are replaced."""
    root = published_dir(spark, "sales-ingest")
    typed, _ = ingest(read_table(spark, data_dir, "sell_out_weekly"), f"{root}/sales", f"{root}/quarantine")
    return typed


SALES_FILE_INGEST_SQL = SALES_LINEAGE_SQL


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """A delivered sales CSV read by header name, the ten sales columns as text."""
    return read_csv_text(spark, path, SALES)


def read_delivered_csv(spark: SparkSession, path: str) -> DataFrame:
    """A delivered sales CSV with lineage columns, cast once to the delivered schema."""
    text = read_csv_text(spark, path, [f.name for f in RAW_SALES_SCHEMA.fields])
    return text.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_SALES_SCHEMA.fields])
