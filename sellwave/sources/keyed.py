"""Keyed tables on Parquet or JDBC: creation, whole-table reads, NULL numbers as zero."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sellwave.operators.catalog import numbers_null_as_zero


def create_table(spark: SparkSession, schema: T.StructType, path: str) -> None:
    """Create an empty Parquet table with ``schema`` at ``path``; fail if it exists."""
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)


def read_keyed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet keyed table into its declared schema."""
    return spark.read.schema(schema).parquet(path)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    schema: T.StructType,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    null_numbers_as_zero: bool = True,
) -> DataFrame:
    """Read a whole database table into ``schema``, in parallel ranges of a numeric key.

    Columns are bound by name and cast once; with ``null_numbers_as_zero`` a missing number
    reads as 0, as a record mapper with primitive fields does.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or spark.sparkContext.defaultParallelism))
        )
    raw = reader.load()
    by_name = {c.lower(): c for c in raw.columns}
    typed = raw.select(*[raw[by_name[f.name.lower()]].cast(f.dataType).alias(f.name) for f in schema.fields])
    return numbers_null_as_zero(typed) if null_numbers_as_zero else typed


def write_jdbc_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, mode: str = "overwrite") -> None:
    """Store ``df`` as a database table, replacing it by default."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
