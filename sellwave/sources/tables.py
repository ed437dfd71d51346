"""Reading the Parquet tables of a data folder and publishing result tables safely."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir``; columns are pruned by the callers' plans."""
    return spark.read.parquet(table_path(data_dir, name))


def _qualified(spark: SparkSession, path: str) -> str:
    """The full address of a path as Hadoop resolves it, without an end slash."""
    jvm = spark.sparkContext._jvm
    address = jvm.org.apache.hadoop.fs.Path(path)
    files = address.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.makeQualified(address).toString().rstrip("/")


def refuse_if_input(df: DataFrame, path: str, inputs: Sequence[str] = ()) -> None:
    """Raise when ``path`` holds a file ``df`` reads: overwriting it would destroy the input.

    ``inputs`` names original tables that ``df`` reads through a staged copy.
    """
    spark = df.sparkSession
    target = _qualified(spark, path)
    # Spark lists files as encoded addresses, so a blank in a path reads %20 there.
    sources = [*map(unquote, df.inputFiles()), *inputs]
    for source in {_qualified(spark, s) for s in sources}:
        if f"{source}/".startswith(f"{target}/") or f"{target}/".startswith(f"{source}/"):
            raise ValueError(f"refusing to write {path}: it is also an input of the job")


def publish_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None, inputs: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to ``path`` (replacing the previous version by default) and read it back.

    Name in ``inputs`` the tables that ``df`` reads through staged copies, so that none is overwritten.
    """
    refuse_if_input(df, path, inputs)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by else df.sparkSession.read.parquet(path)
