"""Versioned publishing for streaming sinks.

A micro-batch publishes its result as a new version folder ``v=<batch id>``; a replayed
batch (after a failure or restart) rewrites its own folder with the same content, so
publishing is idempotent.  Readers take the newest complete version, or, for change logs,
the newest row per key across versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def version_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/v={batch_id:012d}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Batch ids of the complete versions under ``root``, ascending."""
    hpath, fs = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def publish_version(batch_df: DataFrame, root: str, batch_id: int) -> None:
    batch_df.write.mode("overwrite").parquet(version_path(root, batch_id))


def read_latest(spark: SparkSession, root: str, schema=None, before: int | None = None) -> DataFrame | None:
    """The newest complete version (older than ``before`` when given), or None."""
    versions = [v for v in committed_versions(spark, root) if before is None or v < before]
    if not versions:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(version_path(root, versions[-1]))


def read_all(spark: SparkSession, root: str, schema, upto: int | None = None) -> DataFrame:
    """Every complete version (up to ``upto`` inclusive) as one table, with ``_version``."""
    versions = [v for v in committed_versions(spark, root) if upto is None or v <= upto]
    if not versions:
        return spark.createDataFrame([], schema).withColumn("_version", F.lit(0).cast("long"))
    paths = [version_path(root, v) for v in versions]
    df = spark.read.schema(schema).parquet(*paths).withColumn("_path", F.input_file_name())
    return df.withColumn("_version", F.regexp_extract("_path", r"v=(\d+)", 1).cast("long")).drop("_path")


def read_changelog(spark: SparkSession, root: str, schema, keys: list[str]) -> DataFrame:
    """The newest row per key over all versions of a change log (NULL keys match)."""
    rows = read_all(spark, root, schema)
    newest = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("_version").desc()))
    return rows.withColumn("_rn", newest).where(F.col("_rn") == 1).drop("_rn", "_version")
