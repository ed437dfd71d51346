"""Session-level helpers: the shared work folder and lineage cuts.

Jobs that publish tables or cut lineage write under the folder the cluster names in
``spark.checkpoint.dir`` (read from the session).  Only when nothing is configured and
Spark runs in local mode is a private folder created, as happens in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, setting one up only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sellwave-ckpt-"))
    else:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/sellwave/{job}-{uuid.uuid4().hex}"


def published_dir(spark: SparkSession, table: str) -> str:
    """The folder that holds the latest version of a published table; each run of its job replaces it."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return f"{(configured or checkpoint_root(spark)).rstrip('/')}/sellwave/published/{table}"


def gathered(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` shuffled so that those with equal ``keys`` share a task, for grouping by ``keys`` or more columns.

    Used where nearly every row is a group of its own.  Combining such rows before the shuffle saves nothing, and a task
    would hold nearly all rows of its part of the file in memory.  There are always ``spark.sql.shuffle.partitions``
    tasks: small ones are not merged, as their memory would then grow with the table.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def materialize(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared work folder and read it back.

    Used where a plan would otherwise recompute the same input several times, and to cut
    lineage: a lost executor then recomputes from the written copy, not from the source.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path, compression=compression)
    return spark.read.parquet(path)
