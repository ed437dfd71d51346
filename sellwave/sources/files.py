"""CSV input and output that round-trips text exactly.

Spark's CSV writer trims leading and trailing blanks by default and its reader takes an
empty field for NULL; these helpers fix the options so that NULL is written as an empty
field and empty text as ``""`` (and read back that way), blanks are kept and quotes are
doubled as in RFC 4180.  Reading binds
columns by header name and never infers types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellwave.sources.tables import refuse_if_input

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# Stand-in the parser gives a quoted empty field, so that it is not taken for NULL.
_EMPTY_MARK = "\u0000\u0001empty\u0001\u0000"

_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": _EMPTY_MARK,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "inferSchema": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "overwrite") -> None:
    """Write ``df`` as CSV with a header; ``single_file`` gives exactly one part file.

    A single file is written by one task after a shuffle, so the work before it still runs
    in parallel (a ``coalesce(1)`` would pull the upstream stage into one task as well).
    """
    refuse_if_input(df, path)
    out = df.repartition(1) if single_file else df
    out.write.mode(mode).options(**_WRITE_OPTIONS).csv(path)


def export_single_csv(df: DataFrame, path: str) -> None:
    """Replace whatever ``path`` held with one CSV part file holding ``df``."""
    write_csv(df, path, single_file=True, mode="overwrite")


def read_csv_text(spark: SparkSession, path: str, columns: list[str] | None = None, multiline: bool = True) -> DataFrame:
    """Read CSV files by header name, every column as text; select ``columns`` by name.

    Values may hold line breaks.  Files that may are not split, so keep single files moderate in
    size; ``multiline=False`` splits files, for text known to have no line breaks.
    """
    df = spark.read.options(**_READ_OPTIONS).option("multiLine", str(multiline).lower()).csv(path)
    df = df.select(*[F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c) for c in df.columns])
    if columns is not None:
        missing = [c for c in columns if c not in df.columns]
        if missing:
            raise ValueError(f"CSV header lacks columns {missing}")
        df = df.select(*columns)
    return df


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = True) -> DataFrame:
    """Read CSV by header name and cast each column once to the declared type."""
    text = read_csv_text(spark, path, [f.name for f in schema.fields], multiline)
    return text.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def csv_part_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the CSV part files under ``path``, as listed by the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.getPath().getName().startswith("part-")]
