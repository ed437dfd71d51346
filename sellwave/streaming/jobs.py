"""Structured Streaming jobs over a landing folder of delivered sales or catalog changes.

Every job reads its source with the file source (new files are picked up in arrival order,
all at once unless ``files_per_trigger`` sets a limit), keeps its progress and any aggregation state in a
checkpoint folder, and publishes through an exactly-once sink: the Parquet file sink for
appends, or idempotent versioned folders written from ``foreachBatch``.  Stopping a job and
starting it again with the same checkpoint resumes after the last committed micro-batch,
so no row is lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sellwave.functions.weeks import week_monday
from sellwave.operators.catalog import apply_changes
from sellwave.operators.refresh import merge_report, touched_segments
from sellwave.operators.seasonality import seasonality_report
from sellwave.operators.series import reread_history
from sellwave.schema import RAW_SALES_SCHEMA, REPORT_COLUMNS, SALES, SEGMENT, TYPED_SALES_SCHEMA
from sellwave.sources.sales import sales_quarantine, sales_typed, sales_with_lineage
from sellwave.streaming import versions as V

SEGMENT_WEEK_TOTALS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in SEGMENT]
    + [
        T.StructField("yearweek", T.IntegerType()),
        T.StructField("rows", T.LongType()),
        T.StructField("qty_sum", T.DoubleType()),
    ]
)


def _landing(spark: SparkSession, source_dir: str, schema: T.StructType, files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else reader).parquet(source_dir)


def sales_stream(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Delivered sales files landing in ``source_dir``, as a stream of raw rows."""
    return _landing(spark, source_dir, RAW_SALES_SCHEMA, files_per_trigger)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def start_sales_ingest(
    spark: SparkSession, source_dir: str, sales_dir: str, quarantine_dir: str, checkpoint_dir: str, available_now: bool = True, files_per_trigger: int | None = None
) -> list[StreamingQuery]:
    """Append validated typed rows to ``sales_dir`` and invalid rows to ``quarantine_dir``."""
    stream = sales_stream(spark, source_dir, files_per_trigger)
    typed = _trigger(sales_with_lineage(stream).writeStream.format("parquet"), available_now)
    bad = _trigger(sales_quarantine(stream).writeStream.format("parquet"), available_now)
    return [
        typed.option("checkpointLocation", f"{checkpoint_dir}/sales").outputMode("append").start(sales_dir),
        bad.option("checkpointLocation", f"{checkpoint_dir}/quarantine").outputMode("append").start(quarantine_dir),
    ]


def start_latest_week(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, available_now: bool = True, files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the latest valid week and the number of valid rows seen, as versions of one row."""
    typed = sales_typed(sales_stream(spark, source_dir, files_per_trigger))
    agg = typed.agg(F.max("yearweek").alias("latest_yearweek"), F.count(F.lit(1)).alias("rows_seen"))
    writer = agg.writeStream.outputMode("complete").foreachBatch(lambda df, bid: V.publish_version(df, out_dir, bid))
    return _trigger(writer, available_now).option("checkpointLocation", checkpoint_dir).start()


def start_segment_week_totals(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, available_now: bool = True, files_per_trigger: int | None = None
) -> StreamingQuery:
    """Running rows and units per segment and week; late rows update their old week.

    Only the totals a micro-batch changed are written (update mode), as a change log.
    """
    typed = sales_typed(sales_stream(spark, source_dir, files_per_trigger))
    agg = typed.groupBy(*SEGMENT, "yearweek").agg(F.count(F.lit(1)).alias("rows"), F.sum("qty").alias("qty_sum"))
    writer = agg.writeStream.outputMode("update").foreachBatch(lambda df, bid: V.publish_version(df, out_dir, bid))
    return _trigger(writer, available_now).option("checkpointLocation", checkpoint_dir).start()


def start_watermark_totals(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    delay: str = "8 weeks",
    available_now: bool = True,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Segment-week totals that ignore rows whose week is more than ``delay`` behind the
    newest week seen; state of weeks behind the watermark is dropped."""
    typed = sales_typed(sales_stream(spark, source_dir, files_per_trigger))
    timed = typed.withColumn("week_start", week_monday("yearweek").cast("timestamp")).withWatermark("week_start", delay)
    agg = timed.groupBy(*SEGMENT, "yearweek", "week_start").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("qty").alias("qty_sum")
    )
    out = agg.drop("week_start")
    writer = out.writeStream.outputMode("update").foreachBatch(lambda df, bid: V.publish_version(df, out_dir, bid))
    return _trigger(writer, available_now).option("checkpointLocation", checkpoint_dir).start()


def read_segment_week_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current totals: for each segment and week, its newest published value."""
    return V.read_changelog(spark, out_dir, SEGMENT_WEEK_TOTALS_SCHEMA, SEGMENT + ["yearweek"])


def _refresh_report(store_dir: str, report_dir: str):
    def refresh(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        new_rows = sales_typed(batch_df).select(*SALES)
        V.publish_version(new_rows, store_dir, batch_id)
        all_sales = V.read_all(spark, store_dir, TYPED_SALES_SCHEMA, upto=batch_id).drop("_version")
        stored = V.read_latest(spark, report_dir, before=batch_id)
        if stored is None:
            report = seasonality_report(reread_history(all_sales)).select(*REPORT_COLUMNS)
        else:
            report = merge_report(stored, all_sales, touched_segments(new_rows))
        V.publish_version(report, report_dir, batch_id)

    return refresh


def start_seasonality_report(
    spark: SparkSession, source_dir: str, store_dir: str, report_dir: str, checkpoint_dir: str, available_now: bool = True, files_per_trigger: int | None = None
) -> StreamingQuery:
    """Keep the seasonality report current: each micro-batch stores its valid rows and
    rebuilds the segments they touch; the others are carried over from the last version."""
    writer = sales_stream(spark, source_dir, files_per_trigger).writeStream.foreachBatch(_refresh_report(store_dir, report_dir))
    return _trigger(writer, available_now).option("checkpointLocation", checkpoint_dir).start()


def changes_stream(spark: SparkSession, source_dir: str, schema: T.StructType, files_per_trigger: int | None = None) -> DataFrame:
    return _landing(spark, source_dir, schema, files_per_trigger)


def _apply_catalog(catalog_path: str, log_dir: str, out_dir: str, schema: T.StructType):
    def apply(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        V.publish_version(batch_df, log_dir, batch_id)
        logged = V.read_all(spark, log_dir, schema, upto=batch_id).drop("_version")
        base = spark.read.parquet(catalog_path)
        V.publish_version(apply_changes(base, logged), out_dir, batch_id)

    return apply


def start_catalog_changes(
    spark: SparkSession,
    catalog_path: str,
    source_dir: str,
    log_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    schema: T.StructType,
    available_now: bool = True,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Apply catalog change requests as they arrive; each version equals applying every
    request received so far in ``(changed_at, change_id)`` order, whatever the arrival order.
    Requests are logged first, so a repeated ``change_id`` counts once across restarts."""
    writer = changes_stream(spark, source_dir, schema, files_per_trigger).writeStream.foreachBatch(_apply_catalog(catalog_path, log_dir, out_dir, schema))
    return _trigger(writer, available_now).option("checkpointLocation", checkpoint_dir).start()


def wait_all(queries: list[StreamingQuery] | StreamingQuery) -> None:
    """Block until the given (available-now) queries have processed all their input."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
