"""Column names, grouping keys and record schemas of the sell-out data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The six dimensions of a weekly sales series, in file order.
SERIES = ["regionSeg1", "productSeg1", "productSeg2", "regionSeg2", "regionSeg3", "productSeg3"]
# Country, product group and site: the key of the seasonality statistics.
SEGMENT = ["regionSeg1", "productSeg2", "regionSeg3"]
# Country, product group, retailer and site: the key of the week-of-year profile.
PROFILE = ["regionSeg1", "productSeg2", "regionSeg2", "regionSeg3"]

CALENDAR = ["yearweek", "year", "week"]
# The ten sales columns of a typed row.
SALES = SERIES + CALENDAR + ["qty"]
# Load lineage carried by every delivered row.
LINEAGE = ["received_at", "source_file"]
RAW_SALES = SALES + LINEAGE

TYPED_SALES_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in SERIES]
    + [
        T.StructField("yearweek", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("qty", T.DoubleType()),
    ]
)

RAW_SALES_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in SALES]
    + [T.StructField("received_at", T.TimestampType()), T.StructField("source_file", T.StringType())]
)

# Product master record; idx is its generated primary key.
CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("idx", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("item_code", T.StringType()),
        T.StructField("group_code", T.StringType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("pack_size", T.IntegerType()),
        T.StructField("launch_yearweek", T.IntegerType()),
        T.StructField("status", T.StringType()),
    ]
)
CATALOG_COLUMNS = [f.name for f in CATALOG_SCHEMA.fields]
CATALOG_VALUES = CATALOG_COLUMNS[1:]

# The published forecast result table, as the report page lists it.
RESULT_TABLE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ["REGIONSEG1", "PRODUCTSEG2", "REGIONSEG2", "REGIONSEG3", "PRODUCTSEG3"]]
    + [T.StructField(c, T.IntegerType()) for c in ["YEARWEEK", "YEAR", "WEEK"]]
    + [T.StructField(c, T.DoubleType()) for c in ["QTY", "MA", "SEASONALITY", "FCST", "NEW_SEASONALITY", "NEW_FCST"]]
)

REPORT_COLUMNS = SALES + ["size", "qty_mean", "stdev", "seasonality"]
