"""Jobs over the product master: reads, searches, change requests and CSV round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sellwave.operators import catalog as C
from sellwave.schema import CATALOG_SCHEMA
from sellwave.session import published_dir, work_dir
from sellwave.sources.files import export_single_csv, read_csv_typed
from sellwave.sources.keyed import create_table, read_keyed
from sellwave.sources.tables import publish_parquet, read_table, table_path

# Name searched for by the exact-match job.
FILTER_NAME = "Norvik Refrigerator Max 512"
# Column and text searched for by the contains job.
SEARCH_COLUMN = "name"
SEARCH_VALUE = "Max 5"
# Columns read by the column-subset job.
SUBSET_COLUMNS = ["idx", "name", "item_code", "unit_price"]


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "item_catalog")


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_changes")


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """idx, name, item_code and unit_price of every catalog row."""
    return C.select_columns(_catalog(spark, data_dir), SUBSET_COLUMNS)


SELECT_COLUMNS_SQL = "SELECT idx, name, item_code, unit_price FROM item_catalog"


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows whose name equals the searched name exactly."""
    return C.filter_equals(_catalog(spark, data_dir), "name", FILTER_NAME)


FILTER_EQUALS_SQL = f"SELECT * FROM item_catalog WHERE name = '{FILTER_NAME}'"


def search_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows whose name contains the searched text, with LIKE wildcards."""
    return C.search_contains(_catalog(spark, data_dir), SEARCH_COLUMN, SEARCH_VALUE)


SEARCH_CONTAINS_SQL = f"SELECT * FROM item_catalog WHERE CAST({SEARCH_COLUMN} AS VARCHAR) LIKE '%{SEARCH_VALUE}%'"


def lookup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows of every key named in the change requests."""
    return C.lookup_by_key(_catalog(spark, data_dir), _changes(spark, data_dir))


LOOKUP_BY_KEY_SQL = "SELECT * FROM item_catalog WHERE idx IN (SELECT idx FROM catalog_changes WHERE idx IS NOT NULL)"


def row_as_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each looked-up catalog row as a map from suffixed field name to text."""
    return C.row_as_map(lookup_by_key(spark, data_dir))


ROW_AS_MAP_SQL = (
    "SELECT idx, MAP {"
    + ", ".join(f"'{c}2': CAST({c} AS VARCHAR)" for c in [f.name for f in CATALOG_SCHEMA.fields])
    + f"}} AS fields FROM ({LOOKUP_BY_KEY_SQL})"
)


def table_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """An empty table with the catalog's schema at a new destination, read back.

    A second creation at the same destination fails and leaves the table unchanged.
    """
    schema = _catalog(spark, data_dir).schema
    path = work_dir(spark, "table-create")
    create_table(spark, schema, path)
    return read_keyed(spark, path, schema)


TABLE_CREATE_SQL = "SELECT * FROM item_catalog WHERE false"


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The insert requests appended under new keys to a working copy of the catalog table.

    The copy is written first; the new rows are then added with an append write, so the
    existing files of the table are left as they are.
    """
    catalog = _catalog(spark, data_dir)
    path = work_dir(spark, "catalog-append")
    table = publish_parquet(catalog, path)
    new_rows = C.appended_rows(table, _changes(spark, data_dir))
    new_rows.write.mode("append").parquet(path)
    return spark.read.schema(catalog.schema).parquet(path)


_REQUESTS = "(SELECT DISTINCT * FROM catalog_changes)"

TABLE_APPEND_SQL = f"""
SELECT * FROM item_catalog
UNION ALL
SELECT (SELECT max(idx) FROM item_catalog) + row_number() OVER (ORDER BY changed_at, change_id) AS idx,
       name, item_code, group_code, unit_price, pack_size, launch_yearweek, status
FROM {_REQUESTS} WHERE lower(op) = 'insert'
"""


def table_update_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog with update requests applied; written and read back."""
    out = C.table_update_by_key(_catalog(spark, data_dir), _changes(spark, data_dir))
    return publish_parquet(out, work_dir(spark, "catalog-update"))


TABLE_UPDATE_BY_KEY_SQL = f"""
WITH u AS (
  SELECT idx, arg_max(struct_pack(name, item_code, group_code, unit_price, pack_size, launch_yearweek, status),
                      struct_pack(changed_at, change_id)) AS v
  FROM {_REQUESTS} WHERE lower(op) = 'update' AND idx IS NOT NULL GROUP BY idx)
SELECT c.idx,
       CASE WHEN u.idx IS NULL THEN c.name ELSE u.v.name END AS name,
       CASE WHEN u.idx IS NULL THEN c.item_code ELSE u.v.item_code END AS item_code,
       CASE WHEN u.idx IS NULL THEN c.group_code ELSE u.v.group_code END AS group_code,
       CASE WHEN u.idx IS NULL THEN c.unit_price ELSE u.v.unit_price END AS unit_price,
       CASE WHEN u.idx IS NULL THEN c.pack_size ELSE u.v.pack_size END AS pack_size,
       CASE WHEN u.idx IS NULL THEN c.launch_yearweek ELSE u.v.launch_yearweek END AS launch_yearweek,
       CASE WHEN u.idx IS NULL THEN c.status ELSE u.v.status END AS status
FROM item_catalog c LEFT JOIN u ON c.idx = u.idx
"""


def table_delete_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog without the rows named by delete requests; written and read back."""
    out = C.table_delete_by_key(_catalog(spark, data_dir), _changes(spark, data_dir))
    return publish_parquet(out, work_dir(spark, "catalog-delete"))


TABLE_DELETE_BY_KEY_SQL = f"""
SELECT * FROM item_catalog
WHERE idx NOT IN (SELECT idx FROM {_REQUESTS} WHERE lower(op) = 'delete' AND idx IS NOT NULL)
"""


def catalog_change_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog after applying every change request in order; the new version is
    written to a fresh destination and read back."""
    out = C.apply_changes(_catalog(spark, data_dir), _changes(spark, data_dir))
    return publish_parquet(out, work_dir(spark, "catalog-version"))


def catalog_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.catalog_history(_catalog(spark, data_dir), _changes(spark, data_dir))


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every past and present version of each catalog row with the time it was in force; the history table is replaced."""
    inputs = [table_path(data_dir, name) for name in ("item_catalog", "catalog_changes")]
    return publish_parquet(catalog_history_rows(spark, data_dir), published_dir(spark, "catalog-history"), inputs=inputs)


_VALUES = "name, item_code, group_code, unit_price, pack_size, launch_yearweek, status"

CATALOG_HISTORY_SQL = f"""
WITH inserts AS (
  SELECT (SELECT coalesce(max(idx), 0) FROM item_catalog) + row_number() OVER (ORDER BY changed_at, change_id) AS idx,
         changed_at, change_id, 'insert' AS op, {_VALUES}
  FROM {_REQUESTS} WHERE lower(op) = 'insert'),
events AS (
  SELECT idx, NULL AS changed_at, NULL AS change_id, 'insert' AS op, {_VALUES} FROM item_catalog
  UNION ALL SELECT * FROM inserts
  UNION ALL SELECT idx, changed_at, change_id, lower(op), {_VALUES} FROM {_REQUESTS} WHERE lower(op) != 'insert' AND idx IS NOT NULL),
born AS (
  SELECT * FROM events
  QUALIFY count(*) FILTER (op = 'insert') OVER (PARTITION BY idx ORDER BY changed_at NULLS FIRST, change_id NULLS FIRST) > 0),
alive AS (
  SELECT * FROM born
  QUALIFY coalesce(count(*) FILTER (op = 'delete') OVER (
    PARTITION BY idx ORDER BY changed_at NULLS FIRST, change_id NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) = 0),
versions AS (
  SELECT *, lead(changed_at) OVER (PARTITION BY idx ORDER BY changed_at NULLS FIRST, change_id NULLS FIRST) AS valid_to FROM alive)
SELECT idx, {_VALUES}, changed_at AS valid_from, valid_to FROM versions
WHERE op != 'delete' AND (changed_at IS NULL OR valid_to IS NULL OR changed_at != valid_to)
"""


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog written as one CSV part file with a header, replacing the last export, then read back typed."""
    catalog = _catalog(spark, data_dir)
    path = published_dir(spark, "catalog-csv")
    export_single_csv(catalog, path)
    return read_csv_typed(spark, path, catalog.schema)


CSV_EXPORT_SQL = "SELECT * FROM item_catalog"
