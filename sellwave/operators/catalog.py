"""Keyed-table operators for the product master: lookups, searches and change requests.

The product master is keyed by ``idx``.  Plain Parquet has no in-place update or delete,
so every write operator returns the *new version* of the table as a DataFrame, and the
publishing step writes it to a fresh destination (never one the job reads).

Change requests are applied in order of ``(changed_at, change_id)``; a repeated
``change_id`` is the same request delivered again.  Inserts get new keys ``M + n`` where
``M`` is the largest existing key and ``n`` the insert's position in that order; the
positions are assigned by :func:`sequence_numbers`, which numbers rows by range
partitioning plus per-partition offsets instead of one global window in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellwave.schema import CATALOG_COLUMNS, CATALOG_VALUES
from sellwave.session import materialize

# Suffix added to each column name when a row is rendered as a map of text values.
MAP_KEY_SUFFIX = "2"


def select_columns(table: DataFrame, columns: list[str]) -> DataFrame:
    """A fixed subset of a keyed table's columns for every row (pruned at the scan)."""
    return table.select(*columns)


def filter_equals(table: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; NULL never matches."""
    return table.where(F.col(column) == F.lit(value))


def like_to_regex(pattern: str) -> str:
    """A Java regex equal to SQL ``LIKE pattern`` with no escape character."""
    out = []
    for ch in pattern:
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        elif ch.isascii() and not ch.isalnum():
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "(?s)^" + "".join(out) + "$"


def search_contains(table: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose ``column`` as text matches ``'%' + value + '%'`` (LIKE, case-sensitive).

    ``%`` and ``_`` in the value keep their wildcard meaning and nothing acts as an escape,
    so the pattern is compiled to an anchored regular expression rather than Spark's LIKE,
    which treats a backslash as an escape.
    """
    return table.where(F.col(column).cast("string").rlike(like_to_regex("%" + value + "%")))


def lookup_by_key(table: DataFrame, keys: DataFrame, key: str = "idx") -> DataFrame:
    """Rows of ``table`` whose key appears among ``keys``' non-NULL key values, once each."""
    wanted = keys.select(key).where(F.col(key).isNotNull())
    return table.join(wanted, key, "left_semi")


def _as_text(table: DataFrame, column: str) -> Column:
    """The value as text; a fractional number never in exponent form."""
    text = F.col(column).cast("string")
    if table.schema[column].dataType.typeName() not in ("double", "float"):
        return text
    plain = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"(\.[0-9]+?)0+$", "$1")
    return F.when(text.contains("E"), F.coalesce(plain, text)).otherwise(text)


def row_as_map(table: DataFrame, key: str = "idx", suffix: str = MAP_KEY_SUFFIX) -> DataFrame:
    """Each row as ``fields``: a map from column name plus ``suffix`` to the value as text."""
    entries = []
    for c in table.columns:
        entries += [F.lit(c + suffix), _as_text(table, c)]
    return table.select(F.col(key), F.create_map(*entries).alias("fields"))


def requests(changes: DataFrame) -> DataFrame:
    """Change requests counted once per ``change_id``, with ``op`` in lower case."""
    return changes.dropDuplicates(["change_id"]).withColumn("op", F.lower(F.col("op")))


def _order(prefix: int = 1) -> Column:
    """Sort key of an event: rows present before the batch (prefix 0) come first."""
    if prefix == 0:
        return F.struct(F.lit(0).alias("p"), F.lit(None).cast("timestamp").alias("t"), F.lit(None).cast("long").alias("c"))
    return F.struct(F.lit(prefix).alias("p"), F.col("changed_at").alias("t"), F.col("change_id").alias("c"))


def sequence_numbers(df: DataFrame, order: list[str], name: str = "n", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... in ``order`` (which must be unique), without a global window.

    Rows are range-partitioned and sorted within partitions; each row's number is its
    position in its partition plus the row count of all earlier partitions.  Only the
    per-partition counts (one row per partition) are combined in one place.

    The partitioned rows are written once, with their places, and both the counts and the
    numbers come from that copy: range bounds come from a sample, so partitioning the rows
    a second time could give other bounds and offsets that no longer fit.
    """
    n_parts = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    tagged = materialize(
        ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id()),
        "numbering",
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first"))
    offsets = counts.select(
        "_pid",
        "_first",
        (F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    ).fillna(0, subset=["_before"])
    numbered = tagged.join(F.broadcast(offsets), "_pid")
    return numbered.withColumn(name, (F.col("_mid") - F.col("_first") + F.col("_before") + 1).cast("long")).drop(
        "_pid", "_mid", "_first", "_before"
    )


def largest_key(table: DataFrame, key: str = "idx") -> int:
    """M, the largest key of ``table`` (0 for an empty table), from one small aggregate."""
    return table.agg(F.max(key)).first()[0] or 0


def numbered_inserts(table: DataFrame, reqs: DataFrame, key: str = "idx", top: int | None = None) -> DataFrame:
    """Insert requests with their new key ``M + n``; any key they carry is ignored."""
    m = largest_key(table, key) if top is None else top
    inserts = reqs.where(F.col("op") == "insert").drop(key)
    numbered = sequence_numbers(inserts, ["changed_at", "change_id"], "_n")
    return numbered.withColumn(key, (F.lit(m) + F.col("_n")).cast("long")).drop("_n")


def appended_rows(table: DataFrame, changes: DataFrame, key: str = "idx") -> DataFrame:
    """One new row per insert request, keyed ``M + n`` in request order."""
    return numbered_inserts(table, requests(changes), key).select(*CATALOG_COLUMNS)


def table_append(table: DataFrame, changes: DataFrame, key: str = "idx") -> DataFrame:
    """The table plus one row per insert request, keyed ``M + n`` in request order."""
    return table.select(*CATALOG_COLUMNS).unionByName(appended_rows(table, changes, key))


def table_delete_by_key(table: DataFrame, changes: DataFrame, key: str = "idx") -> DataFrame:
    """Rows whose key no delete request names; unknown keys do nothing."""
    deletes = requests(changes).where((F.col("op") == "delete") & F.col(key).isNotNull()).select(key)
    return table.join(deletes, key, "left_anti")


def table_update_by_key(table: DataFrame, changes: DataFrame, key: str = "idx") -> DataFrame:
    """Rows named by update requests take every value of their last request, NULLs included."""
    updates = requests(changes).where((F.col("op") == "update") & F.col(key).isNotNull())
    last = updates.groupBy(key).agg(F.max_by(F.struct(*CATALOG_VALUES), _order()).alias("_new"))
    joined = table.join(last, key, "left")
    values = [F.when(F.col("_new").isNotNull(), F.col("_new")[c]).otherwise(F.col(c)).alias(c) for c in CATALOG_VALUES]
    return joined.select(F.col(key), *values)


def _events(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """What happens to each key: it is created once, and edits follow that name it while or after it exists.

    A key is created before the batch for existing rows and at the insert for new ones; edits naming a key before
    that, or naming no key at all, are left out.  Keys up to M exist before the batch, so their edits
    need no check; only edits naming a key above M are matched with the insert that creates it.
    """
    reqs = requests(changes)
    top = largest_key(table, key)
    vals = F.struct(*CATALOG_VALUES).alias("_vals")
    existing = table.select(F.col(key), F.lit("create").alias("_kind"), _order(0).alias("_ord"), vals)
    inserted = numbered_inserts(table, reqs, key, top).select(F.col(key), F.lit("create").alias("_kind"), _order().alias("_ord"), vals)
    edits = reqs.where(F.col("op").isin("update", "delete") & F.col(key).isNotNull()).select(
        F.col(key), F.col("op").alias("_kind"), _order().alias("_ord"), vals
    )
    old_keys = edits.where(F.col(key) <= F.lit(top))
    born = inserted.select(F.col(key).alias("_bk"), F.col("_ord").alias("_born"))
    new_keys = edits.where(F.col(key) > F.lit(top))
    after_birth = new_keys.join(born, new_keys[key] == born["_bk"], "inner").where(F.col("_ord") >= F.col("_born"))
    return existing.unionByName(inserted).unionByName(old_keys).unionByName(after_birth.drop("_bk", "_born"))


def apply_changes(table: DataFrame, changes: DataFrame, key: str = "idx") -> DataFrame:
    """The table after applying inserts, updates and deletes one by one in request order.

    A delete is final because new keys are never reused.  So a key survives when no delete follows its
    creation, and takes the values of its last event.  The final step is a grouped aggregate, combined
    map-side, so a key that receives a large share of all requests is never gathered into one task.
    """
    final = _events(table, changes, key).groupBy(key).agg(
        F.max(F.when(F.col("_kind") == "create", 1).otherwise(0)).alias("_created"),
        F.max(F.when(F.col("_kind") == "delete", 1).otherwise(0)).alias("_deleted"),
        F.max_by(F.col("_vals"), F.when(F.col("_kind") != "delete", F.col("_ord"))).alias("_vals"),
    )
    kept = final.where((F.col("_created") == 1) & (F.col("_deleted") == 0))
    return kept.select(F.col(key), *[F.col("_vals")[c].alias(c) for c in CATALOG_VALUES])


def catalog_history(table: DataFrame, changes: DataFrame, key: str = "idx") -> DataFrame:
    """Every version of every row with the time it was in force, from ``valid_from`` up to ``valid_to``.

    ``valid_from`` is NULL for the state found in ``table`` and ``valid_to`` for the current state.  Every update starts
    a version, and versions replaced at the very time they began are left out.  The current versions
    are what :func:`apply_changes` returns.

    A version ends where the next event of its key begins.  The events of changed keys are numbered in the order of key
    and time, so the next event is the one with the next number, and a key that changes very often is
    spread over many tasks.  Rows that no request names skip all that.
    """
    events = _events(table, changes, key)
    lives = events.groupBy(key).agg(
        F.count(F.when(F.col("_kind") == "create", 1)).alias("_created"),
        F.count(F.lit(1)).alias("_events"),
        F.min(F.when(F.col("_kind") == "delete", F.col("_ord"))).alias("_end"),
    )
    alive = events.join(lives, key).where((F.col("_created") == 1) & (F.col("_end").isNull() | (F.col("_ord") <= F.col("_end"))))
    columns = [key, "_kind", F.col("_ord.t").alias("valid_from"), F.col("_ord.c").alias("_change"), *[F.col("_vals")[c].alias(c) for c in CATALOG_VALUES]]
    single = alive.where(F.col("_events") == 1).select(*columns).withColumn("valid_to", F.lit(None).cast("timestamp"))
    numbered = sequence_numbers(alive.where(F.col("_events") > 1).select(*columns), [key, "valid_from", "_change"], "_n")
    following = numbered.select((F.col("_n") - 1).alias("_n"), F.col(key).alias("_next_key"), F.col("valid_from").alias("_next_from"))
    several = numbered.join(following, "_n", "left").withColumn("valid_to", F.when(F.col("_next_key") == F.col(key), F.col("_next_from")))
    versions = single.unionByName(several.select(*single.columns)).where("_kind != 'delete'")
    return versions.where("valid_from is null or valid_to is null or valid_from != valid_to").select(*CATALOG_COLUMNS, "valid_from", "valid_to")


def numbers_null_as_zero(df: DataFrame) -> DataFrame:
    """Read missing numbers as zero, as a record mapper with primitive fields does."""
    cols = []
    for f in df.schema.fields:
        name = f.dataType.typeName()
        if name in ("integer", "long", "short", "byte"):
            cols.append(F.coalesce(F.col(f.name), F.lit(0).cast(f.dataType)).alias(f.name))
        elif name in ("double", "float", "decimal"):
            cols.append(F.coalesce(F.col(f.name), F.lit(0.0).cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)
