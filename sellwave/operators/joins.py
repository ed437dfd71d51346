"""Key joins with NULL-matching keys against lookup tables of unknown size.

Lookup tables such as segment statistics are aggregates whose size depends on the number
of distinct keys, not on the number of rows.  :func:`attach_by_key` first writes such a
table to the shared work folder (one computation, lineage cut).  The planner then knows its
size in bytes and broadcasts it if that is small; otherwise the join is a shuffled
sort-merge join, where adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellwave.session import materialize


def null_safe_condition(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]) -> Column:
    cond = None
    for lk, rk in pairs:
        term = left[lk].eqNullSafe(right[rk])
        cond = term if cond is None else cond & term
    return cond


def attach_by_key(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str = "left",
    name: str = "lookup",
    sized: bool = True,
) -> DataFrame:
    """Join ``table``'s non-key columns onto ``rows`` by ``keys``, NULL matching NULL."""
    renamed = table.select(*[F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)], *[c for c in table.columns if c not in keys])
    right = materialize(renamed, name) if sized else renamed
    cond = null_safe_condition(rows, right, [(k, f"_key_{i}") for i, k in enumerate(keys)])
    joined = rows.join(right, cond, how)
    return joined.drop(*[f"_key_{i}" for i in range(len(keys))])


def filter_by_keys(rows: DataFrame, keys_df: DataFrame, keys: list[str], keep: bool = True, name: str = "keys") -> DataFrame:
    """Rows whose ``keys`` appear (``keep``) or do not appear in ``keys_df``, NULL matching NULL.

    The key list is written first, so the planner can broadcast it when it is small.
    """
    renamed = keys_df.select(*[F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)]).distinct()
    right = materialize(renamed, name)
    cond = null_safe_condition(rows, right, [(k, f"_key_{i}") for i, k in enumerate(keys)])
    return rows.join(right, cond, "left_semi" if keep else "left_anti")
