"""Deal rows into shards of nearly equal size without parting equal texts.

Rows with equal texts form a group that cannot be divided.  Groups above a small part of a
shard are packed one by one, best fit first, by falling size.  The very many smaller groups are
first bundled by hash into a fixed number of bundles, so the list to pack has a bounded length
however many rows there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sellwave.llm.best_fit import pack_into
from sellwave.session import materialize

#: Bundles of small groups for each shard.  A group larger than an average bundle is packed by itself.
BUNDLES = 512


def balanced_shards(rows: DataFrame, row_id: str, size: Column, group: Column, shards: int) -> DataFrame:
    """Add ``size``, ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to every row.

    Rows with an equal ``group`` share a shard, unless their group alone is larger than an even
    share of all bytes; such a group is cut by the hash of ``row_id`` into parts of a bundle's size.
    The sizes of shards differ by about a bundle at most.  Sizes are integers above 0.  Existing
    columns of the three names are replaced; other columns are kept, so drop those not needed
    before calling.  An empty table gives an empty result; null ids count as one ordinary value.
    """
    spark = rows.sparkSession
    rows = materialize(rows.withColumn("size", size.cast("long")).withColumn("_group", F.xxhash64(group)), "shard-rows")
    total = rows.agg(F.sum("size")).first()[0] or 0
    bundle = max(1, total // (shards * BUNDLES))
    # At most shards * BUNDLES groups can be this large, so their list is small at any scale.
    large = (
        rows.groupBy("_group").agg(F.sum("size").alias("_bytes")).where(F.col("_bytes") > bundle)
        .select("_group", F.ceil(F.col("_bytes") / bundle).alias("_parts"))
    )
    part = F.pmod(F.xxhash64(F.col(row_id).cast("string"), "_group"), F.col("_parts"))
    marked = rows.join(F.broadcast(large), "_group", "left").select(
        *rows.columns,
        F.when(F.col("_parts").isNull(), F.pmod("_group", F.lit(shards * BUNDLES))).otherwise(F.col("_group")).alias("_key"),
        F.coalesce(part, F.lit(-1)).alias("_part"),
    )
    counted = marked.groupBy("_key", "_part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    units = sorted(tuple(x) for x in counted.collect())  # 3 * shards * BUNDLES at most
    whole: dict[tuple[int, int], list[int]] = {}
    sizes: dict[tuple[int, int], int] = {}
    for key, number, held, _ in units:
        sizes[key, min(number, 0)] = sizes.get((key, min(number, 0)), 0) + held
    for place, (key, number, _, _) in enumerate(units):
        divided = sizes[key, min(number, 0)] > total // shards
        whole.setdefault((key, number if divided else min(number, 0)), []).append(place)
    packed = pack_into([sum(units[i][2] for i in places) for places in whole.values()], shards)
    filled, plan = [0] * shards, []
    for shard, places in zip(packed, whole.values(), strict=True):
        for i in places:
            plan.append((units[i][0], units[i][1], shard, filled[shard]))
            filled[shard] += units[i][3]
    placed = spark.createDataFrame(plan, "_key long, _part long, shard int, _before long")
    number = F.row_number().over(Window.partitionBy("_key", "_part").orderBy(row_id)) - 1
    kept = [c for c in rows.columns if c not in ("_group", "shard", "slot")]
    return (
        marked.drop("shard", "slot")
        .withColumn("_number", number)
        .join(F.broadcast(placed), ["_key", "_part"])
        .select(*kept, "shard", (F.col("_before") + F.col("_number")).cast("long").alias("slot"))
    )
