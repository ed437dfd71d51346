"""Near-duplicate texts by MinHash signatures in an LSH forest, confirmed on full shingle sets.

1. Every text becomes its set of distinct word shingles and a signature of 64 minimum hashes.
   Texts with equal sets are one class from here on, so a text copied millions of times costs
   no more than one.
2. The signatures are sorted in sixteen orders, each starting at another hash.  Neighbours in an
   order share a long prefix, and are candidates if they share ``MIN_DEPTH`` hashes or more.  A
   text looks back through its region for its nearest similar predecessors, so in a sparse region
   it meets all texts with the least prefix, and in a dense region only those with a longer one.
   There it also meets the region's anchors, the texts most like all others: a text at the edge of a
   crowd is similar to few of its members, and these lie near the middle.
   The orders are range-partitioned, which splits a region of any size over many tasks.
3. Candidates are confirmed by the exact similarity of their sets, first each text's pair with the
   smallest similar partner, then only pairs that these links leave in different components.
4. A text in a dense region may have stopped before it met a partner.  So the texts of all regions that still hold
   several components are joined exactly, on their rarest shingles.  Of two texts as similar as the threshold asks, the
   rarest fifth of each, and one shingle more, have a shingle in common; what is common to a whole crowd is hardly ever among them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellwave.llm.arrow import binary_column, fixed_rows, list_column, pieces
from sellwave.llm.components import connected_components
from sellwave.llm.prefilter import possibly_in
from sellwave.llm.shingles import distinct_shingles, mix
from sellwave.session import materialize

HASHES, ORDERS = 64, 16
#: Hashes that candidates share at the start of an order at least.
MIN_DEPTH = 4
#: How far a text looks back in its region, and after how many similar predecessors it stops.
LOOK_BACK, PARTNERS = 64, 3
#: Anchors of each region with more rows than ``PARTNERS``, chosen anew for every batch of rows.
ANCHORS = 3
#: Standard deviations by which the estimated similarity of candidates may fall short.
SLACK = 4.0
_FACTORS = np.random.default_rng(7).integers(0, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signatures(docs: DataFrame, doc_id: str, text: str, width: int) -> DataFrame:
    """Per row: its id, number of distinct shingles, a digest of the set, signature and forest prefixes."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = HASHES // ORDERS
        for batch in pieces(batches, "text"):
            values, counts = distinct_shingles(*binary_column(batch.column("text")), width)
            starts = np.cumsum(counts) - counts
            full = np.flatnonzero(counts)
            least = np.zeros((len(counts), HASHES), dtype=np.uint64)
            for place, factor in enumerate(_FACTORS):
                if len(full):
                    least[full, place] = np.minimum.reduceat((values * factor) >> np.uint64(32), starts[full])
            prefixes = np.empty((len(counts), ORDERS), dtype=np.uint64)
            for order in range(ORDERS):
                key = np.full(len(counts), order, dtype=np.uint64)
                for depth in range(MIN_DEPTH):
                    key = mix(key ^ least[:, (order * step + depth) % HASHES])
                prefixes[:, order] = key
            digests = np.stack(
                [
                    np.frombuffer(blake2b(values[s : s + c].tobytes(), digest_size=16).digest(), np.uint8)
                    for s, c in zip(starts, counts, strict=True)
                ]
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(counts),
                    fixed_rows(digests),
                    fixed_rows((mix(least) & np.uint64(255)).astype(np.uint8)),
                    list_column(prefixes.view(np.int64).ravel(), np.full(len(counts), ORDERS)),
                ],
                names=["id", "n_shingles", "set_digest", "signature", "prefixes"],
            )

    return docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("binary").alias("text")).mapInArrow(
        sign, "id long, n_shingles long, set_digest binary, signature binary, prefixes array<long>"
    )


def anchor_pairs(signed: np.ndarray, regions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pair all rows of large regions with the rows there whose signatures agree best with all others.

    ``regions`` holds where each region of the sorted signatures starts, and the end of the last.
    """
    rows, anchors, columns = [np.empty(0, np.int64)], [np.empty(0, np.int64)], np.arange(HASHES) * 256
    for start, end in zip(regions, regions[1:], strict=False):
        if end - start > PARTNERS:
            places = signed[start:end] + columns
            agreement = np.bincount(places.ravel(), minlength=HASHES * 256)[places].sum(axis=1)
            best = start + np.argsort(-agreement, kind="stable")[:ANCHORS]
            rows.append(np.repeat(np.arange(start, end), len(best)))
            anchors.append(np.tile(best, end - start))
    one, two = np.concatenate(rows), np.concatenate(anchors)
    return one[one != two], two[one != two]


def _least_alike(threshold: float) -> int:
    """Equal hashes from which on two texts look similar."""
    return int(HASHES * threshold - SLACK * (HASHES * threshold * (1 - threshold)) ** 0.5)


def forest_candidates(signed: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``low`` < ``high`` of rows that are neighbours in an order and look similar, with ``alike`` of 64."""
    least_alike = _least_alike(threshold)
    step = HASHES // ORDERS
    trees = signed.select("id", "signature", F.posexplode("prefixes").alias("tree", "prefix"))
    turn = F.col("tree") * step
    order = F.concat(
        F.substring("signature", turn + 1, F.lit(HASHES)), F.substring("signature", F.lit(1), turn)
    )
    trees = trees.select("prefix", order.alias("turned"), "tree", "id")

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            size = batch.num_rows
            prefix, tree, ids = (batch.column(n).to_numpy(zero_copy_only=False) for n in ("prefix", "tree", "id"))
            turned = binary_column(batch.column("turned"))[0].reshape(size, HASHES)
            fresh = 0
            if before is not None:
                fresh = len(before[0])
                prefix, tree, ids, turned = (np.concatenate(x) for x in zip(before, (prefix, tree, ids, turned), strict=True))
            before = tuple(x[-LOOK_BACK:].copy() for x in (prefix, tree, ids, turned))
            rows = np.arange(fresh, len(prefix))
            found = np.zeros(len(prefix), dtype=np.int64)
            pairs = []
            for back in range(1, LOOK_BACK + 1):
                rows = rows[rows >= back]
                rows = rows[(prefix[rows] == prefix[rows - back]) & (tree[rows] == tree[rows - back])]
                if not len(rows):
                    break
                alike = (turned[rows] == turned[rows - back]).sum(axis=1)
                hit = alike >= least_alike
                pairs.append((ids[rows[hit]], ids[rows[hit] - back], alike[hit]))
                found[rows[hit]] += 1
                rows = rows[found[rows] < PARTNERS]
            edges = np.flatnonzero((prefix[1:] != prefix[:-1]) | (tree[1:] != tree[:-1])) + 1
            one, two = anchor_pairs(turned, np.concatenate([[0], edges, [len(prefix)]]))
            alike = (turned[one] == turned[two]).sum(axis=1)
            hit = alike >= least_alike
            pairs.append((ids[one[hit]], ids[two[hit]], alike[hit]))
            one, two, alike = (np.concatenate(x) for x in zip(*pairs, strict=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.minimum(one, two)), pa.array(np.maximum(one, two)), pa.array(alike.astype(np.int32))],
                names=["low", "high", "alike"],
            )

    return (
        trees.repartitionByRange("prefix", "turned", "id")
        .sortWithinPartitions("prefix", "turned", "id")
        .mapInArrow(neighbours, "low long, high long, alike int")
        .groupBy("low", "high")
        .agg(F.max("alike").alias("alike"))
    )


def crowded_texts(signed: DataFrame, parts: DataFrame) -> DataFrame:
    """``id`` and component (``part``) of all texts in regions that hold several components."""
    trees = (
        signed.join(parts.select(F.col("node").alias("id"), "component"), "id", "left")
        .select("id", F.coalesce("component", "id").alias("part"), F.explode("prefixes").alias("prefix"))
    )
    mixed = trees.groupBy("prefix").agg(F.min("part").alias("least"), F.max("part").alias("most")).where("least != most")
    return trees.join(mixed.select("prefix"), "prefix", "left_semi").select("id", "part").distinct()


def unseen_pairs(texts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs ``low`` < ``high`` of texts in different components that may be as similar as ``percent``, and few others.

    Every text's shingles are ranked from the rarest to the most frequent, in one order for all.  The first that two texts share says how
    many they can share at most, namely that one and all after it.  Where a shingle occurs in several components, the
    texts outside the largest meet all others; members of the largest need not meet each other.
    """
    shingles = sets.join(texts, "id").select("id", "part", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    counts = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts"), (F.min("part") != F.max("part")).alias("several"))
    ranked = shingles.join(counts, "shingle").groupBy("id", "part", "size").agg(F.array_sort(F.collect_list(F.struct("texts", "shingle", "several"))).alias("ranked"))
    rarest = F.slice("ranked", 1, (F.col("size") - F.ceil(F.col("size") * percent / 100) + 1).cast("int"))
    rare = materialize(
        ranked.select("id", "part", "size", F.posexplode(rarest).alias("place", "rare")).where("rare.several").select("id", "part", (F.col("size") - F.col("place")).alias("left"), "size", "rare.shingle"),
        "rare-shingles",
    )
    largest = rare.groupBy("shingle", "part").agg(F.count(F.lit(1)).alias("texts")).groupBy("shingle").agg(F.max(F.struct("texts", "part"))["part"].alias("largest"))
    side = lambda n: [F.col(column).alias(f"{column}_{n}") for column in ("id", "part", "size", "left")]
    few = rare.join(largest, "shingle").where("part != largest").select("shingle", "largest", *side(1))
    enough = (100 + percent) * F.least("left_1", "left_2") >= percent * (F.col("size_1") + F.col("size_2"))
    return (
        few.join(rare.select("shingle", *side(2)), "shingle")
        .where((F.col("part_1") != F.col("part_2")) & ((F.col("part_2") == F.col("largest")) | (F.col("id_1") < F.col("id_2"))) & enough)
        .select(F.least("id_1", "id_2").alias("low"), F.greatest("id_1", "id_2").alias("high"))
        .distinct()
    )


def shingle_sets(docs: DataFrame, doc_id: str, text: str, width: int) -> DataFrame:
    """The distinct shingle hashes of every row, as ``id`` and ``shingles``."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            values, counts = distinct_shingles(*binary_column(batch.column("text")), width)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), list_column(values.view(np.int64), counts)], names=["id", "shingles"]
            )

    return docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("binary").alias("text")).mapInArrow(
        collect, "id long, shingles array<long>"
    )


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets have 100 * intersection >= percent * union."""
    side = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"{name}_set"))
    both = F.size(F.array_intersect("low_set", "high_set"))
    union = F.size("low_set") + F.size("high_set") - both
    return pairs.join(side("low"), "low").join(side("high"), "high").where(100 * both >= percent * union).select("low", "high")


def near_duplicate_classes(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Give every row its number of distinct shingles and the smallest id reachable over similar texts.

    Returns the id column, ``n_shingles``, ``component_id`` and ``kept``, which holds for one row of
    each class.  Texts are linked if their shingle sets have a Jaccard similarity of ``percent`` in
    a hundred or more.  Every link is exact.  A link can be missed only if no order of the forest brings its texts into one
    region, which happens to two in ten thousand pairs at a similarity of 0.8 and to fewer above.  A null, empty or blank text has no shingles and is linked with nothing.
    Rows that repeat an id are one node; all come back.  A row with a null id stays by itself, with a null class.  Other columns are ignored.
    """
    signed = materialize(signatures(docs, doc_id, text, width), "signatures")
    linkable = signed.where(F.col("n_shingles") > 0).where(F.col("id").isNotNull())
    # Written, so that the join back at the end shuffles on its own and may split a set with very many copies.
    classes = materialize(
        linkable.groupBy("set_digest").agg(F.min(F.struct("id", "signature", "prefixes")).alias("first")), "set-classes"
    )
    candidates = materialize(forest_candidates(classes.select("first.*"), percent / 100), "candidates")

    def sets_of(pairs: DataFrame) -> DataFrame:
        nodes = pairs.select(F.explode(F.array("low", "high")).alias("id")).distinct()
        near = possibly_in(docs, F.col(doc_id).cast("long"), nodes, F.col("id"))
        return materialize(shingle_sets(near, doc_id, text, width).dropDuplicates(["id"]), "shingle-sets")

    sets = sets_of(candidates)
    # Pairs that are very likely to hold come first, so that few are left for the second step.
    sure = (F.col("alike") < HASHES * (percent + 100) / 200).cast("int")
    first = candidates.groupBy("high").agg(F.min(F.struct(sure.alias("doubtful"), "low")).alias("best"))
    links = materialize(confirmed(first.select("best.low", "high"), sets, percent), "links")
    parts = connected_components(links, "low", "high")
    part = lambda name: parts.select(F.col("node").alias(name), F.col("component").alias(f"{name}_part"))
    apart = (
        candidates.join(part("low"), "low", "left")
        .join(part("high"), "high", "left")
        .where(F.coalesce("low_part", "low") != F.coalesce("high_part", "high"))
    )
    rest = confirmed(apart.select("low", "high"), sets, percent)
    whole = connected_components(links.unionByName(rest), "low", "high")
    crowded = materialize(crowded_texts(classes.select("first.*"), whole), "crowded-texts")
    crowded_sets = sets_of(crowded.select(F.col("id").alias("low"), F.col("id").alias("high")))
    more = materialize(confirmed(materialize(unseen_pairs(crowded, crowded_sets, percent), "unseen-pairs"), crowded_sets, percent), "late-links")
    if not more.isEmpty():
        whole = connected_components(whole.select(F.col("component").alias("low"), F.col("node").alias("high")).unionByName(more), "low", "high")
    named = (
        classes.select("set_digest", F.col("first.id").alias("node"))
        .join(whole, "node", "left")
        .select("set_digest", F.coalesce("component", "node").alias("class_id"))
    )
    component = F.when((F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.col("class_id")).otherwise(F.col("id"))
    return (
        signed.select("id", "n_shingles", "set_digest")
        .join(named, "set_digest", "left")
        .select(F.col("id").alias(doc_id), "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(doc_id) == F.col("component_id"), F.lit(True)))
    )
