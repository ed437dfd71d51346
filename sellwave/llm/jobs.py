"""Named jobs ``job(spark, data_dir) -> DataFrame`` that apply the operators to whole tables.

``data_dir`` is a folder of Parquet tables: ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic), ``embeddings`` (vec_id, embedding) and ``conversations``
(conv_id, turn, role, text).  Results that would repeat long texts or spans hold digests of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellwave.llm.arrow import pieces
from sellwave.llm.chat import format_conversations, parsed_turns, unescaped
from sellwave.llm.conversation_repair import CUT, DELETE, EDITS, INSERT, REROLE, repaired_turns
from sellwave.llm.exact_duplicates import exact_duplicate_groups
from sellwave.llm.licenses import find_licenses
from sellwave.llm.mixing import mixture_copies
from sellwave.llm.near_duplicates import near_duplicate_classes
from sellwave.llm.periodic_runs import find_periodic_runs
from sellwave.llm.quality import quality_scores, train_quality
from sellwave.llm.secrets import KINDS, find_secrets
from sellwave.llm.sentence_pieces import Vocabulary, encode_texts, model_path
from sellwave.llm.shards import balanced_shards
from sellwave.llm.top_k import quantised, top_inner_products
from sellwave.llm.toxicity import ToxicityModel, toxicity_scores, train_toxicity

SHARDS = 24
#: Weights that the sources take in turn, and the size of the mix in percent of all documents.
MIX_WEIGHTS, MIX_PERCENT = (3, 1, 2), 150
#: Score from which on a text counts as toxic.
TOXIC_FROM = 0.7
#: Score from which on a text is good enough to keep.
GOOD_FROM = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def word_count(text: str) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document, on shingles of two words."""
    return near_duplicate_classes(table(spark, data_dir, "documents"), width=2)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 24 shards of nearly equal bytes; equal texts lie together.

    ``law`` names what the shards balance, and ``grown_shard`` is null because a shard more would deal all anew.
    """
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, data_dir, "documents").select(
        "doc_id", F.octet_length(text).alias("bytes"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("same")
    )
    return balanced_shards(rows, "doc_id", F.col("bytes") + 8, F.col("same"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of those found by pattern, a digest of their places, and all places."""
    found = find_secrets(table(spark, data_dir, "documents"))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    written = F.filter("spans", lambda s: s["kind"] != KINDS[-1])
    return found.select(
        "doc_id", *map(count, KINDS[:-1]), F.sha2(listed(written), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest integer inner products for every twentieth embedding, against all others."""
    vectors = table(spark, data_dir, "embeddings")
    return top_inner_products(vectors, "vec_id", quantised(F.col("embedding"), 64), F.col("vec_id") % 20 == 0, 20)


def held_out(doc_id: str) -> Column:
    """Whether a document is kept from training, for measuring what a model learned."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def document_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model trained on the labelled documents that are not held out."""
    return train_toxicity(docs, labels.where(~held_out("doc_id")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, and whether it counts as toxic."""
    docs = table(spark, data_dir, "documents")
    model = document_toxicity_model(docs, table(spark, data_dir, "labels"))
    return toxicity_scores(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, and whether it is good enough to keep.

    One in five documents is kept from training, for measuring what the model learned.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    unseen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train_quality(docs, table(spark, data_dir, "labels").where(~unseen))
    return quality_scores(docs, model).select(
        "doc_id", unseen.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact-duplicate group of every document, and which document of it stays."""
    return exact_duplicate_groups(table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of every document's whole text."""
    return encode_texts(table(spark, data_dir, "documents"), Vocabulary.load(model_path()))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence names and notices in every document."""
    found = find_licenses(table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", "n_words", F.col("n_names").alias("n_base"), "first_word", "last_word",
        F.array_join("name_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, and read turns and loss mask back from the result as counts and digests."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = lambda text: sha256(text.encode()).hexdigest()
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text = row["formatted"]
                turns = parsed_turns(text)
                loss = "".join(unescaped(text[a:b]) for a, b in zip(row["loss_starts"], row["loss_ends"], strict=True))
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                rows.append((row["conv_id"], len(turns), digest(whole), len(loss), digest(loss), len(text)))
            yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in rows], schema=schema)

    kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
    names = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
    schema = pa.schema(list(zip(names, kinds, strict=True)))
    return format_conversations(turns).mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Per document, its number of periodic runs, the one repeated most often, and digests of all runs and of the text without them.

    The run repeated most often has the greatest length over period; of several, the first and then the shortest period counts.
    """
    best = F.reduce(
        "runs",
        F.lit(None).cast("struct<start: long, length: long, period: long>"),
        # Compared as whole numbers: length / period could round.
        lambda top, run: F.when(top.isNull() | (run["length"] * top["period"] > top["length"] * run["period"]), run).otherwise(top),
    )
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return (
        find_periodic_runs(docs)
        .select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), F.array_join(lines, "").alias("lines"), "collapsed")
        .select(
            "doc_id", "n_runs", "best.*",
            F.floor(F.lit(1000) * F.col("best.length") / F.col("best.period")).cast("long").alias("exponent_milli"),
            F.sha2("lines", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )


class _RepairReport:
    """What is wrong with one conversation and how it is repaired, gathered row by row in order."""

    _COSTS = {"u": INSERT, "a": INSERT, "K": 0, "D": DELETE, "U": REROLE, "A": REROLE}

    def __init__(self, conversation: int | None) -> None:
        self.conversation, self.turns, self.faults = conversation, [], {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.cost = self.distinct = 0
        self.before, self.audit, self.digest, self.joint = None, [], sha256(), b""

    def add(self, turn: int | None, role: str, text: str, fault: str | None, edits: str) -> None:
        if turn is not None:
            self.distinct += not self.turns or self.turns[-1] != turn
            self.turns = [*self.turns[:1], turn]
        if fault:
            self.faults[fault] += 1
        self.illegal += self.before is not None and self.before + role[:1] not in ("su", "ua", "au")
        self.before = role[:1]
        self.cost += sum(map(self._COSTS.__getitem__, edits)) + CUT * (fault == "truncated" and "D" not in edits)
        for edit in edits:
            self.audit.append(EDITS[edit])
            if edit != "D":
                said = role if edit == "K" else "user" if edit in "uU" else "assistant"
                self.digest.update(self.joint + f"{said}:{'' if edit in 'ua' else text}".encode())
                self.joint = b"\n"

    def row(self) -> tuple:
        gaps = self.turns[-1] - self.turns[0] + 1 - self.distinct if self.turns else 0
        return self.conversation, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def conversation_repair_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, counts of its faults, the cost and letters of the cheapest repair, and a digest of the repaired text.

    A digest must read its text in order, so each conversation passes through one task here, a few rows at a time.
    """
    names = ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
    kinds = (pa.int64(),) * 7 + (pa.string(),) * 2
    schema = pa.schema(list(zip(names, kinds, strict=True)))

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done = None, []
        for batch in pieces(batches, "text"):
            for conversation, *row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if now is None or now.conversation != conversation:
                    done += [now.row()] if now else []
                    now = _RepairReport(conversation)
                now.add(*row)
            yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in done], schema=schema)
            done = []
        if now:
            yield pa.RecordBatch.from_pylist([dict(zip(names, now.row(), strict=True))], schema=schema)

    return (
        repaired_turns(turns).repartition("conversation").sortWithinPartitions("conversation", "n")
        .select("conversation", "turn", "role", "text", "fault", "edits")
        .mapInArrow(report, ", ".join(f"{name} {'string' if kind == pa.string() else 'long'}" for name, kind in zip(names, kinds, strict=True)))
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, repeats counted."""
    copies = mixture_copies(table(spark, data_dir, "documents"), "doc_id", "source", word_count("text"), MIX_WEIGHTS, MIX_PERCENT)
    return copies.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
