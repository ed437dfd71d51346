"""Prepare a folder of documents for training: filter, deduplicate, mix and encode them.

Each stage takes the session, the documents that are left and the folder of all tables.  Its result
is written as Parquet and read again as the next stage's documents.  Rows are told apart by their place in
that table, so null and repeated ids do no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellwave.llm.exact_duplicates import exact_duplicate_groups
from sellwave.llm.jobs import MIX_PERCENT, MIX_WEIGHTS, TOXIC_FROM, document_toxicity_model, table, word_count
from sellwave.llm.mixing import mixture_copies
from sellwave.llm.near_duplicates import near_duplicate_classes
from sellwave.llm.prefilter import without
from sellwave.llm.sentence_pieces import Vocabulary, encode_texts, model_path
from sellwave.llm.toxicity import toxicity_scores
from sellwave.session import materialize

ROW = "_row"


def _unused(docs: DataFrame, name: str) -> str:
    """A column name that the documents do not have yet."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def _numbered(docs: DataFrame, row: str = ROW) -> DataFrame:
    """The documents with row numbers, written once: computed anew, the numbers could name other rows.

    This is a copy of all texts, so it is compressed well.
    """
    return materialize(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents", "zstd")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that a classifier trained on the ``labels`` table does not reject."""
    model, score = document_toxicity_model(docs, table(spark, sf_dir, "labels")), _unused(docs, "_toxicity")
    return toxicity_scores(docs, model, score=score).where(F.col(score) < TOXIC_FROM).drop(score)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    row = _unused(docs, ROW)
    rows = _numbered(docs, row)
    return without(rows, row, exact_duplicate_groups(rows, row).where(~F.col("kept"))).drop(row)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of similar texts, by shingles of five words."""
    row = _unused(docs, ROW)
    rows = _numbered(docs, row)
    return without(rows, row, materialize(near_duplicate_classes(rows, row).where(~F.col("kept")), "near-duplicates")).drop(row)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as a mix of the sources by weight takes it."""
    row = _unused(docs, ROW)
    rows = _numbered(docs, row)
    times = _unused(docs, "_times")
    copies = mixture_copies(rows, row, "source", word_count("text"), MIX_WEIGHTS, MIX_PERCENT)
    taken = copies.where(F.col("copies") > 0).select(row, F.col("copies").alias(times))
    return rows.join(taken, row).withColumn(times, F.explode(F.sequence(F.lit(1), times))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    return encode_texts(docs, Vocabulary.load(model_path()))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
