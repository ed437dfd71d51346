"""The corpus pipeline on the smallest tables: every stage keeps the columns and drops what it should."""

from __future__ import annotations

import corpus_pipeline


def test_stages_follow_each_other(spark, odd_dir):
    docs = corpus_pipeline.table(spark, odd_dir, "documents")
    columns, rows = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, odd_dir), "stage")
        assert docs.columns == columns
        rows.append(docs.count())
    assert rows[0] > rows[1] > rows[2] >= rows[3] > 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir).count() == rows[-1]


def test_row_numbers_stay_when_files_are_packed_anew(spark, scratch_dir):
    spark.range(1000).repartition(8).write.parquet(f"{scratch_dir}/docs")
    rows = corpus_pipeline._numbered(spark.read.parquet(f"{scratch_dir}/docs"))
    numbers = lambda: {r["id"]: r[corpus_pipeline.ROW] for r in rows.select("*").collect()}
    before, name = numbers(), "spark.sql.files.maxPartitionBytes"
    packed = spark.conf.get(name)
    spark.conf.set(name, "1k")
    try:
        assert numbers() == before
    finally:
        spark.conf.set(name, packed)


def test_columns_that_stages_use_themselves_come_through(spark, odd_dir):
    docs = corpus_pipeline.table(spark, odd_dir, "documents")
    own = docs.selectExpr("*", "doc_id as copies", "doc_id as _row", "doc_id as _times")
    mixed = corpus_pipeline.mix_sources(spark, corpus_pipeline.drop_exact_duplicates(spark, own, odd_dir), odd_dir)
    assert mixed.columns == own.columns and not mixed.isEmpty()
    assert mixed.where("not (copies <=> doc_id and _row <=> doc_id and _times <=> doc_id)").isEmpty()
