"""Quality scores: accuracy on texts that training has not seen, and odd rows."""

from __future__ import annotations

import random

from sellwave.llm.quality import quality_scores, train_quality


def sentences(rng: random.Random, good: bool) -> str:
    words = ["river", "stone", "garden", "letter", "window", "morning", "silver", "under", "before", "the", "of", "and"]
    text = " ".join(rng.choice(words) for _ in range(rng.choice([8, 60, 400])))
    return text.capitalize() + "." if good else text.upper().replace(" ", "!! ") if rng.random() < 0.5 else text.replace(" ", "### ")


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(4)
    labels = [(number, int(rng.random() < 0.7)) for number in range(1500)]
    docs = spark.createDataFrame([(number, sentences(rng, bool(good)), 0) for number, good in labels], "doc_id long, text string, good int")
    marked = spark.createDataFrame(labels, "doc_id long, quality int")
    model = train_quality(docs, marked.where("doc_id < 1000"))
    rows = quality_scores(docs, model).where("doc_id >= 1000").collect()
    right = sum((row["score"] >= 0.5) == bool(labels[row["doc_id"]][1]) for row in rows)
    assert right >= 0.97 * len(rows)


def test_odd_rows_and_missing_classes(spark):
    rng = random.Random(5)
    docs = spark.createDataFrame([(n, sentences(rng, n % 2 == 0)) for n in range(400)], "doc_id long, text string")
    labels = spark.createDataFrame([(n, 1 - n % 2) for n in range(400)] + [(None, 1), (3, None), (4, 7)], "doc_id long, quality int")
    model = train_quality(docs, labels)
    odd = [(None, None, 9.0), (1, "", 9.0), (1, "", 9.0), (2, "stone " * 300_000, 9.0)]
    rows = quality_scores(spark.createDataFrame(odd, "doc_id long, text string, score double"), model).collect()
    assert len(rows) == 4 and all(0 <= row["score"] <= 1 for row in rows)
    assert rows[0]["score"] == rows[1]["score"] == rows[2]["score"]
    assert train_quality(docs, labels.where("quality = 1")) is None
    assert train_quality(docs.where("false"), labels) is None
    assert {row["score"] for row in quality_scores(docs, None).collect()} == {0.5}
