"""Secrets, licences and toxicity.  All credentials, notices and insults here are made up for the tests."""

from __future__ import annotations

import random
import re
import string

import pytest

from pyspark.sql import functions as F

from sellwave.llm.licenses import NAMES, NOTICES, find_licenses, rarest_postings
from sellwave.llm.secrets import ENCODINGS, find_secrets, randomness
from sellwave.llm.toxicity import toxicity_scores, train_toxicity


def test_secrets_by_form_and_by_randomness(spark):
    rng = random.Random(4)
    key = "".join(rng.choice(string.ascii_letters + string.digits) for _ in range(44))
    texts = {
        1: "é password = 'hunter2hunter2' end", 2: "AKIA" + "Q7" * 9, 3: "commit " + "0123456789abcdef" * 2, 4: f"日本 {key}.",
        5: "anunbelievablylongwordwithoutanyrandomness " * 3, 6: None, 7: "", 8: "token: ab", 9: "x" * 100_000 + " Secret:abcdef",
        10: "abcdefghijklmnopqrstuvwxyz0123456789",
    }
    df = spark.createDataFrame([(n, t, "clash") for n, t in texts.items()], "doc_id long, text string, spans string")
    got = {r["doc_id"]: [(s["kind"], (texts[r["doc_id"]])[s["start"] : s["end"]]) for s in r["spans"]] for r in find_secrets(df).collect()}
    assert got == {
        1: [("assign", "password = 'hunter2hunter2")], 2: [("access", texts[2])], 3: [("hex", "0123456789abcdef" * 2)], 4: [("random", key)],
        5: [], 6: [], 7: [], 8: [], 9: [("assign", "Secret:abcdef")], 10: [],
    }
    assert find_secrets(df.limit(0)).count() == 0


def test_randomness_tells_drawn_from_written_tokens():
    rng = random.Random(8)
    drawn = [bytes(rng.choice(b"0123456789abcdef") for _ in range(40)) for _ in range(200)]
    assert sum(randomness(token) < 1e-3 for token in drawn) >= 180
    written = [b"internationalisation-of-names", b"2024-01-01-2024-02-02-2024", b"aaaaaaaaaaaaaaaaaaaaaaaa", b"CONFIGURATION_FILE_DIRECTORY"]
    assert all(randomness(token) > 1e-3 for token in written)


@pytest.mark.parametrize(("length", "least"), [(20, 0.45), (24, 0.6), (32, 0.9)])
def test_short_drawn_tokens_are_told_apart_in_every_encoding(length, least):
    rng = random.Random(length)
    for alphabet in ENCODINGS:
        drawn = ["".join(rng.choice(alphabet) for _ in range(length)).encode() for _ in range(400)]
        assert sum(randomness(token) < 1e-3 for token in drawn) >= (0.97 if len(alphabet) == 64 else least) * len(drawn)


def test_license_names_and_notices(spark):
    texts = {
        1: "MIT License, mit license", 2: None, 3: "", 4: " .", 5: "The Apache License; General public LICENSE!",
        6: "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        7: "Licensed under CC BY-NC 4.0.", 8: "licensed to drive", 9: "K mit license İ", 10: "mit licenses",
    }
    rows = spark.createDataFrame([(n, t, 1) for n, t in texts.items()], "doc_id long, text string, n_words int")
    got = {r["doc_id"]: r for r in find_licenses(rows).collect()}
    for number, text in texts.items():
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)
        starts = [(n, label) for phrase, label in NAMES.items() for n in range(len(words)) if words[n : n + len(phrase.split())] == phrase.split()]
        row = got[number]
        places = [n for n, _ in starts]
        assert (row["n_words"], row["n_names"], row["first_word"], row["last_word"], row["name_labels"]) == (
            len(words), len(starts), min(places, default=None), max(places, default=None), sorted({label for _, label in starts})
        )
    assert got[6]["labels"] == ["bsd"] and got[7]["labels"] == ["cc-by-nc"] and got[8]["labels"] == []
    assert find_licenses(rows.limit(0)).count() == 0


def test_notices_are_found_whatever_else_the_text_holds(spark):
    rare = " ".join(sorted({word for _, wording, _ in NOTICES for word in wording.split() if len(word) >= 6}))
    rows = [(n, f"{rare} . {wording} . {rare}") for n, (_, wording, _) in enumerate(NOTICES)] + [(len(NOTICES), " . ".join(w for _, w, _ in NOTICES))]
    # Made up so that these words are common in the corpus.
    rows += [(100 + n, "general public license software permission") for n in range(50)]
    got = {r["doc_id"]: set(r["labels"]) for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(label in got[n] for n, (label, _, _) in enumerate(NOTICES))
    assert got[len(NOTICES)] == {label for label, _, _ in NOTICES}


def test_notices_are_looked_up_by_their_rarest_words():
    bsd = next(n for n, (label, _, _) in enumerate(NOTICES) if label == "bsd")
    words = lambda counts: {word for notice, word, _ in rarest_postings(counts) if notice == bsd}
    common = {word: 100 for _, wording, _ in NOTICES for word in wording.split()}
    assert words(common | {"source": 3, "without": 2}) == {"source", "without"}
    assert words(common | {"binary": 1, "permitted": 0}) == {"binary", "permitted"}


def test_notices_count_only_where_their_wording_stands(spark):
    far = "and so on " * 20
    texts = {
        "Licensed under CC BY 4.0": ["cc-by"], "licensed under the terms of the CC-BY license": ["cc-by"], "Licensed under CC BY-SA 4.0": ["cc-by-sa"],
        "Licensed under CC BY-ND 4.0": ["cc-by-nd"],
        f"licensed to drive {far} cc by": [], f"licensed under a law {far} cc by": [], "cc by nc": [],
        f"Licensed under CC BY. {far} Licensed under CC BY-NC.": ["cc-by", "cc-by-nc"],
        "licensed under a Creative Commons Attribution 4.0 License": ["cc-by"],
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 License": ["cc-by-nc"],
        "licensed under the Creative Commons Attribution-ShareAlike License": ["cc-by-sa"],
        "GNU Lesser General Public License": ["gpl", "lgpl"],
    }
    got = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {list(texts)[r["doc_id"]]: r["labels"] for r in got} == texts


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(3)
    words = ["".join(rng.choice("aeinorst") for _ in range(rng.randint(2, 8))) for _ in range(500)]
    rows = []
    for n in range(900):
        said = [rng.choice(words) for _ in range(rng.randint(3, 200))]
        if n % 4 == 0:
            said[rng.randrange(len(said))] = rng.choice(["Dimwit", "BLOCKHEAD", "numpty"])
        rows.append((n, " ".join(said), int(n % 4 == 0), "clash"))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")
    model = train_toxicity(df, df.where("doc_id < 600").select("doc_id", "toxic"))
    scored = toxicity_scores(df.where("doc_id >= 600"), model)
    right = scored.where((F.col("score") >= 0.7) == (F.col("toxic") == 1)).count()
    assert scored.columns == df.columns and right >= 285
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert all(0 <= r["score"] < 0.7 for r in toxicity_scores(odd, model).collect())
    assert toxicity_scores(odd, train_toxicity(df.limit(0), df.select("doc_id", "toxic"))).where("score > 0.01").count() == 0
