"""Find licence notices in text with an index of rare words and their positions, in DataFrame functions.

The longer words of all notices are indexed with their places, and how many texts have each of them is counted.  A notice is
looked for in every text that has enough of its indexed words, whatever else the text holds, by those that are rarest in the
corpus: wherever one of them stands, it says where the notice would have to start.  So many of them are looked up that no
placement with enough words in place can lack them all.  A placement counts if enough of all its indexed words are in place and
its key phrase follows there; a notice with few indexed words must also begin as worded.  The names of the commonest licences are
also found as plain phrases.
"""

from __future__ import annotations

from collections import defaultdict
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellwave.session import materialize

#: Phrases that name a licence, with its label.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Customary notices: label, wording in lower case without punctuation, and the phrase that must occur.
NOTICES = (
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted"),
    ("apache", "licensed under the apache license version 2 0", "apache license"),
    ("gpl", "licensed under the gnu general public license version", "general public license"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", "general public license"),
    ("lgpl", "under the terms of the gnu lesser general public license", "lesser general public license"),
    ("agpl", "under the terms of the gnu affero general public license", "affero general public license"),
    ("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "redistribution and use"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "permission to use copy modify"),
    ("epl", "under the terms of the eclipse public license", "eclipse public license"),
    ("cc-by", "licensed under cc by", "cc by"),
    ("cc-by", "licensed under a creative commons attribution", "creative commons attribution"),
    ("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial", "creative commons attribution noncommercial"),
    ("cc-by-nc", "licensed under a creative commons attribution non commercial", "creative commons attribution non commercial"),
    ("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike", "creative commons attribution sharealike"),
    ("cc-by-sa", "licensed under a creative commons attribution share alike", "creative commons attribution share alike"),
    ("cc-by-nd", "licensed under cc by nd", "cc by nd"),
    ("cc-by-nd", "licensed under a creative commons attribution noderivatives", "creative commons attribution noderivatives"),
    ("cc-by-nd", "licensed under a creative commons attribution no derivatives", "creative commons attribution no derivatives"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
)
#: Letters from which on a word of a notice is indexed; shorter words are too common to tell much.
INDEXED_LETTERS = 6
#: The part of a notice's indexed words that must be in place.
LEAST_IN_PLACE = 0.8
#: Indexed words below which a notice must begin as worded, and words that may be added before its key phrase.
FEW, ADDED = 3, 8
_SEPARATORS = r"[^0-9a-z\x{80}-\x{10FFFF}]+"


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _plain(text: Column) -> Column:
    """The words of a text, A-Z as a-z, each with a space before it, and one space at the end."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(lower, _SEPARATORS, " ")), F.lit(" "))


def _postings() -> list[tuple[int, str, int, int]]:
    """Notice, indexed word, its place, and the number of indexed words of the notice."""
    rows = []
    for notice, (_, wording, _) in enumerate(NOTICES):
        indexed = [(place, word) for place, word in enumerate(wording.split()) if len(word) >= INDEXED_LETTERS]
        rows += [(notice, word, place, len(indexed)) for place, word in indexed]
    return rows


def rarest_postings(texts_with: dict[str, int]) -> list[tuple[int, str, int]]:
    """Notice, word and place of the words to look up: each notice's rarest by the number of ``texts_with`` them.

    They are one more than may be missing, so every placement with enough words in place has one of them.
    """
    by_notice = defaultdict(list)
    for notice, word, at, _ in _postings():
        by_notice[notice].append((texts_with.get(word, 0), at, word))
    return [
        (notice, word, at)
        for notice, words in by_notice.items()
        for _, at, word in sorted(words)[: len(words) - ceil(len(words) * LEAST_IN_PLACE) + 1]
    ]


def _pattern(notice: int) -> str:
    """What the text at a placement of a notice must match: its key phrase, unless that begins a longer one."""
    _, wording, key = NOTICES[notice]
    longer = "|".join(other.removeprefix(f"{key} ") for _, _, other in NOTICES if other.startswith(f"{key} "))
    phrase = f" {key} " + (f"(?!(?:{longer}) )" if longer else "")
    if sum(len(word) >= INDEXED_LETTERS for word in wording.split()) >= FEW:
        return phrase
    return f"^ {wording[: wording.index(key)].strip()}(?: [^ ]+){{0,{ADDED}}}{phrase}"


def _possible(found: Column) -> Column:
    """The notices of which a text has enough indexed words, in whatever place."""
    words, missing = defaultdict(set), {}
    for notice, word, _, indexed in _postings():
        words[notice].add(word)
        missing[notice] = indexed - ceil(indexed * LEAST_IN_PLACE)
    enough = lambda notice: F.size(F.array_intersect(found, F.array(*map(F.lit, sorted(words[notice]))))) >= len(words[notice]) - missing[notice]
    return F.array_compact(F.array(*(F.when(enough(notice), F.lit(notice)) for notice in words)))


def find_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence names and notices of every row.

    Returns the id column, ``n_words``, ``n_names`` (places where a licence is named), ``first_word``
    and ``last_word`` (the smallest and largest start of these, from 0, or null), ``name_labels`` and ``labels``
    (sorted arrays; the second also holds those found by notices), and ``score``, the largest
    part of a notice's indexed words found in place (1 for a plain name, 0 for nothing).  Words are runs of
    digits, letters a-z in either case and all characters outside ASCII.  A null text is empty.
    Repeated rows and null ids come back as they are; other columns are ignored.
    """
    spark = docs.sparkSession
    postings = _postings()
    known = F.array(*(F.lit(word) for word in sorted({word for _, word, _, _ in postings})))
    # Lower-casing by Unicode rules here can only add texts to look at; it never changes where words end.
    split = docs.select(
        F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")
    ).withColumn("words", F.split(F.lower("text"), _SEPARATORS))
    first_pass = materialize(
        split.select(
            "id",
            F.when(F.col("text") == "", 0).otherwise(
                F.size("words") - (F.element_at("words", 1) == "").cast("int")
                - ((F.size("words") > 1) & (F.element_at("words", -1) == "")).cast("int")
            ).cast("long").alias("n_words"),
            F.array_intersect("words", known).alias("found"),
            "text",
        )
        .withColumn("plain", F.when(F.size("found") > 0, _plain(F.col("text"))))
        .drop("text")
        .withColumn("row", F.monotonically_increasing_id()),
        "license-words",
    )
    matching = first_pass.where(F.size("found") > 0)

    names = matching.select("row", "n_words", "plain")
    counts, firsts, lasts, labels = [], [], [], []
    for phrase, label in NAMES.items():
        padded = f" {phrase} "
        there = F.col("plain").contains(padded)
        counts.append(F.regexp_count("plain", F.lit(f" {phrase}(?= )")))
        before = F.substring("plain", F.lit(1), F.instr("plain", padded))
        firsts.append(F.when(there, _spaces(before) - 1))
        after = F.substring_index("plain", padded, -1)
        lasts.append(F.when(there, F.col("n_words") - _spaces(after) - len(phrase.split())))
        labels.append(F.when(there, F.lit(label)))
    names = names.select(
        "row",
        sum(counts[1:], counts[0]).cast("long").alias("n_names"),
        F.least(*firsts).cast("long").alias("first_word"),
        F.greatest(*lasts).cast("long").alias("last_word"),
        F.array_compact(F.array(*labels)).alias("name_labels"),
    )

    asked = matching.select("row", "plain", _possible(F.col("found")).alias("possible")).where(F.size("possible") > 0)
    # At most one row for each indexed word.
    texts_with = dict(matching.select(F.explode("found").alias("word")).groupBy("word").count().collect())
    rarest = rarest_postings(texts_with)
    looked_up = F.array(*(F.lit(word) for word in sorted({word for _, word, _ in rarest})))
    places = (
        asked.select("row", "possible", F.posexplode(F.split(F.trim("plain"), " ")).alias("place", "word"))
        .where(F.array_contains(looked_up, F.col("word")))
    )
    index = spark.createDataFrame(rarest, "notice int, word string, at int")
    placed = (
        places.join(F.broadcast(index), "word").where(F.array_contains("possible", F.col("notice")))
        .select("row", "notice", (F.col("place") - F.col("at")).alias("start")).distinct()
    )
    # Each placement reaches past its notice by the words that may be added and the rest of a longer key phrase.
    kinds = spark.createDataFrame(
        [
            (n, label, len(wording.split()) + ADDED + 2, _pattern(n), [(word, at) for notice, word, at, _ in postings if notice == n])
            for n, (label, wording, _) in enumerate(NOTICES)
        ],
        "notice int, label string, length int, pattern string, indexed array<struct<word: string, at: int>>",
    )
    placements = (
        placed.join(F.broadcast(kinds), "notice")
        .groupBy("row").agg(F.collect_list(F.struct("start", "length", "pattern", "label", "indexed")).alias("placements"))
    )

    def checked(placement: Column) -> Column:
        there = F.filter(placement["indexed"], lambda posting: F.get("words", placement["start"] + posting["at"]) == posting["word"])
        return placement.withField("in_place", F.size(there) / F.size(placement["indexed"]))

    def stands(placement: Column) -> Column:
        first = F.greatest(placement["start"], F.lit(0))
        there = F.slice("words", first + 1, placement["start"] + placement["length"] - first)
        return F.regexp_like(F.concat(F.lit(" "), F.array_join(there, " "), F.lit(" ")), placement["pattern"])

    # Split before the join, so that a text is split once and not for each placement.
    notices = (
        placements.join(asked.select("row", F.split(F.trim("plain"), " ").alias("words")), "row")
        .select("row", "words", F.filter(F.transform("placements", checked), lambda placement: placement["in_place"] >= LEAST_IN_PLACE).alias("placements"))
        .select("row", F.filter("placements", stands).alias("held")).where(F.size("held") > 0)
        .select("row", F.array_distinct("held.label").alias("notice_labels"), F.array_max("held.in_place").alias("in_place"))
    )
    none = F.array().cast("array<string>")
    named = F.coalesce("name_labels", none)
    return (
        first_pass.select("id", "row", "n_words").join(names.join(notices, "row", "left"), "row", "left")
        .select(
            F.col("id").alias(doc_id), "n_words",
            F.coalesce("n_names", F.lit(0)).cast("long").alias("n_names"), "first_word", "last_word",
            F.sort_array(named).alias("name_labels"),
            F.sort_array(F.array_union(named, F.coalesce("notice_labels", none))).alias("labels"),
            F.when(F.size(named) > 0, 1.0).otherwise(F.coalesce("in_place", F.lit(0.0))).alias("score"),
        )
    )
