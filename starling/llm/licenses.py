"""License scan: fixed phrases, and an exact set-similarity join of text blocks with license notices.

A block for a notice is as many consecutive words of a document as the notice
has, whatever line breaks lie between them. So a wrapped notice is found like
one on a line of its own, and words that merely share a long line are not. A
notice matches a block that holds at least ``containment`` of the notice's
distinct words. Only documents that hold that many of them anywhere are cut
into blocks. The join orders words by
how many blocks hold them, rarest first, and uses three filters, none of which
loses a match:

* prefix: a match must share one of the notice's rarest words, as many of them
  as may be missing plus one;
* length: a block with fewer notice words than needed can't match;
* position: what still follows the first shared word, in both sets, must be
  enough to reach the number needed.

The pairs left are confirmed by counting the shared words.

Words are runs of ASCII letters or digits and of all characters outside ASCII;
A-Z count as a-z. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.session import stage

LETTER = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
LETTERS = "[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Phrases that count wherever their words follow each other, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Usual notices of public licenses, one line each, by label.
NOTICES = {
    "apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met"
    ],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3"],
    "mit": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}
CONTAINMENT = 0.85


def notice_words(text: str) -> list[str]:
    """Distinct lower-cased words of a notice."""
    return sorted(set(re.findall(LETTERS, re.sub("[A-Z]", lambda m: m[0].lower(), text))))


def phrase_pattern(phrases: Sequence[str]) -> str:
    """A pattern that matches, without taking any text, where one of the phrases begins."""
    bodies = "|".join(BETWEEN.join(map(re.escape, p.split())) for p in phrases)
    return f"(?i)(?<!{LETTER})(?=(?:{bodies})(?!{LETTER}))"


def _notice_blocks(rows: DataFrame, notices: Mapping[str, Sequence[str]], containment: float) -> DataFrame:
    """Per document key: the labels of notices that one of its blocks contains, and the best containment."""
    sets = [(label, notice_words(text), len(re.findall(LETTERS, text))) for label, texts in sorted(notices.items()) for text in texts]
    known = sorted({w for _, words, _ in sets for w in words})
    listed = lambda words: F.array(*map(F.lit, words)).cast("array<string>")
    # A block is kept as the notice words it holds: no other word can add to a match.
    held = lambda words: F.array_intersect(words, listed(known))

    def may_match(words: Column) -> Column:
        """Whether enough words of some notice are among the words; the one-element array has them computed once."""
        enough = [F.size(F.array_intersect(words, listed(w))) >= math.ceil(containment * len(w)) for _, w, _ in sets]
        return reduce(Column.__or__, enough, F.lit(False))

    lower = F.translate("_text", UPPER, LOWER)
    texts = rows.where(F.exists(F.array(held(F.split(lower, BETWEEN))), may_match)).select("_id", "_hash", F.split(lower, BETWEEN).alias("all"))
    # Stretches of twice the longest notice start one such length apart, so each block lies whole in one of them.
    widths = {width: min(math.ceil(containment * len(w)) for _, w, n in sets if n == width) for width in sorted({n for _, _, n in sets})}
    longest = max(widths, default=1)
    cut = F.transform(F.sequence(F.lit(0), F.floor(F.size("all") / longest).cast("int")), lambda k: F.slice("all", k * longest + 1, 2 * longest))
    stretches = texts.select("_id", "_hash", F.explode(cut).alias("stretch")).where(F.exists(F.array(held("stretch")), may_match))

    def windows(width: int, least: int) -> Column:
        found = F.transform(F.sequence(F.lit(1), F.lit(longest)), lambda i: F.array_sort(held(F.slice("stretch", i, width))))
        return F.transform(F.array_distinct(F.filter(found, lambda w: F.size(w) >= least)), lambda w: F.struct(F.lit(width).alias("width"), w.alias("words")))

    every = F.concat(*[windows(*x) for x in widths.items()]) if widths else F.array().cast("array<struct<width:int,words:array<string>>>")
    blocks = stage(stretches.select("_id", "_hash", F.explode(every).alias("block")).select("_id", "_hash", "block.*"), "license-blocks")
    # One row per word of the notices, however large the corpus is.
    counts = {r.word: r.n for r in blocks.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}
    rank = {w: i for i, w in enumerate(sorted(known, key=lambda w: (counts.get(w, 0), w)))}
    prefixes = []
    for number, (label, words, width) in enumerate(sets):
        order = sorted(rank[w] for w in words)
        need = math.ceil(containment * len(order))
        prefixes += [(r, width, i, number, label, order, need) for i, r in enumerate(order[: len(order) - need + 1])]
    index = rows.sparkSession.createDataFrame(
        prefixes, "rank int, width int, notice_at int, notice int, label string, notice_ranks array<int>, need int"
    )
    ranks = F.create_map(*[F.lit(x) for pair in rank.items() for x in pair])
    ordered = blocks.withColumn("ranks", F.array_sort(F.transform("words", lambda w: ranks[w])))
    pairs = ordered.select("_id", "_hash", "width", "ranks", F.posexplode("ranks").alias("block_at", "rank")).join(F.broadcast(index), ["rank", "width"])
    enough = F.least(F.size("ranks") - F.col("block_at"), F.size("notice_ranks") - F.col("notice_at")) + F.least("block_at", "notice_at")
    shared = F.size(F.array_intersect("ranks", "notice_ranks"))
    matches = pairs.where((F.size("ranks") >= F.col("need")) & (enough >= F.col("need"))).where(shared >= F.col("need"))
    return matches.groupBy("_id", "_hash").agg(
        F.collect_set("label").alias("_notices"), F.max(shared / F.size("notice_ranks")).alias("_contained")
    )


def scan_licenses(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    phrases: Mapping[str, str] = PHRASES,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """License phrases and notices in every whole text.

    Per row: the id, ``n_words``, ``n_base`` (places where a phrase begins),
    ``first_word`` and ``last_word`` (smallest and largest such place, counting
    words from 0, null if none), ``base_labels`` and ``labels`` (phrases only,
    and phrases with notices; distinct, sorted, joined by commas) and ``score``
    (1 if a phrase was found, else the largest containment of a matching
    notice, else 0). A null text is empty. Repeated rows give repeated
    results, and an empty table gives none. Other columns are not read.
    """
    rows = documents.select(
        F.col(id_column).alias("_id"), F.coalesce(F.col(text_column), F.lit("")).alias("_text")
    ).withColumn("_hash", F.xxhash64("_text"))
    by_label = {f"_places_{i}": (phrase, label) for i, (phrase, label) in enumerate(sorted(phrases.items()))}
    counted = rows.select(
        "_id",
        "_hash",
        "_text",
        _count("_text", f"{LETTER}+").alias("n_words"),
        *[_count("_text", phrase_pattern([phrase])).alias(name) for name, (phrase, _) in by_label.items()],
    )
    places = sum((F.col(name) for name in by_label), F.lit(0)).cast("bigint")
    anywhere = phrase_pattern(list(phrases)) if phrases else "(?!)"

    def words_before(pattern: str) -> Column:
        return F.when(F.col("n_base") > 0, _count(F.regexp_extract("_text", pattern, 1), f"{LETTER}+"))

    found = counted.withColumn("n_base", places).select(
        "_id",
        "_hash",
        "n_words",
        "n_base",
        words_before(f"(?s)^(.*?){anywhere}").alias("first_word"),
        words_before(f"(?s)^(.*){anywhere}").alias("last_word"),
        F.array_compact(F.array(*[F.when(F.col(n) > 0, F.lit(label)) for n, (_, label) in by_label.items()])).cast("array<string>").alias("_base"),
    )
    matched = _notice_blocks(rows, notices, containment).select(F.col("_id").alias("_mid"), F.col("_hash").alias("_mhash"), "_notices", "_contained")
    joined = found.join(matched, found["_id"].eqNullSafe(matched["_mid"]) & (found["_hash"] == matched["_mhash"]), "left")
    none = F.array().cast("array<string>")
    return joined.select(
        F.col("_id").alias(id_column),
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        _joined(F.col("_base")).alias("base_labels"),
        _joined(F.concat("_base", F.coalesce("_notices", none))).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("_contained", F.lit(0.0))).alias("score"),
    )


def _count(text: Column | str, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("bigint")


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")
