"""License scan against plain word lists and sets."""

import re

import pytest

from starling.llm.licenses import NOTICES, PHRASES, notice_words, scan_licenses

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, phrases=PHRASES, notices=NOTICES, containment=0.85):
    out = []
    for doc_id, text in docs:
        have, places, base, more, best = words(text), [], set(), set(), 0.0
        for phrase, label in phrases.items():
            p = phrase.split()
            at = [i for i in range(len(have)) if have[i : i + len(p)] == p]
            places += at
            base |= {label} if at else set()
        for label, texts in notices.items():
            for t in texts:
                for i in range(len(have)):
                    held = set(have[i : i + len(words(t))])
                    share = len(held & set(notice_words(t))) / len(notice_words(t))
                    if share >= containment:
                        more.add(label)
                        best = max(best, share)
        ends = (min(places), max(places)) if places else (None, None)
        labels = ",".join(sorted(base | more))
        out.append((doc_id, len(have), len(places), *ends, ",".join(sorted(base)), labels, 1.0 if places else best))
    return sorted(out, key=repr)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


DOCS = [
    (1, "Intro é\nLicensed under CC BY-NC 4.0.\nmore; cc\tby!cc by"),
    (2, "ALL rights-reserved, all rights reservedé all éall rights reserved"),
    (3, "Licensed under the Apache License 2.0"),
    (4, "licensed under the apache\nlicense version 2.0"),
    (5, None),
    (None, "This work is licensed under the GNU General Public License, version 3."),
    (6, ""),
    (7, "occ by cc bye cc byK general public\n\nlicense"),
    (8, "word " * 30000 + "all rights reserved " + "x " * 30000 + "all all rights reserved"),
    (9, "released under the mit licence by the mit"),
    (9, "released under the mit license"),
    (9, "released under the mit license"),
    (10, "\U0001f600cc by \U0001f600 cc by"),
]


WRAPPED = [
    (
        1,
        "# This Source Code Form is subject to the terms of the Mozilla Public\n"
        "# License, v. 2.0. If a copy of the MPL was not distributed with this\n# file, You can obtain one.",
    ),
    (
        2,
        "word " * 50 + "\nRedistribution and use in source and binary forms, with or without\n"
        "modification, are permitted provided that the following conditions are\nmet:\n" + "word " * 50,
    ),
    (3, "Redistribution and use in source and binary\n" + "word " * 30 + "\nare permitted provided that the following conditions are met"),
]


def test_notices_wrapped_over_lines(spark):
    found = scan_licenses(spark.createDataFrame(WRAPPED, "doc_id bigint, text string"))
    assert {r.doc_id: (r.labels, r.score) for r in found.collect()} == {1: ("mpl-2.0", 1.0), 2: ("bsd", 1.0), 3: ("", 0.0)}
    assert rows(found) == expected(WRAPPED)


def test_words_of_a_notice_far_apart_on_one_line_are_no_notice(spark):
    # Made-up texts: the words of a notice spread over 1,200 words, and the notice itself within such a line.
    spread = (" word" * 400).join(["released", " under the", " MIT", " license"])
    docs = [(1, spread), (2, "word " * 600 + "Released under the MIT License" + " word" * 600)]
    found = scan_licenses(spark.createDataFrame(docs, "doc_id bigint, text string"))
    assert {r.doc_id: (r.labels, r.score) for r in found.collect()} == {1: ("", 0.0), 2: ("mit", 1.0)}


def test_equals_plain_search(spark):
    docs = spark.createDataFrame(DOCS, "doc_id bigint, text string").selectExpr("*", "'x' as labels", "1 as line")
    assert rows(scan_licenses(docs)) == expected(DOCS)
    assert scan_licenses(docs.limit(0)).count() == 0


@pytest.mark.parametrize("containment", [0.4, 0.7, 1.0])
def test_no_match_is_lost_at_any_threshold(spark, containment):
    docs = [(i, " ".join("abcdefghij"[(i * k + k // 3) % 10] for k in range(1, 2 + i % 8))) for i in range(200)]
    notices = {"one": ["a b c d", "c d e f g h"], "two": ["b j", "a c e g i"], "three": ["h i j a b c d e"]}
    phrases = {"a b a": "aba", "b": "b"}
    found = scan_licenses(spark.createDataFrame(docs, "doc_id bigint, text string"), phrases=phrases, notices=notices, containment=containment)
    assert rows(found) == expected(docs, phrases, notices, containment)


def test_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    assert rows(scan_licenses(docs)) == expected([(r.doc_id, r.text) for r in docs.collect()])
