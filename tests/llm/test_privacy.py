"""Personal data against plain patterns, and revealing words against counts. All personal data here is made up."""

import hashlib
import math
import random
import re
from collections import Counter

from starling.llm import privacy as P

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def plain(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    tests = [
        (EMAIL, lambda m: True),
        (IP, lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        (CARD, lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (PHONE, lambda m: 8 <= len(digits(m)) <= 15),
    ]
    return [(k, *m.span()) for k, (pattern, ok) in enumerate(tests) for m in pattern.finditer(text) if ok(m)]


def test_values_equal_plain_patterns():
    rng = random.Random(3)
    pieces = ["a", "Z9", "@", ".", "..", "-", "+", " ", "(", ")", "1", "25", "255", "256", "0004", "é", "_%", "x@y.z", "4111 1111-1111 1111", "+49 (30) 12.34-56", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(25)))
        assert P.personal_data(text) == plain(text), text


def test_long_runs_take_linear_time():
    for unit in ("a", "1", "1.", "1 ", "+1(", "@", "a@", "a@b."):
        P.personal_data(unit * 300_000)


def revealed(with_both, documents, with_value, n):
    """The kind of a word by its counts, with one more text that holds the value by chance."""
    chance = with_value / n
    likely = (with_both + chance) / (documents + 1)
    if 1 - math.log(likely) / math.log(chance) < P.LEAST_SHARE:
        return None
    return P.KINDS.index("removed") if likely >= 2**-P.REMOVE else P.KINDS.index("general") if likely >= 2**-P.GENERALISE else None


def test_values_of_a_single_text_are_judged(spark):
    common = "the old house by the river was sold in spring".split()
    docs = [(i, f"{' '.join(common)} Name{i} person{i}@mail.example +49 30 {100000 + i} {common[i % 9]}") for i in range(300)]
    # Copies of one text are no more evidence than the text itself.
    docs += [(1000 + i, "the river Copyname copied@mail.example") for i in range(3)]
    rows = {r.doc_id: r.spans for r in P.find_personal_data(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()}
    for doc_id, text in docs:
        words = [(s.kind, text[s.start : s.end]) for s in rows[doc_id] if s.kind >= 4]
        assert words == [(P.KINDS.index("general"), "Copyname" if doc_id >= 1000 else f"Name{doc_id}")]


def test_marks_stay_while_the_corpus_grows(spark):
    docs = [(i, f"the house by the river pair{i // 2} crowd{i // 6} own{i} p{i}@mail.example") for i in range(60)]
    docs += [(100 + i, "Zoe Zimmer lives here zoe@mail.example " + "and so on " * i) for i in range(6)]
    more = [(1000 + i, f"unrelated text number{i} of the house by the river") for i in range(20_000)]
    marks = []
    for rows in (docs, docs + more):
        found = P.find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string")).where("doc_id < 1000").collect()
        marks.append({r.doc_id: [(s.kind, dict(docs)[r.doc_id][s.start : s.end]) for s in r.spans if s.kind >= 4] for r in found})
    assert marks[0] == marks[1]
    assert marks[0][7] == [(P.KINDS.index("general"), "own7")]
    assert [w for k, w in marks[0][100] if k == P.KINDS.index("removed")] == ["Zoe", "Zimmer", "lives", "here"]


def test_report_and_revealing_words(spark):
    rng = random.Random(4)
    common = [f"w{i}" for i in range(300)]
    docs = []
    for i in range(400):
        words = rng.sample(common, 40)
        if i < 5:
            words[7:7] = ["Zanzibar", "ann@mail.example"]
        if i % 2 == 0:
            words.append("half")
        docs.append((i, f"é {' '.join(words)}"))
    docs += [(1000, "once bob@mail.example secretword"), (1001, None), (1002, ""), (None, "+49 30 123456"), (1003, "Zanzibar alone"), (1003, "Zanzibar alone")]
    table = spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "1 as id", "2 as spans", "3 as code")
    found = P.find_personal_data(table)
    rows = {(r.doc_id, tuple(map(tuple, r.spans))) for r in found.collect()}
    # The value is in 5 documents, the word in these and in 2 more.
    kind = revealed(5, 7, 5, len(docs))
    for doc_id, text in docs:
        want = plain(text or "")
        if doc_id is not None and doc_id < 5:
            at = text.index("Zanzibar")
            want.append((kind, at, at + 8))
        if doc_id == 1000:
            want += [(revealed(1, 1, 1, len(docs)), text.index(w), text.index(w) + len(w)) for w in ("once", "secretword")]
        assert (doc_id, tuple(want)) in rows
    assert found.count() == len(docs)
    report = {r.doc_id: r for r in P.privacy_report(found).collect()}
    base = ",".join(f"{P.KINDS[k]}:{a}:{b}" for k, a, b in plain(docs[0][1]))
    assert report[0].base_sha256 == hashlib.sha256(base.encode()).hexdigest() and report[0].spans.startswith(base + ",")
    assert (report[0].n_email, report[0].n_ip, report[None].n_phone) == (1, 0, 1) and report[1002].spans == ""
    clean = P.sanitise(docs[0][1], [r for r in found.where("doc_id = 0").first().spans])
    assert "Zanzibar" not in clean and "[email]" in clean and "@" not in clean


def test_word_counts(spark):
    docs = [("A a b",), ("b c c",), (None,), ("é",), ("",)]
    counts = Counter(r.documents for r in P.word_counts(spark.createDataFrame(docs, "text string")).collect())
    assert counts == {1: 3, 2: 1}
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert P.find_personal_data(empty).count() == 0
