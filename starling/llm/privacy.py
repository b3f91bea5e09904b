"""Personal data and the words that give it away.

Emails, IP addresses, card and phone numbers are found by their form. A reader
may still recognise a person by words that hardly occur without them. So the
corpus itself tells how much a word reveals about each value found: the bits of
information that someone who has read the word still lacks to know the value.
None are missing if the word occurs only where the value does, and many for
everyday words. In documents that hold the value, words that leave fewer bits
than one threshold are to be removed, those that leave fewer than a higher one
to be replaced by something more general. Documents that hold neither the word
nor the value change nothing, so marks stay as they are while a corpus grows.

A value that much of the corpus holds can be guessed without any word. So a
word only counts if it brings most of the information that the value carries:
their pointwise mutual information, as a share of the value's own information.

Most values stand in one text only, where chance alone brings rare words
together with them. So how often a word comes with the value is estimated with
a pseudo-count: the fewer texts hold both, the closer the estimate stays to
what chance would give. No value is too rare to be judged.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.text import find_words, text_blocks
from starling.session import stage

KINDS = ("email", "ip", "card", "phone", "removed", "general")
# Bits that a word may leave open at most: the value is then right in four of five and in two of five cases.
REMOVE, GENERALISE = 0.33, 1.33
# Share of a value's information that a word must bring at least.
LEAST_SHARE = 0.5
# Texts with a word, added to those counted, that hold a value no more often than any text does.
PRIOR_TEXTS = 1.0

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile(r"[^0-9]+")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; a name reaches back from its @ as far as its letters go."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            done = found.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def addresses(text: str) -> Iterator[tuple[int, int]]:
    """Groups of four dotted numbers, taken from the left of each dotted row, that are at most 255 each."""
    for row in DOTTED.finditer(text):
        parts, at = row[0].split("."), row.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i : i + 4]
            size = sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
                yield at, at + size
            at += size + 1


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def cards(text: str) -> Iterator[tuple[int, int]]:
    for found in CARD.finditer(text):
        digits = DIGITS.sub("", found[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            yield found.span()


def phones(text: str) -> Iterator[tuple[int, int]]:
    for found in PHONE.finditer(text):
        if 8 <= len(DIGITS.sub("", found[0])) <= 15:
            yield found.span()


def personal_data(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of all values found by their form, by kind and start; kinds are places in :data:`KINDS`."""
    return [(kind, *span) for kind, find in enumerate((emails, addresses, cards, phones)) for span in find(text)]


def _value(kind: int, text: str) -> int:
    """A number that stands for a value, however it is written."""
    plain = text.lower() if kind < 2 else DIGITS.sub("", text)
    data = f"{kind}:{plain}".encode()
    return zlib.crc32(data) << 31 | zlib.adler32(data) >> 1


SPANS = "array<struct<kind:int,start:int,end:int>>"
_SPAN = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
# Bytes without which a text holds no personal data.
_SIGNS = np.isin(np.arange(256), list(b"@+0123456789"))


def _found(texts: DataFrame) -> DataFrame:
    """Per row: the spans found by form, the values they stand for and, only where there are any, all words with their places."""

    def find(batches):
        for batch in batches:
            spans, values, words, starts, ends = [], [], [], [], []
            column = batch.column("text")
            for block in text_blocks(column):
                signs = np.concatenate([[0], np.cumsum(_SIGNS[block.data])])
                may = np.diff(signs[block.offsets]) > 0
                for i in range(len(block)):
                    text = column[block.first + i].as_py() if may[i] else ""
                    found = personal_data(text)
                    spans.append([{"kind": k, "start": a, "end": b} for k, a, b in found])
                    values.append(sorted({_value(k, text[a:b]) for k, a, b in found}))
                    if found:
                        # Places in bytes become places in characters by counting the bytes that begin one.
                        (own,) = text_blocks(pa.array([text]), 1 << 62)
                        chars = np.concatenate([[0], np.cumsum((own.data & 0xC0) != 0x80)])
                        known = find_words(own)
                        words.append(known.hashes.view(np.int64))
                        starts.append(chars[known.starts].astype(np.int32))
                        ends.append(chars[known.ends].astype(np.int32))
                    else:
                        words.append(None), starts.append(None), ends.append(None)
            columns = [batch.column("id"), batch.column("code"), pa.array(spans, _SPAN), pa.array(values, pa.list_(pa.int64()))]
            columns += [pa.array(words, pa.list_(pa.int64())), pa.array(starts, pa.list_(pa.int32())), pa.array(ends, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "code", "spans", "held", "words", "starts", "ends"])

    kind = texts.schema["id"].dataType.simpleString()
    schema = f"id {kind}, code bigint, spans {SPANS}, held array<bigint>, words array<bigint>, starts array<int>, ends array<int>"
    return texts.mapInArrow(find, schema)


def word_counts(texts: DataFrame) -> DataFrame:
    """In how many documents each word occurs: ``word, documents``. Tasks add up their own counts first."""

    def count(batches):
        waiting = []

        def merged():
            words = np.concatenate([w for w, _ in waiting])
            counts = np.concatenate([c for _, c in waiting])
            order = np.argsort(words)
            words, counts = words[order], counts[order]
            first = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]]))
            return words[first], np.add.reduceat(counts, first)

        def rows():
            words, counts = merged()
            for start in range(0, len(words), 100_000):
                part = slice(start, start + 100_000)
                yield pa.RecordBatch.from_pydict({"word": words[part].view(np.int64), "documents": counts[part]})

        for batch in batches:
            for block in text_blocks(batch.column("text")):
                found = find_words(block)
                if len(found.hashes):
                    text = np.repeat(np.arange(len(block)), np.diff(found.first))
                    order = np.lexsort((text, found.hashes))
                    word, text = found.hashes[order], text[order]
                    new = np.concatenate([[True], (word[1:] != word[:-1]) | (text[1:] != text[:-1])])
                    waiting.append((word[new], np.ones(new.sum(), np.int64)))
            if sum(len(w) for w, _ in waiting) > 4_000_000:
                waiting[:] = [merged()]
                if len(waiting[0][0]) > 2_000_000:
                    yield from rows()
                    waiting.clear()
        if waiting:
            yield from rows()

    counted = texts.select("text").mapInArrow(count, "word bigint, documents bigint")
    return counted.groupBy("word").agg(F.sum("documents").alias("documents"))


def _revealing(found: DataFrame, texts: DataFrame, remove: float, generalise: float, prior_texts: float) -> DataFrame:
    """``code, revealed``: for the texts concerned, the words that give a value away, each with its kind of span."""
    holding = found.where(F.size("held") > 0)
    # Equal texts count as documents, but only once as evidence.
    copies = holding.groupBy("code").agg(F.count(F.lit(1)).alias("copies"))
    once = holding.select("code", "held", F.array_distinct("words").alias("words")).dropDuplicates(["code"]).join(copies, "code")
    values = once.select("code", "copies", F.explode("held").alias("value"))
    # Values of the same texts have the same counts with every word, so they are judged as one, named by these texts.
    alike = values.groupBy("value").agg(F.bit_xor("code").alias("texts"), F.sum("copies").alias("with_value"))
    held = stage(values.join(alike, "value").select("code", "texts", "with_value").distinct(), "held-values")
    both = held.join(once.select("code", "copies", "words"), "code").select("texts", "with_value", "copies", F.explode("words").alias("word"))
    both = both.groupBy("texts", "with_value", "word").agg(F.sum("copies").alias("with_both"), F.count(F.lit(1)).alias("evidence"))
    both = both.join(word_counts(texts), "word")
    chance = F.col("with_value") / F.lit(float(max(found.count(), 2)))
    seen = F.col("evidence") * F.col("documents") / F.col("with_both")
    likely = (F.col("evidence") + prior_texts * chance) / (seen + prior_texts)
    share = F.when(chance < 1, 1 - F.log(likely) / F.log(chance))
    missing = F.when(share >= LEAST_SHARE, -F.log2(likely))
    kind = F.when(missing <= remove, KINDS.index("removed")).when(missing <= generalise, KINDS.index("general"))
    telling = both.select("texts", "word", kind.alias("kind")).where("kind is not null")
    return held.join(telling, "texts").groupBy("code").agg(F.collect_set(F.struct("word", "kind")).alias("revealed"))


def find_personal_data(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    remove: float = REMOVE,
    generalise: float = GENERALISE,
    prior_texts: float = PRIOR_TEXTS,
) -> DataFrame:
    """Per document row: its id and ``spans``, structs of ``kind, start, end`` in characters, by kind and start.

    Kinds are places in :data:`KINDS`. Spans of the last two kinds are words
    that reveal a value of the same document; they never touch a value's own
    span. ``prior_texts`` is the weight of chance against the texts counted.
    A null text is empty, repeated rows give repeated results, an empty table
    gives none, and other columns are not read.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = documents.select(F.col(id_column).alias("id"), text.alias("text"), F.xxhash64(text).alias("code"))
    found = stage(_found(texts), "personal-data")
    revealing = _revealing(found, texts, remove, generalise, prior_texts)

    def add(batches):
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                spans = row["spans"]
                if row["revealed"]:
                    kinds: dict[int, int] = {}
                    for r in row["revealed"]:
                        kinds[r["word"]] = min(r["kind"], kinds.get(r["word"], len(KINDS)))
                    more = [
                        {"kind": kinds[w], "start": a, "end": b}
                        for w, a, b in zip(row["words"], row["starts"], row["ends"], strict=True)
                        if w in kinds and not any(a < s["end"] and s["start"] < b for s in row["spans"])
                    ]
                    spans = spans + sorted(more, key=lambda s: (s["kind"], s["start"]))
                out.append(spans)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(out, _SPAN)], names=["id", "spans"])

    kind = found.schema["id"].dataType.simpleString()
    some = found.where(F.size("held") > 0).join(revealing, "code", "left").mapInArrow(add, f"id {kind}, spans {SPANS}")
    return some.unionByName(found.where(F.size("held") == 0).select("id", "spans")).withColumnRenamed("id", id_column)


def sanitise(text: str, spans: list) -> str:
    """The text with values replaced by their kind, revealing words removed, and less revealing ones generalised."""
    out, at = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], s["kind"])):
        if span["start"] < at:
            at = max(at, span["end"])
            continue
        word, kind = text[span["start"] : span["end"]], KINDS[span["kind"]]
        general = "[number]" if word.isdigit() else "[name]" if word[:1].isupper() else "[word]"
        out += [text[at : span["start"]], {"removed": "", "general": general}.get(kind, f"[{kind}]")]
        at = span["end"]
    return "".join([*out, text[at:]])


def privacy_report(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """One digest row per document: how many values of each kind, a digest of their spans, and all spans as text."""
    names = F.array(*map(F.lit, KINDS))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"] < 4)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        id_column,
        *[count(i).alias(f"n_{name}") for i, name in enumerate(KINDS[:4])],
        F.sha2(written(base).cast("binary"), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )
