"""Archives: round trips, revisits, partial reads."""

import base64
import gzip
import hashlib

import pytest

from starling.llm import archives as W
from starling.llm.storage import open_file

PAGES = [
    (3, "http://a.example/1", "<p>same</p>"),
    (1, "http://a.example/2", "<p>same</p>"),
    (2, None, "<p>same</p>"),
    (-7, "http://a.example/ü?x=1\r\nX: y", None),
    (8, "http://a.example/3", ""),
    (9, "http://a.example/4", "é" * 100_000),
    (10, "http://a.example/5", "line\r\n\r\nline\r\n\r\n"),
    (10, "http://a.example/5", "line\r\n\r\nline\r\n\r\n"),
]


def expected(pages, least=0):
    first, out = {}, []
    for page, _, html in pages:
        data = (html or "").encode()
        first[data] = min(page, first.get(data, page))
    for page, _, html in pages:
        data = (html or "").encode()
        again = len(data) >= least and first[data] != page
        name = base64.b32encode(hashlib.sha1(data).digest()).decode()
        out.append((page, "revisit" if again else "response", first[data] if again else None, len(data), name))
    return sorted(out, key=repr)


def rows(df):
    kept = df.select("page_id", "record_type", "refers_to", "payload_bytes", "payload_digest")
    return sorted(map(tuple, kept.collect()), key=repr)


@pytest.mark.parametrize("least", [0, 1, 12])
def test_round_trip(spark, least):
    pages = spark.createDataFrame(PAGES, "page_id bigint, url string, html string").selectExpr("*", "1 as payload", "2 as length")
    index = W.write_archives(pages, least_bytes=least)
    assert rows(W.read_records(index)) == expected(PAGES, least)
    assert W.read_records(index.limit(0)).count() == 0


def test_payloads_and_chosen_records(spark):
    pages = spark.createDataFrame(PAGES, "page_id bigint, url string, html string")
    index = W.write_archives(pages)
    found = {r.page_id: r for r in W.read_records(index.where("page_id in (1, 3, 9)")).collect()}
    assert set(found) == {1, 3, 9}
    assert bytes(found[9].payload).decode() == "é" * 100_000 and bytes(found[1].payload) == b"<p>same</p>"
    assert found[3].payload is None and found[3].refers_to == 1


def test_files_are_ordinary_gzip_and_ranges_join(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.001/pages.parquet")
    index = W.write_archives(pages)
    address = index.first().address
    with open_file(address) as f:
        text = gzip.decompress(f.read())
    assert text.startswith(b"WARC/1.1\r\n") and text.count(b"WARC-Record-ID") == index.where(index.address == address).count()
    assert W.coalesced_ranges(index).count() == index.select("address").distinct().count()
    assert W.coalesced_ranges(index, gap_bytes=-1).count() == index.count()
    assert rows(W.read_records(index)) == expected([(r.page_id, r.url, r.html) for r in pages.collect()])


def test_pages_without_an_id_are_archived(spark):
    pages = [(None, "u", "x"), (4, "v", "x"), (None, "b", "y"), (None, "a", "y"), (None, "a", "y"), (None, None, "z"), (5, "w", "only")]
    index = W.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"))
    assert sorted(((r.page_id, r.url) for r in index.collect()), key=repr) == sorted(((p, u) for p, u, _ in pages), key=repr)
    found = [(r.page_id, r.url, r.record_type, r.refers_to, r.payload and bytes(r.payload)) for r in W.read_records(index).collect()]
    want = [(None, "u", "revisit", 4, None), (4, "v", "response", None, b"x"), (None, "b", "revisit", None, None)]
    want += [(None, "a", "response", None, b"y")] * 2 + [(None, "", "response", None, b"z"), (5, "w", "response", None, b"only")]
    assert sorted(found, key=repr) == sorted(want, key=repr)
    # A revisit names the record it repeats, also where that page has no id.
    records = {}
    for r in index.where("url in ('a', 'b')").collect():
        with open_file(r.address) as f:
            records[r.url] = W.parse_record(f.read_at(r.length, r.offset))[0]
    assert records["b"]["warc-refers-to"] == records["a"]["warc-record-id"] != records["b"]["warc-record-id"]
