"""Web pages as WARC archives with an index that is written before anything is read.

Each record is a gzip member of its own, so one byte range gives one record.
The index has a row per record: file, offset, length, URL and payload digest.
Readers choose records in the index, join neighbouring byte ranges into long
sequential reads, and never open files that hold nothing they want.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.llm.storage import create, new_folder, open_file
from starling.session import stage

# Smallest payload, in bytes, for which a repeated payload becomes a revisit record.
LEAST_REVISIT_BYTES = 0
# Neighbouring records are fetched in one read of up to this size, with gaps of up to GAP_BYTES.
READ_BYTES = 4 << 20
GAP_BYTES = 64 << 10

WARC_DATE = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id bigint, address string, offset bigint, length bigint, url string, payload_digest string"
# The upper half of the record ids of pages with an id; the lower half is the page's id.
_RECORD_SPACE = uuid.uuid5(uuid.NAMESPACE_URL, "starling:page").int >> 64 << 64


def record_id(page_id: int | None, url: str | None, payload_digest: str) -> str:
    """The record id of a page; one without an id of its own is named by its URL and payload."""
    if page_id is None:
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'starling:page:{payload_digest}:{url or ""}')}>"
    return f"<urn:uuid:{uuid.UUID(int=_RECORD_SPACE | page_id % (1 << 64))}>"


def page_of(record: str) -> int | None:
    """The page behind a record id made by :func:`record_id`; null if the page has no id."""
    whole = uuid.UUID(record.strip("<>").removeprefix("urn:uuid:")).int
    if whole >> 64 << 64 != _RECORD_SPACE:
        return None
    low = whole % (1 << 64)
    return low - (1 << 64) if low >> 63 else low


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(record: str, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One record with the given id, compressed; ``refers_to`` is the id of the record it repeats. A revisit keeps the HTTP header but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    uri = (url or "").replace("\r", "%0D").replace("\n", "%0A")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {record}",
        f"WARC-Date: {WARC_DATE}",
        f"WARC-Target-URI: {uri}",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        "Content-Type: application/http;msgtype=response",
    ]
    if revisit:
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {refers_to}"]
    head.append(f"Content-Length: {len(block)}")
    press = zlib.compressobj(4, zlib.DEFLATED, 31)
    return press.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + press.flush()


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC header, HTTP header and payload of one compressed record; fails if the record is damaged."""
    raw = zlib.decompress(data, 31)
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = _fields(head)
    length = int(fields["content-length"])
    if rest[length:] != b"\r\n\r\n":
        raise ValueError(f"record {fields.get('warc-record-id')} does not end where its header says")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    return fields, _fields(http), payload


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in head.decode().split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, value in pairs}


def write_archives(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", text_column: str = "html", least_bytes: int = LEAST_REVISIT_BYTES
) -> DataFrame:
    """Write a record per page and return the index with the columns of :data:`INDEX`.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the smallest id is a response and the others are revisits of it. Pages
    with a null id come after all others, by URL, and keep their null id in the
    index. A null payload is empty, and a null URL is written as an empty one.
    A page that appears twice gets two records; if it is the first, both are
    responses. Other columns are not read.
    """
    spark = pages.sparkSession
    folder = new_folder(spark, "archives")
    rows = pages.select(
        F.col(id_column).cast("bigint").alias("page_id"),
        F.col(url_column).alias("url"),
        F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("payload"),
    )
    key = F.sha1("payload")
    # Only repeated payloads are kept, one row each, so this side stays small and no group of copies is gathered.
    repeated = (
        rows.where(F.length("payload") >= least_bytes)
        .groupBy(key.alias("_key"))
        .agg(F.min("page_id").alias("_first"), F.min(F.coalesce("url", F.lit(""))).alias("_first_url"), F.count(F.lit(1)).alias("_copies"))
        .where("_copies > 1")
    )
    known = rows.withColumn("_key", F.when(F.length("payload") >= least_bytes, key)).join(repeated, "_key", "left")

    def write(batches):
        address = out = None
        at = 0
        for batch in batches:
            index = []
            for row in batch.to_pylist():
                if out is None:
                    address, out = create(folder, ".warc.gz")
                name = digest(row["payload"])
                own = record_id(row["page_id"], row["url"], name)
                # The URL only names the first page if no page with this payload has an id.
                first = record_id(row["_first"], row["_first_url"], name) if row["_copies"] else own
                record = warc_record(own, row["url"], row["payload"], first if first != own else None)
                out.write(record)
                index.append((row["page_id"], address, at, len(record), row["url"], name))
                at += len(record)
            names = ["page_id", "address", "offset", "length", "url", "payload_digest"]
            types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
            columns = zip(*index, strict=True) if index else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)
        if out:
            out.close()

    return stage(known.select("page_id", "url", "payload", "_first", "_first_url", "_copies").mapInArrow(write, INDEX), "archive-index")


def coalesced_ranges(index: DataFrame, read_bytes: int = READ_BYTES, gap_bytes: int = GAP_BYTES) -> DataFrame:
    """Join the chosen records' byte ranges into reads of ``address, start, stop, records``.

    Each file is cut into stretches of ``read_bytes``; the records that start
    in one stretch are fetched together, but a gap wider than ``gap_bytes``
    between chosen records starts a new read.
    """
    stretch = F.floor(F.col("offset") / read_bytes)
    order = Window.partitionBy("address", "_stretch").orderBy("offset")
    gap = F.col("offset") - F.lag(F.col("offset") + F.col("length")).over(order) > gap_bytes
    marked = index.select("address", "offset", "length").withColumn("_stretch", stretch).withColumn("_new", F.coalesce(gap, F.lit(False)).cast("int"))
    numbered = marked.withColumn("_read", F.sum("_new").over(order))
    return numbered.groupBy("address", "_stretch", "_read").agg(
        F.min("offset").alias("start"),
        F.max(F.col("offset") + F.col("length")).alias("stop"),
        F.array_sort(F.collect_list(F.struct("offset", "length"))).alias("records"),
    )


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the records of ``index`` and return what the archives hold of each.

    Columns: ``page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload``;
    size and digest are those of the full payload, also for a revisit, whose
    own payload is null. A revisit of a page without an id has a null ``refers_to``. A response whose payload does not match its digest
    fails the job.
    """
    schema = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                with open_file(row["address"]) as file:
                    data = file.read_at(row["stop"] - row["start"], row["start"])
                found = _parsed(data, row["start"], row["records"])
                yield pa.RecordBatch.from_pylist(list(found), schema=arrow)

    arrow = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
        + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
    )
    return coalesced_ranges(index).select("address", "start", "stop", "records").mapInArrow(read, schema)


def _parsed(data: bytes, start: int, records: list[dict]) -> Iterator[dict]:
    for r in records:
        warc, http, payload = parse_record(data[r["offset"] - start : r["offset"] - start + r["length"]])
        named = warc["warc-payload-digest"].removeprefix("sha1:")
        response = warc["warc-type"] == "response"
        if response and digest(payload) != named:
            raise ValueError(f"the payload of {warc['warc-record-id']} does not match its digest")
        yield {
            "page_id": page_of(warc["warc-record-id"]),
            "url": warc["warc-target-uri"],
            "record_type": warc["warc-type"],
            "refers_to": None if response else page_of(warc["warc-refers-to"]),
            "payload_bytes": int(http["content-length"]),
            "payload_digest": named,
            "payload": payload if response else None,
        }
