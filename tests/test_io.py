"""Round trips through CSV files, JDBC (embedded Derby) and batched client delivery."""

import datetime as dt
import glob
import json
import os
from decimal import Decimal

from starling import jobs
from starling.model import RAW_COLUMNS
from starling.session import ensure_checkpoint_dir
from starling.sinks.jdbc import write_jdbc
from starling.sources.files import read_extract_csv
from starling.sources.jdbc import read_jdbc

HEADER = ",".join(name for name, _ in RAW_COLUMNS)


def test_csv_load_keeps_empty_string_and_null(spark, scratch_dir):
    values = {name: "" for name, _ in RAW_COLUMNS}
    values.update(id="7", customer_first_name='""', customer_last_name='"two\nlines"', sale_date="3/7/2022", product_price="1.50")
    record = ",".join(values[name] for name, _ in RAW_COLUMNS)
    path = os.path.join(scratch_dir, "extract.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(HEADER + "\n" + record + "\n")
    row = read_extract_csv(spark, path).collect()[0]
    assert row.id == 7 and row.customer_first_name == "" and row.customer_last_name == "two\nlines"
    assert row.customer_email is None and row.sale_date == dt.date(2022, 3, 7) and row.product_price == Decimal("1.50")
    assert row.src_file == "extract.csv"


def test_jdbc_round_trip(spark):
    url = "jdbc:derby:memory:starling;create=true"
    df = spark.createDataFrame(
        [(1, Decimal("1.25"), "a", dt.date(2021, 1, 2)), (2, None, None, None)], "k int, amount decimal(12,2), s string, d date"
    )
    write_jdbc(df, url, "T1", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    write_jdbc(df.where("k = 1"), url, "T1", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    back = read_jdbc(spark, url, "T1", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}).collect()
    assert [tuple(r) for r in back] == [(1, Decimal("1.25"), "a", dt.date(2021, 1, 2))]


class FileClient:
    """A stand-in store client that appends each batch as one JSON line."""

    def __init__(self, folder):
        self.path = os.path.join(folder, f"{os.getpid()}-{id(self)}.jsonl")

    def write(self, batch):
        with open(self.path, "a", encoding="utf-8") as fh:
            fh.write(json.dumps(batch) + "\n")

    def close(self):
        pass


class ReportClient(FileClient):
    """A stand-in store client without earlier records to remove."""

    def clear(self, report):
        pass


def test_all_stores_are_sent_one_written_copy(spark, data_dir, scratch_dir):
    folders = [os.path.join(scratch_dir, name) for name in "abc"]
    for folder in folders:
        os.mkdir(folder)
    source, staged = f"{data_dir}/sf0.001", f"{ensure_checkpoint_dir(spark).removeprefix('file:')}/starling-stage"
    jobs.send_reports(spark, source, {"a": lambda: ReportClient(folders[0])})
    written = set(os.listdir(staged))
    jobs.send_reports(spark, source, {name: lambda f=folder: ReportClient(f) for name, folder in zip("bc", folders[1:], strict=True)})
    assert set(os.listdir(staged)) == written
    held = [sorted((r["report"], r["record_id"], r["payload"]) for f in glob.glob(f"{folder}/*") for line in open(f, encoding="utf-8") for r in json.loads(line)) for folder in folders]
    assert held[0] and held[0] == held[1] == held[2]
