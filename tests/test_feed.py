"""The warehouse feed against a plain file-by-file load, with stops at every point of a batch."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starling.model import RAW_NAMES
from starling.sinks import versions as V
from starling.streaming import feed as W

HEADER = ",".join(RAW_NAMES)


def record(**values):
    return ",".join(str({"id": 1, "sale_date": "3/7/2022", **values}.get(name, "")) for name in RAW_NAMES)


def csv(*records):
    return "\n".join([HEADER, *records]) + "\n"


def made_up_files():
    """Made-up extract files in steps of arrival: good, bad, without dates, empty, and names that come again."""
    day = lambda d: dt.datetime(2022, 1, d)
    ann, bo = dict(sale_customer_id=1, customer_first_name="Ann"), dict(sale_customer_id=2, customer_first_name="Bo")
    return [
        [("a", "f1", day(2), csv(record(**ann), record(**ann))), ("b", "f0", day(2), csv(record(id="N/A")))],
        [("a", "f1", day(3), csv(record(**bo))), ("a", "f2", day(3), csv(record(sale_date=""))), ("b", "f3", day(4), csv())],
        [("b", "f2", day(5), csv(record(**bo, sale_date="3/8/2022"), record(**ann))), ("a", "f2", day(5), csv(record(**bo, id=7))), ("a", "f0", day(6), csv(record(id=8)))],
    ]


def expected(steps):
    out, names = [], set()
    files = sorted((f for step in steps for f in step), key=lambda f: (f[2], f[1], f[0]))
    added, seen, sales = [], set(), 0
    for source, name, at, content in files:
        records = content.splitlines()[1:]
        if name in names:
            outcome = "repeated"
        elif any("N/A" in r for r in records):
            outcome = "rejected"
        elif any("/2022" not in r for r in records):
            outcome = "failed"
        else:
            outcome = "loaded"
            names.add(name)
            customers = {r.split(",")[RAW_NAMES.index("customer_first_name")] for r in records} - seen
            seen |= customers
            keys = (sales + 1, sales + len(records)) if records else (None, None)
            sales += len(records)
            added = [len(records), *keys, len(customers)]
        out.append((source, name, at, outcome, *(added if outcome == "loaded" else [0, None, None, 0])))
    return sorted(out, key=repr)


def run(spark, folder, steps, per_batch=None):
    for i, files in enumerate(steps):
        spark.createDataFrame(files, W.FILE_DDL).coalesce(1).write.parquet(f"{folder}/landing/{i}")
        finish(spark, folder, per_batch)
    return sorted(map(tuple, W.feed_journal(spark, f"{folder}/warehouse").select("source", "file_name", "received_at", "outcome", "fact_rows", "first_sales_key", "last_sales_key", "new_customers").collect()), key=repr)


def finish(spark, folder, per_batch=None):
    """Start the feed until it has taken in all files; every failure is a stop by force."""
    while True:
        query = W.start_warehouse_feed(W.read_file_stream(spark, f"{folder}/landing/*", per_batch), f"{folder}/warehouse", f"{folder}/progress")
        try:
            query.awaitTermination()
            return
        except Exception as error:
            if "stopped by the test" not in str(error):
                raise


@pytest.mark.parametrize("after", [False, True])
def test_stops_neither_skip_nor_repeat_a_file(spark, scratch_dir, monkeypatch, after):
    commit, stopped = V.commit, set()

    def stopping(spark, root, runs, number):
        """Publish, but fail once at every version, before or after it is written."""
        fresh = number not in stopped
        stopped.add(number)
        if after or not fresh:
            version = commit(spark, root, runs, number)
        if fresh:
            raise RuntimeError("stopped by the test")
        return version

    monkeypatch.setattr(W, "commit", stopping)
    steps = made_up_files()
    assert run(spark, scratch_dir, steps) == expected(steps)
    assert len(stopped) == 3
    facts = W.fed_facts(spark, f"{scratch_dir}/warehouse")
    assert facts.count() == facts.agg(F.max("sales_key")).first()[0] == 4
    monkeypatch.setattr(W, "commit", commit)
    # Files that come again as a new stream are all known by name, or faulty as before.
    again = W.start_warehouse_feed(W.read_file_stream(spark, f"{scratch_dir}/landing/*"), f"{scratch_dir}/warehouse", f"{scratch_dir}/other")
    again.awaitTermination()
    assert W.fed_facts(spark, f"{scratch_dir}/warehouse").count() == 4
    assert W.feed_journal(spark, f"{scratch_dir}/warehouse").count() == 16
