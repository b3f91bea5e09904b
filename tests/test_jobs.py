"""Jobs as a whole: what they publish, what a failure leaves behind, and what readers see meanwhile."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starling import jobs
from starling.model import RAW_COLUMNS
from starling.plans import analyses as A
from starling.plans.warehouse import UnresolvedKeysError
from starling.sinks import versions as V
from starling.sources.tables import read_raw_sales
from tests.fixtures import raw_frame, raw_row


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture()
def small(data_dir):
    return f"{data_dir}/sf0.001"


def test_a_result_outlives_the_next_run(spark, small):
    first = jobs.raw_extract_load(spark, small)
    root = jobs._export_root(spark, small, "raw")
    before = V.latest(spark, root)
    jobs.raw_extract_load(spark, small)
    after = V.latest(spark, root)
    assert after.number == before.number + 1 and after.runs != before.runs
    assert first.count() == first.count() > 0


def test_lookup_and_audit_read_without_publishing(spark, small):
    jobs.export_row_audit(spark, small)
    numbers = lambda: [V.latest(spark, jobs._export_root(spark, small, t)).number for t in ("wide_column", "columnar", "graph")]
    before = numbers()
    assert {r.report for r in jobs.export_record_lookup(spark, small).collect()} and jobs.export_row_audit(spark, small).count() == 30
    assert numbers() == before
    jobs.wide_column_report_export(spark, small)
    assert numbers()[0] == before[0] + 1


def test_extracts_without_a_date_fail_the_warehouse(spark, small, scratch_dir):
    clean = spark.read.parquet(f"{small}/clean_extract_files.parquet")
    clean.write.parquet(f"{scratch_dir}/good/sale_extract_files.parquet")
    built = {r.table_name: r.row_count for r in jobs.extract_to_warehouse(spark, f"{scratch_dir}/good").collect()}
    assert built["fact_sales"] == jobs.raw_extract_load(spark, f"{scratch_dir}/good").count() > 0
    # A made-up file with two records without a date.
    names = [name for name, _ in RAW_COLUMNS]
    content = ",".join(names) + "\n" + 2 * ("7" + "," * (len(names) - 1) + "\n")
    more = spark.createDataFrame([("undated.csv", dt.datetime(2030, 1, 1), content)], clean.schema)
    clean.unionByName(more).write.parquet(f"{scratch_dir}/bad/sale_extract_files.parquet")
    with pytest.raises(UnresolvedKeysError) as error:
        jobs.extract_to_warehouse(spark, f"{scratch_dir}/bad")
    assert error.value.unresolved_rows == 2


def test_incremental_loads_add_every_fact_once(spark, small, scratch_dir):
    raw = read_raw_sales(spark, small)
    first = raw.agg(F.min_by("src_file", F.struct("loaded_at", "src_file"))).first()[0]
    whole = rows(jobs.incremental_load(spark, raw, f"{scratch_dir}/once"))
    steps = f"{scratch_dir}/steps"
    jobs.incremental_load(spark, raw.where(F.col("src_file") == first), steps)
    assert rows(jobs.incremental_load(spark, raw, steps)) == whole
    assert rows(jobs.incremental_load(spark, raw, steps)) == whole and len(whole) == raw.count()


def test_overlapping_runs_cannot_both_follow_one_version(spark, scratch_dir):
    seen = V.latest(spark, scratch_dir)
    V.commit(spark, scratch_dir, ("a",), seen.number)
    with pytest.raises(V.PublishConflict):
        V.commit(spark, scratch_dir, ("b",), seen.number)
    assert V.latest(spark, scratch_dir) == V.Version(1, ("a",))


def test_approximate_count_tells_nulls_in_different_columns_apart(spark):
    # Made-up customers that differ only in which of two columns holds the name.
    made = [raw_row(customer_country="FR", **{c: f"n{i}"}) for i in range(200) for c in ("customer_first_name", "customer_last_name")]
    found = A.approx_customers_by_country(raw_frame(spark, made)).collect()
    assert len(found) == 1 and abs(found[0].approx_customer_count - 400) <= 20


def test_identity_groups_follow_chains_of_ids_and_emails(spark, small):
    dim = jobs.dim_customer(spark, small)
    members = [(r.customer_key, r.customer_id, (r.customer_email or "")) for r in dim.collect()]
    person = {k: k for k, _, _ in members}
    changed = True
    while changed:
        changed = False
        for group in (lambda m: m[1], lambda m: "".join(c.lower() if c.isascii() else c for c in m[2]) or None):
            smallest = {}
            for m in members:
                if group(m) is not None:
                    smallest[group(m)] = min(person[m[0]], smallest.get(group(m), person[m[0]]))
            for m in members:
                if group(m) is not None and smallest[group(m)] < person[m[0]]:
                    person[m[0]], changed = smallest[group(m)], True
    sizes = Counter(person.values())
    found = jobs.customer_identity_groups(spark, small)
    assert found.columns == ["customer_key", "person_key", "member_count"]
    assert rows(found) == sorted(((k, p, sizes[p]) for k, p in person.items()), key=repr)


def test_folder_of_extracts_to_reports(spark, scratch_dir):
    # Made-up extracts: two sales in one file, none in the other.
    names = [name for name, _ in RAW_COLUMNS]
    record = lambda **v: ",".join(v.get(n, "") for n in names) + "\n"
    good = record(id="1", sale_date="3/7/2022", sale_total_price="2.50") + record(id="2", sale_date="3/8/2022", sale_total_price="1")
    folder = f"{scratch_dir}/in"
    os.makedirs(folder)
    for name, text in (("a.csv", ",".join(names) + "\n" + good), ("b.csv", ",".join(names) + "\n")):
        with open(f"{folder}/{name}", "w") as f:
            f.write(text)
    found = {r.table_name: (r.row_count, r.total_revenue) for r in jobs.folder_to_reports(spark, folder, f"{scratch_dir}/out").collect()}
    assert len(found) == 14 and found["fact_sales"] == found["pet_sales_raw"] == (2, Decimal("3.50")) and found["dim_date"] == (2, None)
    assert {v[1] for v in found.values()} == {None, Decimal("3.50")}
    with open(f"{folder}/c.csv", "w") as f:
        f.write("any header\n" + record(id="x") + record(id="3"))
    version = V.latest(spark, f"{scratch_dir}/out")
    with pytest.raises(jobs.UnloadableExtractsError) as error:
        jobs.folder_to_reports(spark, folder, f"{scratch_dir}/out")
    assert error.value.records == 2 and V.latest(spark, f"{scratch_dir}/out") == version
