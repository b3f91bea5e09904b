"""Stream jobs over made-up sales that land in steps."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starling.model import raw_ddl
from starling.streaming import resends as R
from starling.streaming import sales as S
from starling.streaming.recovery import run_with_stop
from tests.fixtures import raw_frame, raw_row


def sale(day, store, quantity, product=1, **more):
    return raw_row(sale_date=day, store_name=store, sale_quantity=quantity, sale_product_id=product, **more)


def run(spark, folder, steps, start):
    for i, rows in enumerate(steps):
        raw_frame(spark, rows).write.parquet(f"{folder}/landing/{i}")
        start(S.read_raw_sales_stream(spark, f"{folder}/landing/*", raw_ddl()), f"{folder}/results", f"{folder}/state").awaitTermination()
    return spark.read.parquet(f"{folder}/results")


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Europe/Berlin"])
def test_closed_store_days_are_exact_in_any_time_zone(spark, scratch_dir, zone):
    day = dt.date
    steps = [
        [sale(day(2022, 3, 7), " North ", 2), sale(day(2022, 3, 7), "North", 3), sale(day(2022, 3, 7), "North", 1, store_phone="1"), sale(day(2022, 3, 13), "South", 5)],
        [sale(day(2022, 3, 7), "North", 4), sale(day(2022, 3, 30), "South", 1)],
        # The first row is past the limit: its day has been closed by the row of 30 March.
        [sale(day(2022, 3, 7), "North", 100), sale(day(2022, 5, 1), "South", 1)],
    ]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = run(spark, scratch_dir, steps, S.start_store_daily_sales)
        rows = sorted((str(r.sale_date), r.store_name, r.store_phone or "", r.sales_count, r.units_sold) for r in found.collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert rows == [("2022-03-07", "North", "", 3, 9), ("2022-03-07", "North", "1", 1, 1), ("2022-03-13", "South", "", 1, 5), ("2022-03-30", "South", "", 1, 1)]


def test_a_batch_writes_only_products_it_changed(spark, scratch_dir):
    day = dt.date(2022, 1, 1)
    steps = [[sale(day, "N", 1, p) for p in (1, 2, None)], [sale(day, "N", 5, 2)]]
    changes = run(spark, scratch_dir, steps, S.start_product_sales)
    assert changes.count() == 4
    totals = {r.sale_product_id: (r.units_sold, r.sales_count) for r in S.current_totals(changes, ["sale_product_id"]).collect()}
    assert totals == {1: (1, 1), 2: (6, 2), None: (1, 1)}
    assert changes.where(F.col("batch") == changes.agg(F.max("batch")).first()[0]).count() == 1


def file_of(number, *rows):
    return [dict(r, src_file=f"f{number}.csv", loaded_at=dt.datetime(2022, 1, number)) for r in rows]


def test_lines_sent_again_are_dropped_once_and_for_all(spark, scratch_dir):
    day = dt.date(2022, 1, 1)
    a, b, c, d = sale(day, "N", 1), sale(day, "N", 1, store_phone=""), sale(None, None, None, None), sale(day, "n", 1)
    steps = [file_of(1, a, a, b) + file_of(2, a, c), file_of(3, a, b, c, d, d), file_of(4, d, a)]
    for i, rows in enumerate(steps):
        raw_frame(spark, rows).write.parquet(f"{scratch_dir}/landing/{i}")
        rows = S.read_raw_sales_stream(spark, f"{scratch_dir}/landing/*", raw_ddl())
        R.start_sales_without_resends(rows, f"{scratch_dir}/table", f"{scratch_dir}/state").awaitTermination()
    found = R.sales_without_resends(spark, f"{scratch_dir}/table")
    assert found.columns == raw_frame(spark, []).columns
    assert sorted(r.src_file for r in found.collect()) == ["f1.csv"] * 3 + ["f2.csv"] + ["f3.csv"] * 2
    whole = raw_frame(spark, sum(steps, []))
    once = R.drop_resends(whole, R._stored(spark, f"{scratch_dir}/nothing")).drop(R.LINE)
    assert sorted(map(str, once.collect())) == sorted(map(str, found.collect()))


@pytest.mark.parametrize("start,keys,count", [(S.start_product_sales, ["sale_product_id"], "sales_count"), (S.start_monthly_sales, ["year", "month"], "orders_count")])
def test_a_stream_stopped_inside_a_batch_counts_every_row_once(spark, scratch_dir, start, keys, count):
    rows = [sale(dt.date(2022, 1 + i % 9, 1), "N", 1, i % 50) for i in range(300)]
    cut = []
    for step in range(3):
        raw_frame(spark, rows).write.parquet(f"{scratch_dir}/landing/{step}")
        begin = lambda: start(S.read_raw_sales_stream(spark, f"{scratch_dir}/landing/*", raw_ddl()), f"{scratch_dir}/results", f"{scratch_dir}/state")
        cut.append(run_with_stop(begin, spark, f"{scratch_dir}/state"))
    assert any(cut)
    totals = S.current_totals(spark.read.parquet(f"{scratch_dir}/results"), keys)
    assert totals.agg(F.sum(count)).first()[0] == 900


def test_rows_of_closed_days_without_a_stream(spark, scratch_dir):
    day = dt.date
    steps = [
        [sale(day(2022, 3, 7), "N", 1), sale(day(2022, 3, 13), "N", 1), sale(None, "N", 1)],
        [sale(day(2022, 3, 7), "N", 1), sale(day(2022, 3, 22), "N", 1)],
        [sale(day(2022, 3, 7), "N", 1), sale(day(2022, 3, 8), "N", 1), sale(day(2022, 3, 30), "S", 1)],
        [sale(day(2022, 3, 15), "N", 1), sale(day(2022, 3, 16), "N", 1)],
    ]
    found = run(spark, scratch_dir, steps, S.start_store_daily_sales)
    dealt = raw_frame(spark, [dict(r, id=i) for i, rows in enumerate(steps) for r in rows])
    counted = S.closed_day_rows(dealt, "id")
    assert counted.columns == dealt.columns
    assert counted.count() == found.agg(F.sum("sales_count")).first()[0]


def test_lines_stay_in_place_while_resends_are_dropped(spark, scratch_dir):
    day = dt.date(2022, 1, 1)
    rows = raw_frame(spark, file_of(1, sale(day, "N", 1), sale(day, "N", 2)) + file_of(2, sale(day, "N", 1), sale(day, "N", 3)))
    rows.write.parquet(f"{scratch_dir}/sales")
    once = R.drop_resends(spark.read.parquet(f"{scratch_dir}/sales"), R._stored(spark, f"{scratch_dir}/nothing"))
    assert once.count() == 3
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10000")
    try:
        plan = once.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
