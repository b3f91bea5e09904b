"""One test per tricky behaviour of the warehouse and reports (inputs are made up)."""

import datetime as dt
from decimal import Decimal

import pytest

from starling.functions.columns import tuple_id
from starling.plans import analyses as A
from starling.plans import warehouse as W
from tests.fixtures import golden_rows, raw_frame, raw_row


def test_null_sale_date_fails_the_fact(spark):
    rows = golden_rows()
    rows[0]["sale_date"] = None
    with pytest.raises(W.UnresolvedKeysError) as err:
        W.build_warehouse(raw_frame(spark, rows))
    assert err.value.unresolved_rows == 1
    keyed = W.resolve_keys(W.trimmed_sales(raw_frame(spark, rows)), W.build_dimensions(W.trimmed_sales(raw_frame(spark, rows))))
    counts = W.unresolved_counts(keyed).collect()[0]
    assert (counts.checked_rows, counts.unresolved_rows, counts.missing_date_key) == (6, 1, 1)


def test_trim_keeps_tabs_and_blank_is_not_null(spark):
    day = dt.date(2021, 1, 1)
    rows = [raw_row(customer_first_name=v, sale_date=day) for v in ("  ", None, "\tA", " \tA ", "A  ")]
    dim = W.build_dimension(W.trimmed_sales(raw_frame(spark, rows)), W.CUSTOMER)
    names = sorted((r.customer_first_name for r in dim.collect()), key=lambda v: (v is None, v or ""))
    assert names == ["", "\tA", "A ", None]


def test_orphan_fact_is_dropped_from_the_mart(spark):
    w = W.build_warehouse(raw_frame(spark, golden_rows()))
    w.dim_seller = w.dim_seller.where("false")
    assert W.sales_mart(w).count() == 0


def test_tuple_ids_tell_nulls_blanks_and_places_apart(spark):
    values = [("a", None), (None, "a"), ("", "a"), ("a", ""), (None, None), ("", ""), ("a", "a"), ("aa", ""), ("", "aa")]
    found = spark.createDataFrame(values + values, "x string, y string").select(tuple_id(["x", "y"]).alias("id"))
    assert found.distinct().count() == len(values)
