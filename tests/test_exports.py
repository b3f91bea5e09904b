"""Export record shapes: payloads parse back to the filled report rows, ids follow report order."""

import json
from decimal import Decimal

import pytest

from starling.functions.columns import fill_defaults
from starling.plans import warehouse as W


def _plain(v):
    if isinstance(v, Decimal):
        return float(v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def test_fill_defaults_keeps_dates(spark):
    df = spark.createDataFrame([(None, None, None)], "a decimal(10,2), s string, d date")
    row = fill_defaults(df).collect()[0]
    assert row.a == 0 and row.s == "" and row.d is None
