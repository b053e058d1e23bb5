"""Sheets whose rows start late, on made-up workbook rows."""

from __future__ import annotations

import datetime as dt

from slatrack.operators.prepare import clean

SCHEMA = ("file_path string, load_id long, landed_at timestamp_ntz, sheet_idx int, sheet_name string, "
          "row_idx int, cells array<string>")


def test_cleaning_accepts_a_table_without_some_columns(spark):
    some = spark.createDataFrame([("7", "01/02/2025"), ("nan", None)], "order_no string, sold_on string")
    assert [(r["order_no"], r["city"], r["delivered_at"]) for r in clean(some).collect()] == [("7", None, None)]
    without_orders = spark.createDataFrame([("X",), (None,)], "city string")
    assert [r["city"] for r in clean(without_orders).collect()] == ["X"]
