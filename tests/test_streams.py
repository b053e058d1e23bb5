"""Streams over made-up loads that land out of order or hold a mistyped year."""

from __future__ import annotations

import datetime as dt

from slatrack.operators.lines import VERSION_COLUMNS
from slatrack.streaming import landing
from slatrack.streaming.tables import VersionedTable


def land(spark, folder, load_id, landed, rows):
    """One landed load; each row is (row_idx, sale date)."""
    names = [f.name for f in landing.SHIPMENT_ROWS_SCHEMA]
    full = [dict(dict.fromkeys(names), load_id=load_id, row_idx=i, landed_at=landed, order_no=f"{load_id}-{i}",
                 sold_on=sold, status="Cumple", city="X") for i, sold in rows]
    (spark.createDataFrame([tuple(r[n] for n in names) for r in full], landing.SHIPMENT_ROWS_SCHEMA)
     .coalesce(1).write.parquet(f"{folder}/{load_id}"))


def test_a_mistyped_year_does_not_hide_later_sales(spark, tmp_path):
    table = VersionedTable(f"{tmp_path}/table")
    for load, rows in ((1, [(0, "01/01/2035")]), (2, [(0, "06/01/2025"), (1, "12/01/2025")]), (3, [(0, "07/01/2025")])):
        land(spark, f"{tmp_path}/in", load, dt.datetime(2025, 2, load), rows)
        landing.sale_week_stream(spark, f"{tmp_path}/in", table, f"{tmp_path}/progress", ["x"])
    found = {str(r["week_start"]): r["total"] for r in table.latest(spark).collect()}
    assert found == {"2025-01-06": 3, "2035-01-01": 1}


def test_a_load_that_lands_out_of_order_is_kept(spark, tmp_path):
    for load, day in ((1, 20), (2, 25), (3, 1)):
        land(spark, f"{tmp_path}/in", load, dt.datetime(2025, 2, day), [(0, "06/01/2025"), (0, "06/01/2025")])
        landing.dedup_stream(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/progress")
    assert sorted(r["load_id"] for r in spark.read.parquet(f"{tmp_path}/out").collect()) == [1, 2, 3]


def test_merged_batches_carry_only_the_columns_of_a_line(spark, tmp_path):
    class Table:
        columns = []

        def merge(self, rows, batch_id, copies):
            rows.collect()
            self.columns.append(tuple(rows.columns))

    land(spark, f"{tmp_path}/in", 1, dt.datetime(2025, 2, 1), [(0, "06/01/2025")])
    landing.upsert_lines_stream(spark, f"{tmp_path}/in", Table(), f"{tmp_path}/progress")
    assert Table.columns == [VERSION_COLUMNS]
