"""Load audits on small made-up loads with odd rows."""

from __future__ import annotations

import datetime as dt

from slatrack.operators.audit import duplicate_rows_report, quality_profile, rejection_reasons
from slatrack.streaming.landing import SHIPMENT_ROWS_SCHEMA


def _rows(spark, specs):
    cols = [f.name for f in SHIPMENT_ROWS_SCHEMA.fields]
    out = []
    for load_id, row_idx, values in specs:
        rec = dict.fromkeys(cols)
        rec.update(source_file=f"f{load_id}.xlsx", load_id=load_id, sheet_name="Base", row_idx=row_idx,
                   landed_at=dt.datetime(2025, 1, load_id))
        rec.update(values)
        out.append(tuple(rec[c] for c in cols))
    return spark.createDataFrame(out, SHIPMENT_ROWS_SCHEMA)


def test_copies_identical_or_not(spark):
    # Made-up loads: load 1 re-sends row 0 unchanged; load 2 re-sends row 0 with a note added.
    df = _rows(spark, [
        (1, 0, {"order_no": "A1", "notes": None}), (1, 0, {"order_no": "A1", "notes": None}),
        (1, 1, {"order_no": "A2"}),
        (2, 0, {"order_no": "B1", "notes": None}), (2, 0, {"order_no": "B1", "notes": "llamar"}),
        (3, 0, {"order_no": "C1"}),
        # Load 4 re-sends row 0 with its area under the other header.
        (4, 0, {"order_no": "D1", "area": "X"}), (4, 0, {"order_no": "D1", "area_alt": "X"}),
    ])
    got = {r["load_id"]: (r["rows"], r["distinct_rows"], r["copies"], r["identical"])
           for r in duplicate_rows_report(df).collect()}
    assert got == {1: (3, 2, 1, True), 2: (2, 1, 1, False), 4: (2, 1, 1, False)}


def test_rejection_reasons(spark):
    # Made-up rows: empty, blank order, unreadable dates and amount, and a clean row.
    df = _rows(spark, [
        (1, 0, {}),
        (1, 1, {"order_no": " nan ", "city": "X"}),
        (1, 2, {"order_no": "7", "sold_on": "31/02/2025", "dispatched_on": "sin fecha",
                "delivered_on": "  ", "amount": "1.250.000"}),
        (1, 3, {"order_no": "8", "sold_on": "01/02/2025", "amount": "$ 1,000"}),
    ])
    got = sorted((r["row_idx"], r["reason"], r["raw_value"]) for r in rejection_reasons(df).collect())
    assert got == [(0, "empty_row", None), (1, "no_order", None), (2, "bad_amount", "1.250.000"),
                   (2, "bad_dispatch_date", "sin fecha"), (2, "bad_sale_date", "31/02/2025")]


def test_a_load_without_kept_rows_has_a_profile(spark):
    found = quality_profile(_rows(spark, [(1, 0, {}), (1, 1, {"city": "X"})]), ["x"]).collect()
    assert [tuple(r) for r in found] == [(1, 0, 0, 0, 0, 0, 0, 0, 0, 2)]
