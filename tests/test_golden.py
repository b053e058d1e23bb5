"""Hand-worked rows through both profiles, with their own keywords and holidays."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from slatrack import config as cfg
from slatrack.operators import findings, metrics
from slatrack.operators.calendar import HolidayIndex
from slatrack.operators.prepare import clean, computed_fields, prepare_recorded
from slatrack.streaming.landing import SHIPMENT_ROWS_SCHEMA

CORE = ["bogotá", "medellín", "cali"]
METRO = ["bogota", "bogotá", "cundinamarca", "soacha", "bosa", "fontibon", "medellin", "medellín",
         "antioquia", "envigado", "bello", "itagui", "itagüi", "cali", "valle del cauca", "palmira",
         "yumbo"]
HOLIDAYS = [dt.date(2025, 1, 6), dt.date(2025, 4, 17), dt.date(2025, 4, 18)]

# Made-up shipment rows: order, sold, dispatched, delivered, city, carrier, status, area, amount.
GOLDEN = [
    ("g1", "07/01/2025", "08/01/2025", "10/01/2025", "Bogotá", "Norte", "CUMPLE", "Almacén", "$12,000"),
    ("g2", "07/01/2025", "10/01/2025", "15/01/2025", "Pasto", "Sur", "NO CUMPLE", "Transporte", "30000"),
    ("g3", "03/01/2025", "03/01/2025", "07/01/2025", "Bogota", "Norte", "cumple", None, "45.000"),
    ("g4", "07/01/2025", "08/01/2025", None, "Cali", "Sur", "Cumple", None, None),
    ("g5", "14/04/2025", "14/04/2025", "21/04/2025", "Calima", "Norte", "no cumple", None, "-500"),
    ("g6", "07/01/2025", "07/01/2025", "03/01/2025", None, None, " ", None, "abc"),
    ("g7", "07/01/2025", "07/01/2025", "08/01/2025", "Itagüí", "Sur", "No Cumple", "Almacén", "1000"),
]


@pytest.fixture(scope="module")
def raw(spark):
    cols = [f.name for f in SHIPMENT_ROWS_SCHEMA.fields]
    rows = []
    for i, (order, sold, disp, deliv, city, carrier, status, area, amount) in enumerate(GOLDEN):
        rec = dict.fromkeys(cols)
        rec.update(source_file="golden.xlsx", load_id=1, sheet_name="Base", row_idx=i,
                   landed_at=dt.datetime(2025, 5, 1), order_no=order, sold_on=sold, dispatched_on=disp,
                   delivered_on=deliv, city=city, carrier=carrier, status=status, area=area, amount=amount)
        rows.append(tuple(rec[c] for c in cols))
    empty = dict.fromkeys(cols)
    empty.update(source_file="golden.xlsx", load_id=1, sheet_name="Base", row_idx=90,
                 landed_at=dt.datetime(2025, 5, 1))
    no_order = dict(empty, row_idx=91, sold_on="07/01/2025", city="Pasto")
    rows += [tuple(empty[c] for c in cols), tuple(no_order[c] for c in cols)]
    return spark.createDataFrame(rows, SHIPMENT_ROWS_SCHEMA)


def _by_order(df, columns):
    return {r["order_no"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_recorded_profile(raw):
    got = _by_order(prepare_recorded(raw, CORE),
                    ["dispatch_days", "delivery_days", "sla_days", "dispatch_dev", "delivery_dev",
                     "status", "area", "amount"])
    assert set(got) == {f"g{i}" for i in range(1, 8)}
    want = {
        "g1": (1, 3, 3, 0, 0, "Cumple", "", 12000), "g2": (3, 8, 5, 3, 3, "No cumple", "Transporte", 30000),
        "g3": (0, 4, 5, 0, 0, "Cumple", "", 45), "g4": (1, 0, 3, 0, 0, "PTE", None, 0),
        "g5": (0, 7, 3, 0, 4, "No cumple", None, 500), "g6": (0, 0, 5, 0, 0, "Cumple", "", 0),
        "g7": (0, 1, 5, 0, 0, "No Cumple", "Almacén", 1000),
    }
    assert {k: v[:7] + (float(v[7]),) for k, v in got.items()} == {
        k: v[:7] + (float(v[7]),) for k, v in want.items()}


def test_recorded_indicators(raw):
    p = prepare_recorded(raw, CORE)
    k = metrics.kpis(p).first().asDict()
    assert k == dict(total=7, met=3, missed=2, pending=1, rate=42.9, dispatch_late=1, dispatch_mean=3.0,
                     delivery_late=2, delivery_mean=3.5)
    f = metrics.financial_kpis(p).first()
    assert float(f["total_amount"]) == 43545 and round(f["mean_amount"], 2) == 6220.71
    assert f["high_value"] == 2
    carriers = {r["carrier"]: (r["total"], r["rate"], r["mean_dev"]) for r in metrics.by_carrier(p).collect()}
    assert carriers == {"Norte": (3, 66.7, 1.3), "Sur": (3, 0.0, 1.0)}
    buckets = {r["bucket"]: r["n"] for r in metrics.deviation_buckets(p).collect()}
    assert buckets == {"no_deviation": 6, "dispatch_late": 1, "delivery_late": 2}
    rules = {r["rule"]: r for r in findings.dashboard_findings(p).collect()}
    assert rules["compliance"]["severity"] == "error"
    assert rules["carriers"]["subject"] == "Sur"
    assert rules["compliance_band"]["severity"] == "error"
    assert not {"delivery_deviation", "pending", "recommend_deviation"} & set(rules)


def test_computed_profile(spark, raw):
    holidays = spark.createDataFrame([(d, "festivo") for d in HOLIDAYS], "holiday date, name string")
    index = HolidayIndex(holidays)
    got = _by_order(computed_fields(clean(raw), index, METRO),
                    ["dispatch_days", "delivery_days", "sla_days", "dispatch_dev", "delivery_dev",
                     "status", "area"])
    want = {
        "g1": (2, 4, 3, 2, 1, "No cumple", cfg.AREA_BOTH), "g2": (4, 7, 5, 4, 2, "No cumple", cfg.AREA_BOTH),
        "g3": (1, 2, 3, 0, 0, "Cumple", "N/A"), "g4": (2, None, 3, 2, None, "PTE", cfg.AREA_WAREHOUSE),
        "g5": (1, 4, 3, 0, 1, "No cumple", "Transportadora (Norte)"), "g6": (1, 0, 5, 0, 0, "Cumple", "N/A"),
        "g7": (1, 2, 3, 0, 0, "Cumple", "N/A"),
    }
    assert got == want


def test_empty_input_gives_zero_kpis_and_no_findings(raw):
    p = prepare_recorded(raw.where(F.lit(False)), CORE)
    assert metrics.kpis(p).first().asDict() == dict(
        total=0, met=0, missed=0, pending=0, rate=0.0, dispatch_late=0, dispatch_mean=0.0,
        delivery_late=0, delivery_mean=0.0)
    assert findings.dashboard_findings(p).count() == 0
    assert metrics.value_bounds(p).first().asDict() == dict(
        amount_min=None, amount_max=None, dev_min=None, dev_max=None)


def test_default_calendar_gives_the_same_computed_rows(spark, raw):
    from slatrack.operators.calendar import default_holiday_calendar
    cal = default_holiday_calendar(spark)
    assert cal.count() == 55
    assert cal.where(F.weekday("holiday") >= 5).count() == 3
    got = _by_order(computed_fields(clean(raw), HolidayIndex(cal), METRO), ["dispatch_days", "delivery_days"])
    assert got["g1"] == (2, 4) and got["g5"] == (1, 4) and got["g3"] == (1, 2)
