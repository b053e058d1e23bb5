"""Risk of a miss: ranking and level on later lines, and what it may depend on."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from slatrack.operators import risk
from slatrack.operators.calendar import HolidayIndex
from slatrack.plans import jobs
from slatrack.sources import tables
from tests.conftest import sf_dir

START = dt.date(2025, 3, 1)


def score(spark, rows):
    """Risk by order number; each made-up row is (order, sold, dispatched, delivered, city, carrier)."""
    landed = [(*r, "p", dt.datetime(2025, 6, 1), 1, i) for i, r in enumerate(rows)]
    raw = spark.createDataFrame(landed, "order_no string, sold_on string, dispatched_on string, delivered_on string, "
                                        "city string, carrier string, product string, landed_at timestamp_ntz, "
                                        "load_id long, row_idx int")
    index = HolidayIndex(spark.createDataFrame([], "holiday date"))
    return {r["order_no"]: r["risk"] for r in risk.late_risk(raw, index, ["near"], START).collect()}


def test_each_fact_refines_the_share_without_it(spark):
    # Mondays in January, sent at once; "slow" misses 3 of 4 lines and "quick" none of 2.
    past = [(f"s{i}", "06/01/2025", "06/01/2025", "31/01/2025" if i else "07/01/2025", "far", "slow") for i in range(4)]
    past += [(f"q{i}", "13/01/2025", "13/01/2025", "14/01/2025", "far", " Quick") for i in range(2)]
    past += [("open", "06/01/2025", "06/01/2025", None, "far", "slow")]
    new = [(name, "03/03/2025", sent, None, "far", carrier) for name, sent, carrier in (
        ("slow", "03/03/2025", "slow"), ("quick", "03/03/2025", "QUICK"), ("unseen", "03/03/2025", "new"),
        ("missing", "03/03/2025", None), ("unsent", None, "slow"), ("unreadable", "soon", "slow"))]
    found = score(spark, past + new)
    assert found == pytest.approx({
        "slow": (3 + 20 * 0.5) / 24, "quick": (0 + 20 * 0.5) / 22, "unseen": 0.5, "missing": 0.5,
        "unsent": 0.5, "unreadable": 0.5})
    delivered = [(*r[:3], "28/03/2025", *r[4:]) for r in new]
    assert score(spark, past + delivered) == pytest.approx(found)
    assert set(score(spark, new).values()) == {0.5}
    assert score(spark, past) == {}


def test_later_misses_rank_above_later_deliveries_in_time(spark):
    found = jobs.late_risk(spark, sf_dir("sf0.1")).toPandas()
    assert found["risk"].between(0, 1).all() and not found.duplicated(["order_no", "product", "sold_on"]).any()
    known = found[found["outcome"] != "PTE"]
    missed = known["outcome"] == "No cumple"
    ranks, n = known["risk"].rank(), missed.sum()
    assert (ranks[missed].sum() - n * (n + 1) / 2) / (n * (len(known) - n)) >= 0.85
    assert abs(known["risk"].mean() - missed.mean()) < 0.03


def test_every_later_line_is_scored_on_odd_rows(spark, odd_dir):
    raw = tables.shipment_rows(spark, odd_dir)
    lines = risk.dispatch_facts(raw, HolidayIndex(tables.holiday_calendar(spark, odd_dir)), jobs.all_keywords(spark, odd_dir))
    found = jobs.late_risk(spark, odd_dir)
    assert found.count() == lines.where(F.col("sold") >= F.lit(jobs.RISK_START)).count()
    assert found.where("risk is null").count() == 0
