"""Report sinks write every table they promise, and the tables read back whole."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from slatrack.operators import metrics
from slatrack.plans import jobs, reports
from slatrack.session import run_dir
from tests.conftest import sf_dir


def test_full_report_tables_round_trip(spark):
    d = sf_dir("sf0.01")
    p = jobs.prepared(spark, d)
    sel = F.col("carrier") == jobs.REPORT_CARRIER
    paths = reports.write_full_report(p, sel, run_dir(spark, "test_full"))
    assert set(paths) == {"summary", "rows", "categories", "causes"}
    rows = spark.read.parquet(paths["rows"])
    assert rows.count() == p.where(sel).count() > 0
    assert sorted(rows.columns) == sorted(p.columns)
    cats = spark.read.parquet(paths["categories"]).collect()
    assert cats == metrics.category_report(p.where(sel)).collect()
    causes = spark.read.parquet(paths["causes"]).orderBy(F.desc("n"), "cause").collect()
    assert causes == metrics.cause_frequency(p.where(sel)).collect()


def test_empty_selection_writes_zero_summary_and_no_optional_tables(spark):
    d = sf_dir("sf0.001")
    p = jobs.prepared(spark, d)
    sel = F.col("carrier") == "no such carrier"
    out = run_dir(spark, "test_empty")
    paths = reports.write_full_report(p, sel, out)
    assert "causes" not in paths
    summary = {r["metric"]: r for r in spark.read.parquet(paths["summary"]).collect()}
    assert {m: summary[m]["value"] for m in summary} == {
        "orders": 0.0, "compliance_rate": 0.0, "mean_delivery_dev": 0.0,
        "total_amount": 0.0, "carriers": 0.0, "cities": 0.0}
    cmp_paths = reports.write_comparison_report(p, sel, out + "-cmp")
    assert set(cmp_paths) == {"comparison", "rows"}
    assert not os.path.exists(os.path.join(out + "-cmp", "by_city"))


def test_missed_extract_has_no_cap(spark):
    d = sf_dir("sf0.01")
    p = jobs.prepared(spark, d)
    path = reports.write_missed_extract(p, run_dir(spark, "test_extract"), min_dev=None)
    got = spark.read.parquet(path)
    assert got.count() == p.where(metrics.is_missed()).count()


def test_labelled_csv_extract(spark):
    d = sf_dir("sf0.001")
    p = jobs.prepared(spark, d)
    path = reports.write_missed_extract(p, run_dir(spark, "test_csv"), fmt="csv",
                                       labels={"area": "Área Responsable", "city": "Ciudad"})
    got = spark.read.option("header", "true").csv(path)
    assert got.count() == p.where(metrics.is_missed()).count()
    assert got.columns == ["load_id", "row_idx", "order_no", "Ciudad", "carrier", "delivered_at", "delivery_dev",
                           "Área Responsable", "cause"]


def test_drill_down_export_holds_every_row_behind_a_bar(spark):
    p = jobs.prepared(spark, sf_dir("sf0.001"))
    path = reports.write_drill_down(p, {"carrier": jobs.DRILL_VALUE}, run_dir(spark, "test_drill"),
                                    labels={"city": "Destination"})
    got = spark.read.parquet(path)
    assert "Destination" in got.columns
    assert got.count() == p.where(F.col("carrier") == jobs.DRILL_VALUE).count() > 0
