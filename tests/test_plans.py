"""Physical plans keep the properties the jobs are designed for."""

from __future__ import annotations

from slatrack.plans import jobs
from tests.conftest import sf_dir


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_is_narrow_and_stays_in_the_jvm(spark):
    plan = _plan(jobs.prepared(spark, sf_dir("sf0.01")))
    assert "EvalPython" not in plan and "ArrowEval" not in plan
    exchanges = [ln for ln in plan.splitlines() if "Exchange" in ln]
    assert all("REPARTITION_BY_NUM" in ln for ln in exchanges), exchanges


def test_selection_beside_whole_reads_the_table_once(spark):
    plan = _plan(jobs.kpis_vs_global(spark, sf_dir("sf0.01")))
    assert plan.count("FileScan parquet") == 1


def test_mean_threshold_uses_a_subquery_not_a_join(spark):
    plan = _plan(jobs.financial_kpis(spark, sf_dir("sf0.01")))
    assert "Join" not in plan and "Subquery" in plan


def test_breakdown_reads_only_needed_columns_and_aggregates_partially(spark):
    plan = _plan(jobs.by_city(spark, sf_dir("sf0.01")))
    scan = next(ln for ln in plan.splitlines() if "FileScan parquet" in ln)
    for unused in ("notes", "customer", "tracking_no", "cost_gap"):
        assert unused not in scan, scan
    assert "partial_count" in plan


def test_text_filter_reaches_the_parquet_scan(spark):
    plan = _plan(jobs.drill_down(spark, sf_dir("sf0.01")))
    scan = plan[plan.index("FileScan parquet"):]
    pushed = scan[scan.index("PushedFilters: ["):]
    assert "EqualTo(carrier,TransCóndor)" in pushed[:pushed.index("]")], pushed[:300]


def test_preview_limits_each_load_before_the_shuffle(spark):
    plan = _plan(jobs.preview_rows(spark, sf_dir("sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_business_days_need_no_join(spark):
    plan = _plan(jobs.prepared_computed(spark, sf_dir("sf0.01")))
    assert "Join" not in plan and "Exchange" not in plan


def test_all_findings_come_from_one_scan(spark):
    assert _plan(jobs.dashboard_findings(spark, sf_dir("sf0.01"))).count("FileScan parquet") == 1


def test_a_source_profile_reads_the_cells_once(spark):
    assert _plan(jobs.source_profile(spark, sf_dir("sf0.01"))).count("FileScan parquet") == 1


def test_line_history_shuffles_once(spark):
    from slatrack.operators.lines import line_history
    from slatrack.sources.tables import shipment_rows

    assert _plan(line_history(shipment_rows(spark, sf_dir("sf0.01")))).count("Exchange hashpartitioning") == 1
