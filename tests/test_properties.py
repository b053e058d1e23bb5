"""Properties that tie the indicators together on the odd tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from slatrack.operators import metrics
from slatrack.plans import jobs
from tests.conftest import sf_dir


def test_group_totals_plus_null_groups_equal_the_total(spark):
    p = jobs.prepared(spark, sf_dir("odd"))
    total = metrics.kpis(p).first()["total"]
    for key, breakdown in (("city", metrics.by_city), ("carrier", metrics.by_carrier),
                           ("customer", metrics.by_customer)):
        grouped = breakdown(p).agg(F.sum("total")).first()[0]
        nulls = p.where(F.col(key).isNull()).count()
        assert grouped + nulls == total, key
    statuses = metrics.status_distribution(p).agg(F.sum("n")).first()[0]
    assert statuses == total


def test_selecting_everything_changes_nothing(spark):
    p = jobs.prepared(spark, sf_dir("odd"))
    rows = {r["scope"]: r for r in metrics.kpis_vs_global(p, F.lit(True)).collect()}
    assert rows["selection"]["rate_delta"] == 0.0
    assert rows["selection"].asDict() == rows["global"].asDict() | {"scope": "selection"}


def test_repartitioning_changes_no_result(spark):
    p = jobs.prepared(spark, sf_dir("odd"))
    for op in (metrics.kpis, metrics.by_carrier, metrics.cause_pareto, metrics.facet_values):
        a = sorted(op(p).collect())
        b = sorted(op(p.repartition(5, "city")).collect())
        assert a == b, op.__name__
