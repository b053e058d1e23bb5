"""Sketch queries stay inside their error bounds against exact brute force."""

from __future__ import annotations

from pyspark.sql import functions as F

from slatrack.operators.approx import approx_distinct_counts
from slatrack.plans import jobs
from tests.conftest import sf_dir


def test_distinct_counts_within_five_percent(spark):
    d = sf_dir("sf0.01")
    est = {r["month"]: r for r in jobs.approx_distinct_counts(spark, d).collect()}
    p = jobs.prepared(spark, d).where(F.col("sold_at").isNotNull())
    exact = (p.groupBy(F.trunc(F.to_date("sold_at"), "month").alias("month"))
             .agg(F.count_distinct("customer").alias("customers"), F.count_distinct("city").alias("cities"),
                  F.count_distinct("order_no").alias("orders")).collect())
    assert len(exact) == len(est) > 0
    for row in exact:
        got = est[row["month"]]
        for c in ("customers", "cities", "orders"):
            if row[c] == 0:
                assert got[c] == 0
            else:
                assert abs(got[c] - row[c]) <= 0.05 * row[c], (row["month"], c, got[c], row[c])


def test_delivery_quantiles_rank_error(spark):
    d = sf_dir("sf0.01")
    got = {r["carrier"]: r for r in jobs.approx_delivery_quantiles(spark, d).collect()}
    p = (jobs.prepared(spark, d)
         .where(F.col("carrier").isNotNull() & F.col("delivered_at").isNotNull())
         .select("carrier", "delivery_days").toPandas())
    assert set(got) == set(p["carrier"])
    for carrier, grp in p.groupby("carrier"):
        days = grp["delivery_days"]
        n = len(days)
        assert got[carrier]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[carrier][col]
            assert (days < v).sum() <= (q + 0.01) * n
            assert (days <= v).sum() >= (q - 0.01) * n


def test_top_cities_error_and_coverage(spark):
    d = sf_dir("sf0.01")
    got = jobs.approx_top_cities(spark, d).collect()
    counts = (jobs.tables.shipment_rows(spark, d).where(F.col("city").isNotNull())
              .groupBy("city").count().toPandas().set_index("city")["count"])
    n_all = counts.sum()
    assert 0 < len(got) <= 12
    for r in got:
        assert abs(r["est"] - counts[r["city"]]) <= 0.001 * n_all
    c12 = counts.sort_values(ascending=False).iloc[min(11, len(counts) - 1)]
    must = set(counts[counts > c12 + 0.002 * n_all].index)
    assert must <= {r["city"] for r in got}
    ests = [(-r["est"], r["city"]) for r in got]
    assert ests == sorted(ests) and [r["rank"] for r in got] == list(range(1, len(got) + 1))


def test_an_empty_text_is_a_value(spark):
    rows = spark.sql("""SELECT TIMESTAMP_NTZ'2025-01-02 00:00:00' AS sold_at, '' AS customer,
                               CAST(NULL AS STRING) AS city, '7' AS order_no""")
    found = approx_distinct_counts(rows).first()
    assert (found["customers"], found["cities"], found["orders"]) == (1, 0, 1)
