"""Scalar expressions: parsing, rounding, business days, Pareto sums."""

from __future__ import annotations

import datetime as dt

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from slatrack.functions.dates import calendar_days, parse_day_first
from slatrack.functions.rounding import pct
from slatrack.functions.text import parse_amount, parse_signed_amount, ustrip
from slatrack.operators import metrics
from slatrack.operators.calendar import HolidayIndex, with_business_days


def _one(spark, expr, schema, value):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).first()["x"]


def test_day_first_dates(spark):
    cases = {
        "12/02/2024": dt.datetime(2024, 2, 12), "7/4/2024": dt.datetime(2024, 4, 7),
        "28-06-2026": dt.datetime(2026, 6, 28), "2024-01-05": dt.datetime(2024, 1, 5),
        "20/07/2024 12:52:00": dt.datetime(2024, 7, 20, 12, 52), "2024-03-10 02:30:00": dt.datetime(2024, 3, 10, 2, 30),
        "31/02/2025": None, "sin fecha": None, "  ": None, "2024": None, "12/02-2024": None, "7/4/25": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["t"] for r in df.select("s", parse_day_first(F.col("s")).alias("t")).collect()}
    assert got == cases


def test_amounts(spark):
    cases = {"$46,124": 46124, "45.000": 45, "1.250.000": 0, "-500": 500, "abc": 0, "": 0,
             "$ 1234.50": 1234.5, None: 0}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: float(r["a"]) for r in df.select("s", parse_amount(F.col("s")).alias("a")).collect()}
    assert got == {k: float(v) for k, v in cases.items()}
    signed = {"$-1200": -1200, "#¡VALOR!": 0, "$ 0": 0, "78331": 78331}
    df = spark.createDataFrame([(k,) for k in signed], "s string")
    got = {r["s"]: float(r["a"]) for r in df.select("s", parse_signed_amount(F.col("s")).alias("a")).collect()}
    assert got == {k: float(v) for k, v in signed.items()}


def test_strip_handles_tabs_and_no_break_spaces(spark):
    assert _one(spark, ustrip(F.col("s")), "s string", "\t Cumple  ") == "Cumple"
    assert _one(spark, ustrip(F.col("s")), "s string", "No  cumple") == "No  cumple"


def test_half_even_rates(spark):
    df = spark.createDataFrame([(1, 16), (1, 8), (0, 0), (2, 3)], "a long, b long")
    got = [r["r"] for r in df.select(pct(F.col("a"), F.col("b")).alias("r")).collect()]
    assert got == [6.2, 12.5, 0.0, 66.7]


def test_calendar_days_whole_periods(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 18), dt.datetime(2024, 1, 3, 6)),
                                (dt.datetime(2024, 1, 3), dt.datetime(2024, 1, 1)),
                                (None, dt.datetime(2024, 1, 1))], "a timestamp_ntz, b timestamp_ntz")
    got = [r["d"] for r in df.select(calendar_days(F.col("a"), F.col("b")).alias("d")).collect()]
    assert got == [1, 0, 0]


HOLIDAYS = [dt.date(2024, 1, 1), dt.date(2024, 1, 8), dt.date(2024, 3, 24), dt.date(2024, 3, 28),
            dt.date(2024, 3, 29), dt.date(2024, 5, 1), dt.date(2024, 12, 25), dt.date(2025, 1, 6)]

dates = st.dates(min_value=dt.date(2023, 10, 1), max_value=dt.date(2025, 3, 1))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(dates, dates), min_size=50, max_size=200))
def test_business_days_match_numpy(spark, pairs):
    hol = spark.createDataFrame([(d, "h") for d in HOLIDAYS], "holiday date, name string")
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a date, b date")
    got = {r["i"]: r["n"] for r in with_business_days(df, HolidayIndex(hol), "a", {"n": "b"}).collect()}
    for i, (a, b) in enumerate(pairs):
        want = 0 if b < a else int(np.busday_count(a, b + dt.timedelta(days=1), holidays=HOLIDAYS))
        assert got[i] == want, (a, b)


def test_saturday_to_sunday_is_zero_business_days(spark):
    hol = spark.createDataFrame([(dt.date(2024, 1, 1), "h")], "holiday date, name string")
    df = spark.createDataFrame([(dt.date(2024, 1, 6), dt.date(2024, 1, 7))], "a date, b date")
    assert with_business_days(df, HolidayIndex(hol), "a", {"n": "b"}).first()["n"] == 0


def test_pareto_running_sum_of_rounded_shares(spark):
    df = spark.createDataFrame([("No cumple", c) for c in ("a", "b", "c")], "status string, cause string")
    rows = metrics.cause_pareto(df).collect()
    assert [r["share"] for r in rows] == [33.3, 33.3, 33.3]
    assert rows[-1]["cumulative"] == 99.9


def test_months_by_case_are_separate_groups(spark):
    df = spark.createDataFrame([(1, lab, "Cumple") for lab in ("enero", "Enero", "ENERO")],
                               "month_no int, month_label string, status string")
    assert metrics.by_month(df).count() == 3


def test_parsing_ignores_the_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("10/03/2024 02:30:00", "12/03/2024 01:00:00")], "a string, b string")
        row = df.select(parse_day_first(F.col("a")).alias("a"),
                        calendar_days(parse_day_first(F.col("a")), parse_day_first(F.col("b"))).alias("d")).first()
        assert row["a"] == dt.datetime(2024, 3, 10, 2, 30) and row["d"] == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_round_exact_follows_the_binary_value(spark):
    from slatrack.functions.rounding import round_exact
    values = [k / n * 100 for n in (16, 2000, 7, 1999) for k in range(0, n + 1, max(1, n // 400))]
    rows = spark.createDataFrame([(v,) for v in values], "x double").select("x", round_exact(F.col("x")).alias("r"))
    assert all(r["r"] == round(r["x"], 1) for r in rows.collect())


def test_headline_rates_round_by_their_exact_value(spark):
    # 3 of 2000 is stored a little below 0.15, and 1 of 16 is a true tie.
    from slatrack.functions.rounding import compliance_rate
    from slatrack.operators.findings import recommend_compliance
    from slatrack.operators.metrics import kpis_by, kpis_vs_global
    from slatrack.plans.reports import comparison_table, summary_table

    rows = (spark.range(2000).withColumns({
        "status": F.when(F.col("id") < 3, "Cumple").otherwise("PTE"), "dispatch_dev": F.lit(0), "delivery_dev": F.lit(0),
        "carrier": F.lit("a"), "city": F.lit("b"), "area": F.lit(""), "amount": F.lit(1)}))
    every = F.lit(True)
    assert kpis_by(rows, "carrier").first()["rate"] == 0.1
    assert {r["rate"] for r in kpis_vs_global(rows, every).collect()} == {0.1}
    assert recommend_compliance(rows).first()["value"] == 0.1
    for table, column in ((summary_table, "value"), (comparison_table, "selected")):
        assert table(rows, every).where("metric = 'compliance_rate'").first()[column] == 0.1
    assert spark.range(1).select(compliance_rate(F.lit(1), F.lit(16))).first()[0] == 6.2
