"""Size guards: broadcasts only below their checked bounds, with a fallback or an error beyond."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from slatrack.config import Limits
from slatrack.operators.calendar import HolidayIndex
from slatrack.sources.tables import keyword_list


def test_a_calendar_may_span_any_time(spark):
    from slatrack.operators.calendar import business_days

    days = [dt.date(1500, 1, 31), dt.date(2000, 1, 3), dt.date(2000, 1, 3), dt.date(2000, 1, 8), None, dt.date(9999, 12, 31)]
    index = HolidayIndex(spark.createDataFrame([(d,) for d in days], "holiday date"))
    dates = [dt.date(1499, 12, 31), dt.date(1500, 1, 31), dt.date(1999, 12, 31), dt.date(2000, 1, 1), dt.date(2000, 1, 31),
             dt.date(9999, 12, 30), None]
    table = spark.createDataFrame([(a, b) for a in dates[2:5] for b in dates], "a date, b date")
    for a, b, n in table.select("a", "b", business_days(index, F.col("a"), F.col("b"))).collect():
        if b is not None and b.year < 9999:
            span = [a + dt.timedelta(k) for k in range(max((b - a).days + 1, 0))]
            assert n == sum(d.weekday() < 5 and d not in days for d in span), (a, b)
        else:
            assert (n is None) == (b is None)


def test_keyword_lookup_over_the_limit_is_refused(spark):
    kws = spark.createDataFrame([(f"k{i}", "core") for i in range(30)], "keyword string, tier string")
    with pytest.raises(ValueError):
        keyword_list(kws, limits=Limits(max_keywords=20))
    assert len(keyword_list(kws, tier="core")) == 30


def test_empty_calendar_counts_weekdays_only(spark):
    hol = spark.createDataFrame([], "holiday date, name string")
    from slatrack.operators.calendar import with_business_days
    df = spark.createDataFrame([(dt.date(2024, 1, 1), dt.date(2024, 1, 7))], "a date, b date")
    assert with_business_days(df, HolidayIndex(hol), "a", {"n": "b"}).first()["n"] == 5
