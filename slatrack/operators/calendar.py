"""Holiday-aware business days.

Business days in [start, end] = weekdays in that range (closed form) minus the
weekday holidays in it. A list holds, for every day of the calendar's span, the
weekday holidays up to it, so each date needs one look-up. The list is a
constant of the expression: nothing is joined, however many dates a row has.
"""

from __future__ import annotations

import datetime as dt
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatrack.config import DEFAULT_HOLIDAYS
from slatrack.functions.dates import weekdays_between


def default_holiday_calendar(spark) -> DataFrame:
    """The built-in holiday table (holiday DATE, name STRING) for callers without one.

    Outside its span (2024 to January 2027) only weekends are non-working.
    """
    rows = [(dt.date.fromisoformat(d), "festivo") for d in DEFAULT_HOLIDAYS]
    return spark.createDataFrame(rows, "holiday date, name string")


class HolidayIndex:
    """How many weekday holidays fall on or before each date, from a table of dates (`holiday`).

    Dates may repeat or be null. Outside the table's span only weekends are
    non-working.
    """

    def __init__(self, holidays: DataFrame):
        day = F.to_date("holiday")
        found = (holidays.where(day.isNotNull() & (F.weekday(day) < 5))
                 .select(F.datediff(day, F.lit("1970-01-01").cast("date"))).distinct().collect())  # at most one a day
        days = {r[0] for r in found}
        self.before = min(days, default=0) - 1
        self.counts = list(accumulate(d in days for d in range(self.before, max(days, default=-1) + 1)))

    def up_to(self, d: Column) -> Column:
        """Weekday holidays on or before a date that isn't null."""
        at = F.datediff(d, F.date_from_unix_date(F.lit(self.before))) + 1
        # A constant array, which the optimiser reads from its text once.
        counts = F.split(F.lit(",".join(map(str, map(int, self.counts)))), ",").cast("array<int>")
        return F.element_at(counts, F.least(F.greatest(at, F.lit(1)), F.lit(len(self.counts))))


def business_days(index: HolidayIndex, start: Column, end: Column) -> Column:
    """Business days from one date to another, both included.

    Times of day are ignored; null when either is null, 0 when the end precedes
    the start.
    """
    s, e = F.to_date(start), F.to_date(end)
    holidays = index.up_to(e) - index.up_to(F.date_sub(s, 1))
    return F.when(e < s, F.lit(0)).otherwise(weekdays_between(s, e) - holidays).cast("int")


def with_business_days(df: DataFrame, index: HolidayIndex, start: str,
                       ends: dict[str, str]) -> DataFrame:
    """Add, for each `out: end` pair, the business days from `start` to `end`."""
    return df.withColumns({out: business_days(index, F.col(start), F.col(end)) for out, end in ends.items()})
