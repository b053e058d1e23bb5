"""Date parsing and day-count expressions.

Dates are typed by people, day first. Parsing rewrites the accepted layouts
to ISO text and casts to TIMESTAMP_NTZ, which keeps the wall-clock value
whatever the session time zone is (a zone-aware parse would move times that
fall in a daylight-saving gap).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slatrack.functions.text import ustrip

# One pattern for every accepted layout: d/M/yyyy or d-M-yyyy (one separator
# used twice) in groups 1-4, or yyyy-M-d in groups 5-7, then an optional
# " H:mm:ss" in group 8. Any other text matches the last alternative.
DATE_RE = (r"(?s)^(?:(\d{1,2})([/-])(\d{1,2})\2(\d{4})|(\d{4})-(\d{1,2})-(\d{1,2}))"
           r"( \d{1,2}:\d{2}:\d{2})?$|^.*$")
# Rewrites either layout to yyyy-M-d[ H:mm:ss]; unmatched groups are empty, so
# other text becomes "--", which does not cast.
DATE_TO_ISO = "$4$5-$3$6-$1$7$8"

# Monday 1970-01-05, the origin of the weekday arithmetic below.
EPOCH_MONDAY = "1970-01-05"


def parse_day_first(c: Column) -> Column:
    """Day-first text to TIMESTAMP_NTZ; anything else, or an impossible date, is null.

    Accepted: dd/MM/yyyy, d/M/yyyy, dd-MM-yyyy, yyyy-MM-dd, each optionally
    followed by ' HH:mm:ss'. '31/02/2025' and 'sin fecha' give null.
    """
    return F.regexp_replace(ustrip(c), DATE_RE, DATE_TO_ISO).try_cast("timestamp_ntz")


def calendar_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from start to end; negative or unknown is 0.

    The difference of two TIMESTAMP_NTZ values is a day-time interval of
    wall-clock time, so its DAY field counts whole periods with no time-zone
    conversion per row.
    """
    days = F.extract(F.lit("DAY"), end - start)
    return F.coalesce(F.greatest(days, F.lit(0)), F.lit(0)).cast("int")


def weekdays_before(d: Column) -> Column:
    """Number of Monday-Friday dates from 1970-01-05 up to the day before `d`.

    With m days since that Monday, whole weeks give 5 each and the partial
    week gives min(m mod 7, 5). Valid for dates before 1970 too.
    """
    m = F.datediff(d, F.lit(EPOCH_MONDAY).cast("date"))
    r = F.pmod(m, F.lit(7))
    return (((m - r) / 7) * 5 + F.least(r, F.lit(5))).cast("int")


def weekdays_between(start: Column, end: Column) -> Column:
    """Monday-Friday dates in [start, end], both ends included (no holidays)."""
    return weekdays_before(F.date_add(end, 1)) - weekdays_before(start)


def month_start(ts: Column) -> Column:
    """First day of the month of a timestamp, as a DATE."""
    return F.trunc(F.to_date(ts), "month")


def week_start(ts: Column) -> Column:
    """The Monday on or before the date of a timestamp, as a DATE."""
    return F.to_date(F.date_trunc("week", ts))
