"""How shipments move: backlogs by day, delivery times, and compliance under other service levels.

Each report first counts rows by the few values that matter to it, and works on
those counts. No row is copied for every day or setting.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slatrack.functions.dates import parse_day_first
from slatrack.functions.rounding import compliance_rate
from slatrack.operators.calendar import HolidayIndex, business_days
from slatrack.operators.lines import current_rows
from slatrack.operators.orders import last_landing


def _dated_lines(raw: DataFrame) -> DataFrame:
    """Current lines with a readable sale date: carrier, sold, dispatched and delivered as dates."""
    texts = {"sold": "sold_on", "dispatched": "dispatched_on", "delivered": "delivered_on"}
    return (current_rows(raw, ("carrier", "dispatched_on", "delivered_on"))
            .select("carrier", *(F.to_date(parse_day_first(F.col(c))).alias(name) for name, c in texts.items()))
            .where("sold is not null"))


def daily_backlog(raw: DataFrame) -> DataFrame:
    """Open lines per carrier and day, waiting for dispatch or in transit.

    A line is open from its sale until the day before its delivery, and in
    transit from its dispatch. Days run from the carrier's first sale to the
    newest landing, quiet days included. opened and closed are the day's
    changes. A missing carrier is a carrier of its own.
    """
    lines = _dated_lines(raw).withColumn("today", last_landing(raw))
    span = lines.groupBy("carrier").agg(F.min("sold").alias("first"), F.first("today").alias("today"))
    days = span.where("first <= today").select(
        "carrier", F.explode(F.sequence("first", "today")).alias("day"), *(F.lit(0).alias(c) for c in ("opened", "closed", "sent")))
    was_open = F.col("delivered").isNull() | (F.col("delivered") > F.col("sold"))
    sent = F.greatest("sold", "dispatched")
    travelled = F.col("dispatched").isNotNull() & (F.col("delivered").isNull() | (sent < F.col("delivered")))

    def event(day, opened, closed, in_transit):
        return F.struct(day.alias("day"), F.lit(opened).alias("opened"), F.lit(closed).alias("closed"),
                        in_transit.alias("sent"))

    events = lines.where(was_open).select("carrier", F.inline(F.array(
        event(F.col("sold"), 1, 0, F.lit(0)), event(F.col("delivered"), 0, 1, -travelled.cast("int")),
        event(F.when(travelled, sent), 0, 0, F.lit(1))))).where("day is not null")
    changes = (events.union(days).groupBy("carrier", "day")
               .agg(*(F.sum(c).alias(c) for c in ("opened", "closed", "sent"))))
    so_far = Window.partitionBy("carrier").orderBy("day")  # one row a day
    in_transit = F.sum("sent").over(so_far)
    return (changes.select("carrier", "day", (F.sum(F.col("opened") - F.col("closed")).over(so_far) - in_transit).alias("waiting"),
                           in_transit.alias("in_transit"), "opened", "closed")
            .where(F.col("day") <= last_landing(raw)))


def delivery_time_curve(raw: DataFrame, index: HolidayIndex) -> DataFrame:
    """Share of a carrier's lines still undelivered after each number of business days.

    The Kaplan-Meier estimate: an open line counts as undelivered for as long as
    it has been open, and says nothing of later days.
    """
    lines = _dated_lines(raw).where("carrier is not null")
    days = business_days(index, F.col("sold"), F.coalesce("delivered", last_landing(raw)))
    counts = (lines.groupBy("carrier", days.alias("day"))
              .agg(F.count("*").alias("lines"), F.count("delivered").alias("delivered")))
    later = Window.partitionBy("carrier").orderBy(F.desc("day"))
    at_risk = counts.withColumn("at_risk", F.sum("lines").over(later)).where("delivered > 0")
    left = F.product(1 - F.col("delivered") / F.col("at_risk")).over(Window.partitionBy("carrier").orderBy("day"))
    return at_risk.select("carrier", "day", "at_risk", "delivered", left.alias("undelivered"))


def sla_what_if(computed: DataFrame, dispatch_limits: Sequence[int] = (1, 2, 3, 4, 5), main_days: Sequence[int] = (1, 2, 3),
                other_days: Sequence[int] = (3, 4, 5), main: int = 3) -> DataFrame:
    """Compliance and blame for every combination of service levels.

    `computed` holds prepared rows of the computed profile, where places in the
    near zone have `main` as their sla_days. Rows are counted by zone and days
    first, and each combination reads those counts. An empty table gives zeros.
    """
    cap = 1 + max(*dispatch_limits, *main_days, *other_days)  # beyond every limit
    dispatch, delivery = (F.when(F.col(c) > cap, cap).otherwise(F.col(c)) for c in ("dispatch_days", "delivery_days"))
    counts = (computed.groupBy((F.col("sla_days") == main).alias("near"), dispatch.alias("dispatch"), delivery.alias("delivery"))
              .agg(F.count("*").alias("n")))
    settings = F.array(*(F.struct(F.lit(a).alias("dispatch_limit"), F.lit(b).alias("main_days"), F.lit(c).alias("other_days"))
                         for a, b, c in product(dispatch_limits, main_days, other_days)))
    none = computed.sparkSession.range(1).select(
        F.lit(True), F.lit(None).cast("int"), F.lit(None).cast("int"), F.lit(0).cast("long"))
    late = F.coalesce(F.col("delivery") > F.when(F.col("near"), F.col("main_days")).otherwise(F.col("other_days")), F.lit(False))
    slow = F.coalesce(F.col("dispatch") > F.col("dispatch_limit"), F.lit(False))
    kinds = {"total": F.lit(True), "met": F.col("delivery").isNotNull() & ~late, "missed": late,
             "pending": F.col("delivery").isNull(), "warehouse": slow & ~late, "mixed": slow & late, "transport": late & ~slow}
    return (counts.union(none).select("*", F.inline(settings)).groupBy("dispatch_limit", "main_days", "other_days")
            .agg(*(F.sum(F.when(c, F.col("n")).otherwise(0)).alias(name) for name, c in kinds.items()))
            .select("dispatch_limit", "main_days", "other_days", "total", "met", "missed", "pending",
                    compliance_rate(F.col("met"), F.col("total")).alias("rate"), "warehouse", "mixed", "transport"))
