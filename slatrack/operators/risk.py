"""How likely a line is to miss its service level, as far as its dispatch tells."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slatrack import config as cfg
from slatrack.config import SlaParams
from slatrack.functions.dates import parse_day_first
from slatrack.functions.sla import city_sla_metro, delivery_deviation, derive_status
from slatrack.functions.text import fold_city
from slatrack.operators.calendar import HolidayIndex, business_days
from slatrack.operators.lines import LINE_KEY, current_rows

# What a miss depends on, from the most telling fact on: business days left at
# dispatch, the weekday of dispatch and the carrier.
FACTS = ("days_left", "weekday", "carrier")
# Days left of lines without a dispatch date, and the most days late that are told apart.
NOT_SENT, LATEST = 99, -3


def dispatch_facts(raw: DataFrame, index: HolidayIndex, keywords: Sequence[str],
                   params: SlaParams = SlaParams()) -> DataFrame:
    """Current lines with a readable sale date: line key, sold, the `FACTS` and the computed outcome."""
    dates = {"sold": "sold_on", "sent": "dispatched_on", "delivered": "delivered_on"}
    lines = (current_rows(raw, ("city", "carrier", "dispatched_on", "delivered_on"))
             .withColumns({name: F.to_date(parse_day_first(F.col(c))) for name, c in dates.items()})
             .where("sold is not null")
             .withColumn("sla_days", city_sla_metro(F.col("city"), keywords, params.main_days, params.other_days)))
    left = F.col("sla_days") - business_days(index, F.col("sold"), F.col("sent"))
    late = delivery_deviation(business_days(index, F.col("sold"), F.col("delivered")), F.col("sla_days"))
    return lines.select(
        *LINE_KEY, "sold", F.when(left < LATEST, LATEST).otherwise(left).alias("days_left"),
        F.dayofweek("sent").alias("weekday"), fold_city(F.col("carrier")).alias("carrier"),
        derive_status(late).alias("outcome")).fillna({"days_left": NOT_SENT, "weekday": 0, "carrier": ""})


def miss_rates(lines: DataFrame, learned: Column, weight: float = 20.0) -> DataFrame:
    """`FACTS` and risk: the share of misses among the `learned` lines that share them.

    Each fact refines the share found without it, which counts like `weight`
    further lines. So a new carrier has the risk of its weekday and days left.
    Every combination in `lines` has a row; without any line to learn from, its risk is 0.5.
    """
    learned = learned & (F.col("outcome") != cfg.STATUS_PENDING)
    counts = lines.groupBy(*FACTS).agg(
        F.count_if(learned).alias("n"), F.count_if(learned & (F.col("outcome") == cfg.STATUS_MISSED)).alias("missed"))
    risk = F.coalesce(counts.agg(F.try_divide(F.sum("missed"), F.sum("n"))).scalar(), F.lit(0.5))
    for depth in range(1, len(FACTS) + 1):
        alike = Window.partitionBy(*FACTS[:depth])  # of the counts, not of the lines
        risk = (F.sum("missed").over(alike) + weight * risk) / (F.sum("n").over(alike) + weight)
    return counts.select(*FACTS, risk.alias("risk"))


def late_risk(raw: DataFrame, index: HolidayIndex, keywords: Sequence[str], start: dt.date,
              params: SlaParams = SlaParams()) -> DataFrame:
    """Risk of a miss for every line sold from `start` on, learned from the lines sold before.

    Returns the line key, outcome and risk (0 to 1). What happens to a scored
    line after its dispatch has no influence on any risk.
    """
    lines = dispatch_facts(raw, index, keywords, params)
    rates = miss_rates(lines, F.col("sold") < F.lit(start))
    return (lines.where(F.col("sold") >= F.lit(start)).join(rates, list(FACTS))
            .select(*LINE_KEY, "outcome", "risk"))
