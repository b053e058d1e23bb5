"""Orders and lines as they stand today, from the latest upload of each line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatrack import config as cfg
from slatrack.config import SlaParams
from slatrack.functions.dates import parse_day_first
from slatrack.functions.sla import city_sla_metro
from slatrack.operators.calendar import HolidayIndex, business_days
from slatrack.operators.lines import LINE_KEY, current_rows
from slatrack.operators.prepare import clean, recorded_fields


def last_landing(raw: DataFrame) -> Column:
    """The date on which the newest upload landed."""
    return F.to_date(raw.agg(F.max("landed_at")).scalar())


def overdue_lines(raw: DataFrame, index: HolidayIndex, keywords: Sequence[str],
                  params: SlaParams = SlaParams()) -> DataFrame:
    """Lines without a delivery whose business days since the sale exceed the service level.

    Days count up to the newest landing. A delivery that a later upload reports
    closes a line; the typed status plays no part.
    """
    lines = current_rows(raw, ("city", "carrier", "delivered_on"))
    sold = parse_day_first(F.col("sold_on"))
    still_open = lines.where(sold.isNotNull() & parse_day_first(F.col("delivered_on")).isNull())
    sla = city_sla_metro(F.col("city"), keywords, params.main_days, params.other_days)
    return (still_open.select(*LINE_KEY, "city", "carrier",
                              business_days(index, sold, last_landing(raw)).alias("open_days"), sla.alias("sla_days"))
            .withColumn("overdue_days", F.col("open_days") - F.col("sla_days")).where("overdue_days > 0"))


def order_fulfilment(raw: DataFrame, core_keywords: Sequence[str]) -> DataFrame:
    """One row per order: it is missed if any line is, and met only if every line is.

    '1001.0' and '1001' are one order. completed_at is the last delivery, null
    until every line is delivered.
    """
    lines = recorded_fields(clean(current_rows(raw, cfg.SHEET_COLUMNS)), core_keywords)
    status, every = F.col("status"), F.count("*")
    return (lines.groupBy(F.regexp_replace("order_no", r"\.0$", "").alias("order_no"))
            .agg(every.alias("lines"), F.count("delivered_at").alias("delivered"), F.min("sold_at").alias("first_sale"),
                 F.when(F.count("delivered_at") == every, F.max("delivered_at")).alias("completed_at"),
                 F.when(F.max(status == cfg.STATUS_MISSED), cfg.STATUS_MISSED)
                 .when(F.min(status == cfg.STATUS_MET), cfg.STATUS_MET).otherwise(cfg.STATUS_PENDING).alias("status"),
                 F.sum("amount").cast("decimal(38,2)").alias("total_amount")))
