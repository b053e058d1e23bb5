"""Cleaning and SLA derivation of landed shipment rows.

Two profiles share the same cleaning:

* `recorded` (the running dashboard): calendar lead times from the sale,
  the accent-sensitive three-city SLA, and the status typed in the sheet.
* `computed` (the documented rules): holiday-aware business days, the
  metro-zone SLA, and status and blame derived from the deviations.

Both are narrow projections over the landed rows: no shuffle and no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatrack import config as cfg
from slatrack.config import SlaParams
from slatrack.functions.dates import calendar_days, parse_day_first
from slatrack.functions.sla import (
    city_sla_metro, city_sla_simple, delivery_deviation, derive_area, derive_status,
    dispatch_deviation, normalize_area, normalize_status,
)
from slatrack.functions.text import parse_amount, parse_signed_amount, ustrip
from slatrack.operators.calendar import HolidayIndex, with_business_days

_MONTH_FORMS = tuple(
    form for m in cfg.MONTHS_ES for form in (m, m.capitalize(), m.upper()))


def _month_titles() -> Column:
    return F.array(*[F.lit(m.capitalize()) for m in cfg.MONTHS_ES])


# Columns of the recorded prepared table, in order.
RECORDED_COLUMNS = (
    "load_id", "row_idx", "order_no", "sold_at", "dispatched_at", "delivered_at",
    "month_no", "month_label", "customer", "product", "category", "concept", "city",
    "carrier", "cause", "amount", "cost_gap", "dispatch_days", "delivery_days",
    "sla_days", "dispatch_dev", "delivery_dev", "status", "area",
)

# Columns of the computed prepared table, in order.
COMPUTED_COLUMNS = (
    "load_id", "row_idx", "order_no", "sold_at", "delivered_at", "city", "carrier",
    "dispatch_days", "delivery_days", "sla_days", "dispatch_dev", "delivery_dev",
    "status", "area",
)


def has_any_value(cols: Sequence[str] = cfg.SHEET_COLUMNS) -> Column:
    """True when at least one of the sheet columns is not null."""
    return F.coalesce(*[F.col(c) for c in cols]).isNotNull()


def has_order(order_no: Column) -> Column:
    """True when the stripped order number is neither null, '' nor 'nan'."""
    s = ustrip(order_no)
    return order_no.isNotNull() & ~s.isin(*cfg.EMPTY_ORDER_TEXTS)


def kept(raw: DataFrame) -> Column:
    """Rows that cleaning keeps: not all-empty, with an order number.

    A row with an order number is never all-empty, so the order test alone
    decides; the scan then reads only the columns a query uses.
    """
    return has_order(F.col("order_no"))


def month_number(label: Column, sold_at: Column) -> Column:
    """Month 1-12 from a Spanish month name in exact lower, Title or UPPER case,
    else from the sale date."""
    by_name = F.when(label.isin(*_MONTH_FORMS),
                     F.array_position(F.array(*[F.lit(m) for m in cfg.MONTHS_ES]), F.lower(label)))
    return F.coalesce(by_name.cast("int"), F.month(sold_at))


def month_label_filled(label: Column, sold_at: Column) -> Column:
    """The typed month label; a missing one becomes the sale month's Title-case name."""
    m = F.month(sold_at)
    return F.coalesce(label, F.when(m.isNotNull(), F.element_at(_month_titles(), m)))


def lacks(df: DataFrame, *columns: str) -> Column:
    """True for rows whose source has none of these sheet columns.

    Sources that differ mark theirs in `has_<column>`; without that mark, a
    column is there.
    """
    marks = [f"has_{c}" for c in columns]
    if not set(marks) <= set(df.columns):
        return F.lit(False)
    return ~F.greatest(*(F.col(m) for m in marks)) if len(marks) > 1 else ~F.col(marks[0])


def clean(raw: DataFrame) -> DataFrame:
    """Keep cleanable rows and parse the fields both profiles share.

    Adds order_no (stripped), sold_at, dispatched_at, delivered_at; keeps
    all landed columns, so later steps can still see the typed text. A sheet
    column that the table lacks is null and marked as missing; without order
    numbers, every row that isn't empty is kept.
    """
    present = [c for c in cfg.SHEET_COLUMNS if c in raw.columns]
    absent = {c: F.lit(None).cast("string") for c in cfg.SHEET_COLUMNS if c not in present}
    if absent:
        absent |= {f"has_{c}": F.lit(c in present) for c in cfg.SHEET_COLUMNS}
    rows = raw.where(kept(raw) if "order_no" in present else has_any_value(present))
    return parse_common(rows.withColumns(absent) if absent else rows)


def parse_common(raw: DataFrame) -> DataFrame:
    """Parse the shared fields of every landed row, without dropping any."""
    return (raw
            .withColumns({
                "order_text": F.col("order_no"),
                "order_no": ustrip(F.col("order_no")),
                "sold_at": parse_day_first(F.col("sold_on")),
                "dispatched_at": parse_day_first(F.col("dispatched_on")),
                "delivered_at": parse_day_first(F.col("delivered_on")),
            }))


def recorded_fields(cleaned: DataFrame, core_keywords: Sequence[str],
                    params: SlaParams = SlaParams()) -> DataFrame:
    """Add the recorded-profile fields to cleaned rows (landed text kept as *_text).

    Where a source has neither a month nor a sale date, every row counts as
    January; where it names no blamed area or no cause, these are empty.
    """
    undated = lacks(cleaned, "month_label", "sold_on")
    df = cleaned.withColumns({
        "month_text": F.col("month_label"),
        "status_text": F.col("status"),
        "area_text": F.coalesce("area", "area_alt"),
        "amount_text": F.col("amount"),
        "cost_gap_text": F.col("cost_gap"),
        "status_stripped": ustrip(F.col("status")),
    })
    df = df.withColumns({
        "month_no": F.when(undated, 1).otherwise(month_number(F.col("month_text"), F.col("sold_at"))),
        "month_label": F.when(undated, cfg.MONTHS_ES[0].capitalize()).otherwise(
            month_label_filled(F.col("month_text"), F.col("sold_at"))),
        "cause": F.when(lacks(cleaned, "cause"), "").otherwise(F.col("cause")),
        "amount": parse_amount(F.col("amount_text")),
        "cost_gap": parse_signed_amount(F.col("cost_gap_text")),
        "dispatch_days": calendar_days(F.col("sold_at"), F.col("dispatched_at")),
        "delivery_days": calendar_days(F.col("sold_at"), F.col("delivered_at")),
        "sla_days": city_sla_simple(F.col("city"), core_keywords, params.main_days, params.other_days),
        "status": normalize_status(F.col("status_stripped"), F.col("delivered_at"), stripped=True),
    })
    return df.withColumns({
        "delivery_dev": F.greatest(F.col("delivery_days") - F.col("sla_days"), F.lit(0)),
        "dispatch_dev": dispatch_deviation(F.col("dispatch_days"), params.warehouse_days),
        "area": F.when(lacks(cleaned, "area", "area_alt"), "").otherwise(
            normalize_area(F.col("area_text"), F.col("status"))),
    })


def prepare_recorded(raw: DataFrame, core_keywords: Sequence[str],
                     params: SlaParams = SlaParams(), extra: Sequence[str] = ()) -> DataFrame:
    """Prepared table of the recorded profile, one row per kept landed row.

    Re-sent copies are kept: every landed row counts. `extra` names further
    columns to carry (for example source_file or landed_at).
    """
    df = recorded_fields(clean(raw), core_keywords, params)
    return df.select(*RECORDED_COLUMNS, *extra)


def computed_fields(cleaned: DataFrame, index: HolidayIndex, metro_keywords: Sequence[str],
                    params: SlaParams = SlaParams(), prefix: str = "") -> DataFrame:
    """Add the computed-profile fields, named with `prefix`, to cleaned rows."""
    p = prefix
    df = with_business_days(cleaned, index, "sold_at",
                            {f"{p}dispatch_days": "dispatched_at", f"{p}delivery_days": "delivered_at"})
    df = df.withColumn(f"{p}sla_days", city_sla_metro(F.col("city"), metro_keywords,
                                                      params.main_days, params.other_days))
    df = df.withColumns({
        f"{p}dispatch_dev": dispatch_deviation(F.col(f"{p}dispatch_days"), params.warehouse_days),
        f"{p}delivery_dev": delivery_deviation(F.col(f"{p}delivery_days"), F.col(f"{p}sla_days")),
    })
    return df.withColumns({
        f"{p}status": derive_status(F.col(f"{p}delivery_dev")),
        f"{p}area": derive_area(F.col(f"{p}dispatch_dev"), F.col(f"{p}delivery_dev"), F.col("carrier")),
    })


def prepare_computed(raw: DataFrame, holidays: DataFrame, keywords: Sequence[str],
                     params: SlaParams = SlaParams()) -> DataFrame:
    """Prepared table of the computed profile, one row per kept landed row."""
    index = HolidayIndex(holidays)
    return computed_fields(clean(raw), index, keywords, params).select(*COMPUTED_COLUMNS)
