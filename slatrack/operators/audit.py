"""Load audits: rejected rows, load quality, unmapped texts, lateness, copies.

All are single aggregations (or a narrow explode) over landed rows, so they
run beside the daily load at the cost of one extra scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatrack.config import SlaParams
from slatrack.functions.dates import parse_day_first
from slatrack.functions.sla import city_sla_metro, city_sla_simple
from slatrack.functions.text import amount_number, grouped_amount, is_blank, parse_amount
from slatrack.operators.metrics import is_met, is_missed, is_pending
from slatrack.operators.prepare import (
    _MONTH_FORMS, has_any_value, has_order, parse_common, recorded_fields,
)

REASONS = ("empty_row", "no_order", "bad_sale_date", "bad_dispatch_date",
           "bad_delivery_date", "bad_amount")


def unreadable_date(text: Column) -> Column:
    """Typed, non-blank date text that does not parse."""
    return ~is_blank(text) & parse_day_first(text).isNull()


def unreadable_amount(text: Column) -> Column:
    """Typed, non-blank amount that yields no number from its digits and '.'."""
    return ~is_blank(text) & amount_number(text).isNull()


def rejection_reasons(raw: DataFrame, non_empty: Column | None = None) -> DataFrame:
    """One row per (landed row, reason it is rejected or partly unreadable).

    'empty_row' and 'no_order' rows are dropped by cleaning; the other
    reasons flag kept rows whose sale, dispatch or delivery date or whose
    amount cannot be read, with the offending text as raw_value. The
    emptiness test reads all 21 sheet columns; a caller may compute it
    earlier (next to the scan) and pass it as `non_empty`.
    """
    empty = ~(has_any_value() if non_empty is None else non_empty)
    no_order = ~empty & ~has_order(F.col("order_no"))
    keeps = ~empty & ~no_order
    none = F.lit(None).cast("string")

    def reason(name: str, cond: Column, value: Column) -> Column:
        return F.when(cond, F.struct(F.lit(name).alias("reason"), value.alias("raw_value")))

    flags = F.array(
        reason("empty_row", empty, none),
        reason("no_order", no_order, none),
        reason("bad_sale_date", keeps & unreadable_date(F.col("sold_on")), F.col("sold_on")),
        reason("bad_dispatch_date", keeps & unreadable_date(F.col("dispatched_on")), F.col("dispatched_on")),
        reason("bad_delivery_date", keeps & unreadable_date(F.col("delivered_on")), F.col("delivered_on")),
        reason("bad_amount", keeps & unreadable_amount(F.col("amount")), F.col("amount")),
    )
    present = F.filter(flags, lambda x: x.isNotNull())
    # A row without reasons generates no output rows; no separate filter is
    # needed, so the checks stay in this projection wherever it runs.
    return raw.select("load_id", "row_idx", F.inline(present))


def quality_profile(raw: DataFrame, core_keywords: Sequence[str],
                    params: SlaParams = SlaParams()) -> DataFrame:
    """Per load: kept rows by status, missing deliveries, unreadable texts, dropped rows.

    A load of which nothing is kept has a row too.
    """
    keeps = has_order(F.col("order_no"))
    rows = recorded_fields(parse_common(raw), core_keywords, params).withColumn("_kept", keeps)
    k = F.col("_kept")
    known = is_met() | is_missed() | is_pending()
    return (rows.groupBy("load_id")
            .agg(F.count_if(k).alias("rows"),
                 F.count_if(k & is_met()).alias("met"),
                 F.count_if(k & is_missed()).alias("missed"),
                 F.count_if(k & is_pending()).alias("pending"),
                 F.count_if(k & ~known).alias("other_status"),
                 F.count_if(k & F.col("delivered_at").isNull()).alias("no_delivery"),
                 F.count_if(k & unreadable_amount(F.col("amount_text"))).alias("bad_amount"),
                 F.count_if(k & unreadable_date(F.col("sold_on"))).alias("bad_sale_date"),
                 F.count_if(~k).alias("dropped"))
            .orderBy("load_id"))


def unmapped_values(prepared_with_text: DataFrame) -> DataFrame:
    """Status and month texts that cleaning cannot map, with row counts.

    Expects prepared rows that still carry the typed month as `month_text`.
    """
    known_status = is_met() | is_missed() | is_pending()
    pairs = F.array(
        F.when(~known_status & F.col("status").isNotNull(),
               F.struct(F.lit("status").alias("field"), F.col("status").alias("value"))),
        F.when(F.col("month_text").isNotNull() & ~F.col("month_text").isin(*_MONTH_FORMS),
               F.struct(F.lit("month_label").alias("field"), F.col("month_text").alias("value"))),
    )
    return (prepared_with_text.select(F.inline(F.filter(pairs, lambda x: x.isNotNull())))
            .groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))
            .orderBy("field", F.desc("n"), "value"))


def late_rows_report(raw: DataFrame) -> DataFrame:
    """Rows per landing month by months between sale and landing (may be negative)."""
    sold = parse_day_first(F.col("sold_on"))
    lag = ((F.year("landed_at") * 12 + F.month("landed_at"))
           - (F.year(sold) * 12 + F.month(sold)))
    return (raw.where(sold.isNotNull())
            .groupBy(F.trunc(F.to_date("landed_at"), "month").alias("landing_month"),
                     lag.cast("int").alias("lag_months"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .orderBy("landing_month", "lag_months"))


def amount_reading_review(raw: DataFrame) -> DataFrame:
    """Per load: its money total as typed, and with dots and commas read as thousands separators.

    `changed` counts the kept rows whose two readings differ.
    """
    plain, grouped = parse_amount(F.col("amount")), grouped_amount(F.col("amount"))
    return (raw.where(has_order(F.col("order_no"))).groupBy("load_id")
            .agg(F.min("source_file").alias("source_file"), F.count("*").alias("rows"),
                 F.count_if(plain != grouped).alias("changed"), F.sum(plain).cast("decimal(38,2)").alias("plain_total"),
                 F.sum(grouped).cast("decimal(38,2)").alias("grouped_total")).orderBy("load_id"))


def duplicate_rows_report(raw: DataFrame) -> DataFrame:
    """Per load with repeated sheet rows: rows, distinct rows, copies, all-identical.

    Copies of a sheet row are compared through two independent 64-bit
    hashes of the whole row, nulls included: a (load, row) group is
    identical when the smallest and largest of both hashes agree, which a
    differing copy escapes only with a 128-bit collision. Only the key, a
    count and four longs per group are shuffled, not the rows, and both
    aggregations combine partially before their shuffle.
    """
    # Hashes skip nulls, so each column's null flag is hashed as well.
    cols = [x for c in raw.columns for x in (F.col(c), F.col(c).isNull())]
    h1 = F.xxhash64(*cols)
    h2 = F.xxhash64(F.lit("second hash"), *cols)
    per_row = (raw.groupBy("load_id", "row_idx")
               .agg(F.count(F.lit(1)).alias("n"), F.min(h1).alias("lo1"), F.max(h1).alias("hi1"),
                    F.min(h2).alias("lo2"), F.max(h2).alias("hi2")))
    same = (F.col("lo1") == F.col("hi1")) & (F.col("lo2") == F.col("hi2"))
    return (per_row.groupBy("load_id")
            .agg(F.sum("n").cast("bigint").alias("rows"),
                 F.count(F.lit(1)).alias("distinct_rows"),
                 F.bool_and((F.col("n") == 1) | same).alias("identical"))
            .withColumn("copies", F.col("rows") - F.col("distinct_rows"))
            .where(F.col("copies") > 0)
            .select("load_id", "rows", "distinct_rows", "copies", "identical")
            .orderBy("load_id"))


def city_sla_zones(raw: DataFrame, core_keywords: Sequence[str], all_keywords: Sequence[str],
                   params: SlaParams = SlaParams()) -> DataFrame:
    """Per distinct city text: rows and the SLA each rule assigns to it.

    The rules run on the aggregated cities, not on every row.
    """
    cities = (raw.where(F.col("city").isNotNull()).groupBy("city")
              .agg(F.count(F.lit(1)).alias("rows")))
    return (cities
            .withColumn("simple_sla", city_sla_simple(F.col("city"), core_keywords,
                                                      params.main_days, params.other_days))
            .withColumn("metro_sla", city_sla_metro(F.col("city"), all_keywords,
                                                    params.main_days, params.other_days))
            .withColumn("differs", F.col("simple_sla") != F.col("metro_sla"))
            .orderBy(F.desc("rows"), "city"))
