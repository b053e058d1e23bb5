"""Compliance indicators and breakdowns over prepared rows.

Every breakdown is one hash aggregation: Spark computes partial counts in
each task before the shuffle, so a destination, carrier or account that
holds a third of all rows costs one partial row per task, not a hot
partition. Null group keys are left out unless stated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slatrack import config as cfg
from slatrack.functions.rounding import compliance_rate, mean_or_zero, pct, ratio_pct, round_half_even
from slatrack.operators.running import in_ranges, running_sums


def is_met() -> Column:
    return F.col("status") == cfg.STATUS_MET


def is_missed() -> Column:
    return F.col("status") == cfg.STATUS_MISSED


def is_pending() -> Column:
    return F.col("status") == cfg.STATUS_PENDING


KPI_COLUMNS = ("total", "met", "missed", "pending", "rate", "dispatch_late",
               "dispatch_mean", "delivery_late", "delivery_mean")


def _in(cond: Column | None, c: Column) -> Column:
    return c if cond is None else (cond & c)


def kpi_aggregates(cond: Column | None = None, prefix: str = "") -> list[Column]:
    """Aggregates behind the headline indicators, over rows where `cond` holds."""
    every = F.lit(True) if cond is None else cond
    late_dispatch = _in(cond, F.col("dispatch_dev") > 0)
    late_delivery = _in(cond, F.col("delivery_dev") > 0)
    return [
        F.count_if(every).alias(f"{prefix}total"),
        F.count_if(_in(cond, is_met())).alias(f"{prefix}met"),
        F.count_if(_in(cond, is_missed())).alias(f"{prefix}missed"),
        F.count_if(_in(cond, is_pending())).alias(f"{prefix}pending"),
        F.count_if(late_dispatch).alias(f"{prefix}dispatch_late"),
        F.sum(F.when(late_dispatch, F.col("dispatch_dev"))).alias(f"{prefix}dispatch_sum"),
        F.count_if(late_delivery).alias(f"{prefix}delivery_late"),
        F.sum(F.when(late_delivery, F.col("delivery_dev"))).alias(f"{prefix}delivery_sum"),
    ]


def kpi_values(prefix: str = "") -> list[Column]:
    """The nine indicator columns from `kpi_aggregates` output."""
    def c(name: str) -> Column:
        return F.col(f"{prefix}{name}")

    return [
        c("total").cast("bigint").alias("total"),
        c("met").cast("bigint").alias("met"),
        c("missed").cast("bigint").alias("missed"),
        c("pending").cast("bigint").alias("pending"),
        compliance_rate(c("met"), c("total")).alias("rate"),
        c("dispatch_late").cast("bigint").alias("dispatch_late"),
        mean_or_zero(c("dispatch_sum"), c("dispatch_late")).alias("dispatch_mean"),
        c("delivery_late").cast("bigint").alias("delivery_late"),
        mean_or_zero(c("delivery_sum"), c("delivery_late")).alias("delivery_mean"),
    ]


def kpis(prepared: DataFrame) -> DataFrame:
    """One row of headline indicators; every row counts, copies included.

    rate is met / total * 100, rounded to one decimal by its exact binary
    value. The means are over positive deviations only, rounded half to even.
    Empty input gives zeros.
    """
    return prepared.agg(*kpi_aggregates()).select(*kpi_values())


def kpis_by(prepared: DataFrame, *keys: str) -> DataFrame:
    """Headline indicators per group of `keys`."""
    return (prepared.groupBy(*keys).agg(*kpi_aggregates())
            .select(*keys, *kpi_values()))


def kpis_vs_global(prepared: DataFrame, selection: Column) -> DataFrame:
    """Indicators of a selection and of the whole table, from one scan.

    rate_delta is the selection's rounded rate minus the whole table's
    rounded rate, rounded again; it is repeated on both rows.
    """
    both = prepared.agg(*kpi_aggregates(F.coalesce(selection, F.lit(False)), "s_"),
                        *kpi_aggregates(None, "g_"))
    sel = F.struct(F.lit("selection").alias("scope"), *kpi_values("s_"))
    glob = F.struct(F.lit("global").alias("scope"), *kpi_values("g_"))
    rows = both.select(F.inline(F.array(sel, glob)))
    w = Window.partitionBy()
    sel_rate = F.max(F.when(F.col("scope") == "selection", F.col("rate"))).over(w)
    glob_rate = F.max(F.when(F.col("scope") == "global", F.col("rate"))).over(w)
    return rows.withColumn("rate_delta", round_half_even(sel_rate - glob_rate, 1))


def financial_kpis(prepared: DataFrame) -> DataFrame:
    """Money indicators: sum and mean amount, absolute cost gaps, high-value rows.

    High-value rows have an amount strictly above 1.5 times the mean. The
    mean is a scalar subquery, so the plan is two scans and no join.
    """
    mean_amount = prepared.agg(
        F.coalesce(F.sum("amount").cast("double") / F.count(F.lit(1)), F.lit(0.0)).alias("m"))
    m = mean_amount.scalar()
    return prepared.agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("total_amount"),
        F.coalesce(F.sum(F.abs(F.col("cost_gap"))), F.lit(0)).cast("decimal(38,2)").alias("cost_gap_abs"),
        F.count_if(F.col("amount").cast("double") > F.lit(1.5) * m).cast("bigint").alias("high_value"),
    ).select("total_amount", m.alias("mean_amount"), "cost_gap_abs", "high_value")


def by_city(prepared: DataFrame) -> DataFrame:
    """Compliance per exact city text, largest first; null city left out."""
    return (prepared.where(F.col("city").isNotNull()).groupBy("city")
            .agg(F.count(F.lit(1)).alias("total"), F.count_if(is_met()).alias("met"),
                 F.count_if(is_missed()).alias("missed"))
            .withColumn("rate", pct(F.col("met"), F.col("total")))
            .orderBy(F.desc("total"), F.asc("city")))


def by_carrier(prepared: DataFrame) -> DataFrame:
    """Compliance and mean delivery deviation (zeros included) per carrier."""
    return (prepared.where(F.col("carrier").isNotNull()).groupBy("carrier")
            .agg(F.count(F.lit(1)).alias("total"), F.count_if(is_met()).alias("met"),
                 F.sum("delivery_dev").alias("dev_sum"))
            .select("carrier", "total", "met", pct(F.col("met"), F.col("total")).alias("rate"),
                    mean_or_zero(F.col("dev_sum"), F.col("total")).alias("mean_dev"))
            .orderBy(F.desc("total"), F.asc("carrier")))


def by_month(prepared: DataFrame) -> DataFrame:
    """Compliance per (month number, typed label); years fall together."""
    return (prepared.where(F.col("month_no").isNotNull() & F.col("month_label").isNotNull())
            .groupBy("month_no", "month_label")
            .agg(F.count(F.lit(1)).alias("total"), F.count_if(is_met()).alias("met"))
            .withColumn("rate", pct(F.col("met"), F.col("total")))
            .orderBy("month_no", "month_label"))


def by_year_month(prepared: DataFrame) -> DataFrame:
    """Compliance per calendar year and month of sale, years kept apart."""
    return (prepared.where(F.col("sold_at").isNotNull())
            .groupBy(F.year("sold_at").alias("year"), F.month("sold_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("total"), F.count_if(is_met()).alias("met"),
                 F.count_if(is_missed()).alias("missed"), F.count_if(is_pending()).alias("pending"))
            .withColumn("rate", pct(F.col("met"), F.col("total")))
            .orderBy("year", "month"))


def by_category(prepared: DataFrame) -> DataFrame:
    """Orders, rate, mean delivery deviation and value per category, by value."""
    return (prepared.where(F.col("category").isNotNull()).groupBy("category")
            .agg(F.count(F.lit(1)).alias("orders"), F.count_if(is_met()).alias("met"),
                 F.sum("delivery_dev").alias("dev_sum"), F.sum("amount").alias("amount_sum"))
            .select("category", "orders",
                    pct(F.col("met"), F.col("orders"), 2).alias("rate"),
                    mean_or_zero(F.col("dev_sum"), F.col("orders"), 2).alias("mean_dev"),
                    F.coalesce(F.col("amount_sum"), F.lit(0)).cast("decimal(38,2)").alias("total_amount"))
            .orderBy(F.desc("total_amount"), F.asc("category")))


def category_report(prepared: DataFrame) -> DataFrame:
    """Report table per category: orders, rate and total value, by category."""
    return (prepared.where(F.col("category").isNotNull()).groupBy("category")
            .agg(F.count(F.lit(1)).alias("orders"), F.count_if(is_met()).alias("met"),
                 F.sum("amount").alias("amount_sum"))
            .select("category", "orders", pct(F.col("met"), F.col("orders"), 2).alias("rate"),
                    F.round(F.coalesce(F.col("amount_sum"), F.lit(0)), 2)
                    .cast("decimal(38,2)").alias("total_amount"))
            .orderBy("category"))


def by_customer(prepared: DataFrame) -> DataFrame:
    """Compliance and value per exact customer text, largest first."""
    return (prepared.where(F.col("customer").isNotNull()).groupBy("customer")
            .agg(F.count(F.lit(1)).alias("total"), F.count_if(is_met()).alias("met"),
                 F.count_if(is_missed()).alias("missed"), F.sum("amount").alias("amount_sum"))
            .select("customer", "total", "met", "missed",
                    pct(F.col("met"), F.col("total")).alias("rate"),
                    F.coalesce(F.col("amount_sum"), F.lit(0)).cast("decimal(38,2)").alias("total_amount"))
            .orderBy(F.desc("total"), F.asc("customer")))


def carrier_month_compliance(prepared: DataFrame) -> DataFrame:
    """Compliance and mean delivery deviation per carrier and sale month."""
    return (prepared.where(F.col("carrier").isNotNull() & F.col("sold_at").isNotNull())
            .groupBy("carrier", F.trunc(F.to_date("sold_at"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("total"), F.count_if(is_met()).alias("met"),
                 F.sum("delivery_dev").alias("dev_sum"))
            .select("carrier", "month", "total", "met",
                    pct(F.col("met"), F.col("total")).alias("rate"),
                    mean_or_zero(F.col("dev_sum"), F.col("total")).alias("mean_dev"))
            .orderBy("carrier", "month"))


def city_carrier_compliance(prepared: DataFrame) -> DataFrame:
    """Compliance per (city, carrier) pair with the city's SLA days."""
    return (prepared.where(F.col("city").isNotNull() & F.col("carrier").isNotNull())
            .groupBy("city", "carrier")
            .agg(F.count(F.lit(1)).alias("total"), F.count_if(is_met()).alias("met"),
                 F.count_if(is_missed()).alias("missed"), F.max("sla_days").alias("sla_days"))
            .select("city", "carrier", "total", "met", "missed",
                    pct(F.col("met"), F.col("total")).alias("rate"), "sla_days")
            .orderBy(F.desc("total"), "city", "carrier"))


def pending_by_carrier(prepared: DataFrame) -> DataFrame:
    """Pending rows per carrier, those without delivery date, and the oldest sale."""
    return (prepared.where(is_pending() & F.col("carrier").isNotNull()).groupBy("carrier")
            .agg(F.count(F.lit(1)).alias("pending"),
                 F.count_if(F.col("delivered_at").isNull()).alias("no_delivery"),
                 F.min("sold_at").alias("oldest_sale"))
            .orderBy(F.desc("pending"), "carrier"))


def status_distribution(prepared: DataFrame) -> DataFrame:
    """Rows per exact cleaned status, most frequent first."""
    return (prepared.where(F.col("status").isNotNull()).groupBy("status")
            .agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc("status")))


def deviation_buckets(prepared: DataFrame) -> DataFrame:
    """Three overlapping counts: without dispatch delay, dispatch-late, delivery-late."""
    counts = prepared.agg(F.count(F.lit(1)).alias("total"),
                          F.count_if(F.col("dispatch_dev") > 0).alias("dispatch_late"),
                          F.count_if(F.col("delivery_dev") > 0).alias("delivery_late"))
    buckets = F.array(
        F.struct(F.lit("no_deviation").alias("bucket"),
                 F.greatest(F.col("total") - F.col("dispatch_late"), F.lit(0)).cast("bigint").alias("n")),
        F.struct(F.lit("dispatch_late").alias("bucket"), F.col("dispatch_late").cast("bigint").alias("n")),
        F.struct(F.lit("delivery_late").alias("bucket"), F.col("delivery_late").cast("bigint").alias("n")))
    return counts.select(F.inline(buckets))


def area_distribution(prepared: DataFrame) -> DataFrame:
    """Misses per exact blamed area; a missing area is its own (null) group."""
    return (prepared.where(is_missed()).groupBy("area").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc_nulls_last("area")))


def cause_frequency(prepared: DataFrame) -> DataFrame:
    """Misses per exact non-null cause, most frequent first."""
    return (prepared.where(is_missed() & F.col("cause").isNotNull()).groupBy("cause")
            .agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc("cause")))


def cause_pareto(prepared: DataFrame) -> DataFrame:
    """Pareto table of miss causes with rounded shares and their running sum.

    The running sum adds the rounded shares as whole tenths, so it may end
    at 99.9 or 100.1. Causes are free text and may be many, so they are ranked
    in ranges over all tasks.
    """
    causes = (prepared.where(is_missed() & F.col("cause").isNotNull()).groupBy("cause")
              .agg(F.count(F.lit(1)).alias("n")))
    placed = in_ranges(causes, F.desc("n"), F.asc("cause"))
    share = F.rint(ratio_pct(F.col("n"), placed.agg(F.sum("n")).scalar()) * 10).cast("bigint")
    ranked = running_sums(placed.withColumn("tenths", share), {"rank": F.lit(1), "up_to": F.col("tenths")})
    return ranked.select(F.col("rank").cast("int").alias("rank"), "cause", "n", (F.col("tenths") / 10.0).alias("share"),
                         (F.col("up_to") / 10.0).alias("cumulative")).orderBy("rank")


def top_cause(prepared: DataFrame) -> DataFrame:
    """The most frequent miss cause and its share of misses with a cause.

    One minimum over the counts, so the causes are never ranked.
    """
    causes = (prepared.where(is_missed() & F.col("cause").isNotNull()).groupBy("cause")
              .agg(F.count(F.lit(1)).alias("n")))
    top = causes.agg(F.min(F.struct((-F.col("n")).alias("less"), "cause")).alias("top"), F.sum("n").alias("n_all"))
    n = -F.col("top.less")
    return top.where("top is not null").select(
        "top.cause", n.alias("n"), round_half_even(ratio_pct(n, F.col("n_all")), 1).alias("share"))


def top_k(breakdown: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """First k rows of a breakdown in `order`, numbered from 1.

    `orderBy().limit()` plans as a distributed top-k; the numbering window
    then runs over at most k rows.
    """
    head = breakdown.orderBy(*order).limit(k)
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")


def top_cities(prepared: DataFrame, k: int = 12) -> DataFrame:
    """The k largest cities by volume, with their compliance."""
    return top_k(by_city(prepared), k, [F.desc("total"), F.asc("city")])


def top_carriers(prepared: DataFrame, k: int = 8) -> DataFrame:
    """The k largest carriers by volume, with compliance and mean deviation."""
    return top_k(by_carrier(prepared), k, [F.desc("total"), F.asc("carrier")])


def facet_values(prepared: DataFrame) -> DataFrame:
    """Distinct values offered by each dashboard filter, from one aggregation.

    Facets: carrier, city, category, concept; missed_city and missed_area
    among misses; month, whose value is the month number as text and whose
    label is the greatest label seen with it.
    """
    none = F.lit(None).cast("string")

    def facet(name: str, value: Column, label: Column = none) -> Column:
        return F.struct(F.lit(name).alias("facet"), value.cast("string").alias("value"),
                        label.alias("label"))

    pairs = F.array(
        facet("carrier", F.col("carrier")),
        facet("city", F.col("city")),
        facet("category", F.col("category")),
        facet("concept", F.col("concept")),
        facet("missed_city", F.when(is_missed(), F.col("city"))),
        facet("missed_area", F.when(is_missed(), F.col("area"))),
        facet("month", F.col("month_no"), F.col("month_label")),
    )
    return (prepared.select(F.inline(pairs)).where(F.col("value").isNotNull())
            .groupBy("facet", "value").agg(F.max("label").alias("label"))
            .orderBy("facet", "value"))


def value_bounds(prepared: DataFrame) -> DataFrame:
    """Slider bounds: amount over all rows, delivery deviation over misses."""
    dev = F.when(is_missed(), F.col("delivery_dev"))
    return prepared.agg(F.min("amount").alias("amount_min"), F.max("amount").alias("amount_max"),
                        F.min(dev).alias("dev_min"), F.max(dev).alias("dev_max"))


def area_cause_matrix(prepared: DataFrame) -> DataFrame:
    """Misses per (blamed area, cause), missing values as their own groups, with share of all misses.

    Shows which root causes each area owns; the share total is a scalar
    subquery over the same misses.
    """
    misses = prepared.where(is_missed())
    total = misses.agg(F.count(F.lit(1))).scalar()
    return (misses.groupBy("area", "cause").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("share", round_half_even(ratio_pct(F.col("n"), total), 1))
            .orderBy(F.desc("n"), F.asc_nulls_last("area"), F.asc_nulls_last("cause")))


def financial_by_carrier(prepared: DataFrame) -> DataFrame:
    """Money indicators per carrier: value, mean value, absolute cost gaps and high-value rows.

    High-value rows are those above 1.5 times the mean amount of the whole
    table (a scalar subquery), as in `financial_kpis`.
    """
    mean_all = prepared.agg(
        F.coalesce(F.sum("amount").cast("double") / F.count(F.lit(1)), F.lit(0.0))).scalar()
    return (prepared.where(F.col("carrier").isNotNull()).groupBy("carrier")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("total_amount"),
                 F.coalesce(F.sum(F.abs(F.col("cost_gap"))), F.lit(0)).cast("decimal(38,2)").alias("cost_gap_abs"),
                 F.count_if(F.col("amount").cast("double") > F.lit(1.5) * mean_all).alias("high_value"))
            .withColumn("mean_amount", F.col("total_amount").cast("double") / F.col("rows"))
            .select("carrier", "rows", "total_amount", "mean_amount", "cost_gap_abs", "high_value")
            .orderBy(F.desc("total_amount"), "carrier"))


def compliance_change_drivers(prepared: DataFrame) -> DataFrame:
    """Why compliance changed from one month of sale to the next, by carrier.

    service_effect: the change in the carrier's own rate, at its present share
    of the volume. mix_effect: the change in its share, by how much better or
    worse than the whole it was. A month's effects add up to the change in the
    overall rate. Only months whose preceding month has rows are shown; a
    missing carrier is a carrier of its own.
    """
    months = (prepared.where(F.col("sold_at").isNotNull())
              .groupBy(F.trunc(F.to_date("sold_at"), "month").alias("month"), "carrier")
              .agg(F.count("*").alias("rows"), F.count_if(is_met()).alias("met")))
    # Each count stands for its own month and, as the month before, for the next one.
    either = months.select("carrier", "rows", "met", F.posexplode(F.array("month", F.add_months("month", 1)))
                           .alias("later", "month"))
    both = either.groupBy("month", "carrier").agg(
        *(F.sum(F.when(F.col("later") == k, F.col(c)).otherwise(0)).alias(name) for name, k, c in (
            ("rows", 0, "rows"), ("met", 0, "met"), ("prev_rows", 1, "rows"), ("prev_met", 1, "met"))))
    month = Window.partitionBy("month")
    n, before, met_before = (F.sum(c).over(month) for c in ("rows", "prev_rows", "prev_met"))
    both = both.withColumns({"all_rows": n, "all_prev": before, "all_prev_met": met_before}).where(
        "all_rows > 0 and all_prev > 0")
    rate, prev = ratio_pct(F.col("met"), F.col("rows")), ratio_pct(F.col("prev_met"), F.col("prev_rows"))
    now, then = F.coalesce(rate, prev), F.coalesce(prev, rate)
    share, prev_share = F.col("rows") / F.col("all_rows"), F.col("prev_rows") / F.col("all_prev")
    return both.select("month", "carrier", "rows", "prev_rows", F.round(share * (now - then), 9).alias("service_effect"),
                       F.round((share - prev_share) * (then - ratio_pct(F.col("all_prev_met"), F.col("all_prev"))), 9)
                       .alias("mix_effect"))
