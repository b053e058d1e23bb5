"""Alerts and recommendations as a findings table.

Every rule reads one "facts" row: the headline indicators, the carriers under
the minimum rate and the most blamed area. Grouping sets count all rows, each
carrier and each area in one scan. A rule is a condition and a finding struct
over that row, so all rules together cost one scan, however many there are.
Each rule yields zero or one row; empty input yields no findings.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatrack.config import AlertParams
from slatrack.functions.rounding import ratio_pct, round_half_even
from slatrack.operators.metrics import kpi_aggregates, kpi_values

FINDING_COLUMNS = ("rule", "severity", "subject", "value", "threshold", "message")

Rule = Callable[[AlertParams], tuple[Column, Column]]


def facts(prepared: DataFrame, params: AlertParams = AlertParams(),
          needs: frozenset[str] = frozenset({"kpis", "low", "top_area"})) -> DataFrame:
    """One row of the facts the rules read; `needs` names the parts to compute.

    `kpis`: the headline indicators. `low`: (n, names) of carriers under the
    minimum rate, names in key order. `top_area`: (area, n, all misses) of the
    largest miss group (ties to the smaller area, a missing area last), null
    without misses.
    """
    sets = [[c for c in ("carrier", "area") if c == {"low": "carrier", "top_area": "area"}.get(n)]
            for n in ("kpis", "low", "top_area") if n in needs or n == "kpis" and "top_area" in needs]
    groups = prepared.groupingSets(sets, "carrier", "area").agg(
        *kpi_aggregates(), F.grouping("carrier").alias("all_carriers"), F.grouping("area").alias("all_areas"))
    by_carrier, by_area = F.col("all_carriers") == 0, F.col("all_areas") == 0
    low = by_carrier & F.col("carrier").isNotNull() & (
        ratio_pct(F.col("met"), F.col("total")) < params.min_carrier_rate)
    area = F.struct((-F.col("missed")).alias("less"), F.col("area").isNull().alias("unnamed"), "area")
    row = groups.agg(
        F.max(F.when(~by_carrier & ~by_area, F.struct(*kpi_values()))).alias("all"),
        F.struct(F.count_if(low).alias("n"), F.array_join(
            F.array_sort(F.collect_list(F.when(low, F.col("carrier")))), ", ").alias("names")).alias("low"),
        F.min(F.when(by_area & (F.col("missed") > 0), area)).alias("top"))
    top = F.struct("top.area", (-F.col("top.less")).alias("n"), "all.missed")
    return row.select("all.*", "low", F.when(F.col("top").isNotNull(), top).alias("top_area"))


def _finding(rule: str, severity: Column | str, subject: Column | None, value: Column,
             threshold: Column | float | None, message: Column) -> Column:
    sev = F.lit(severity) if isinstance(severity, str) else severity
    thr = threshold if isinstance(threshold, Column) else F.lit(threshold)
    return F.struct(F.lit(rule).alias("rule"), sev.alias("severity"),
                    (subject if subject is not None else F.lit(None)).cast("string").alias("subject"),
                    value.cast("double").alias("value"), thr.cast("double").alias("threshold"),
                    message.alias("message"))


def _any_rows() -> Column:
    return F.col("total") > 0


def compliance_rule(p: AlertParams) -> tuple[Column, Column]:
    t = p.min_compliance
    return (_any_rows() & (F.col("rate") < t),
            _finding("compliance", "error", None, F.col("rate"), t,
                     F.format_string("Compliance is %.1f%%, below the %.1f%% target", F.col("rate"), F.lit(t))))


def deviation_rule(p: AlertParams) -> tuple[Column, Column]:
    t = p.max_deviation
    return (_any_rows() & (F.col("delivery_mean") > t),
            _finding("delivery_deviation", "warning", None, F.col("delivery_mean"), t,
                     F.format_string("Late deliveries run %.1f days over their SLA on average (allowed %.1f)",
                                     F.col("delivery_mean"), F.lit(t))))


def carriers_rule(p: AlertParams) -> tuple[Column, Column]:
    t = p.min_carrier_rate
    n, names = F.col("low.n"), F.col("low.names")
    return (F.coalesce(n > 0, F.lit(False)),
            _finding("carriers", "warning", names, n, t,
                     F.format_string("%d carrier(s) below %.0f%% compliance: %s", n, F.lit(t), names)))


def pending_rule(p: AlertParams) -> tuple[Column, Column]:
    t = p.max_pending
    return (_any_rows() & (F.col("pending") > t),
            _finding("pending", "info", None, F.col("pending"), t,
                     F.format_string("%d shipments are still pending", F.col("pending"))))


def compliance_band_rule(p: AlertParams) -> tuple[Column, Column]:
    crit, target, rate = p.critical_compliance, p.min_compliance, F.col("rate")
    severity = F.when(rate < crit, "error").when(rate < target, "warning").otherwise("success")
    threshold = F.when(rate < crit, F.lit(crit)).otherwise(F.lit(target))
    message = (F.when(rate < crit, F.format_string(
                   "Compliance %.1f%% is critical: review the whole delivery chain", rate))
               .when(rate < target, F.format_string(
                   "Compliance %.1f%% is under target: focus on the worst carriers and cities", rate))
               .otherwise(F.format_string("Compliance %.1f%% meets the target", rate)))
    return _any_rows(), _finding("compliance_band", severity, None, rate, threshold, message)


def recommend_deviation_rule(p: AlertParams) -> tuple[Column, Column]:
    t = p.recommend_deviation
    return (_any_rows() & (F.col("delivery_mean") > t),
            _finding("recommend_deviation", "warning", None, F.col("delivery_mean"), t,
                     F.format_string("Late deliveries average %.1f days over SLA: "
                                     "review transit times with carriers", F.col("delivery_mean"))))


def top_area_rule(p: AlertParams) -> tuple[Column, Column]:
    area = F.col("top_area.area")
    share = round_half_even(ratio_pct(F.col("top_area.n"), F.col("top_area.missed")), 1)
    return (F.col("top_area").isNotNull(),
            _finding("top_area", "info", area, share, None,
                     F.format_string("%s carries %.1f%% of the misses",
                                     F.coalesce(area, F.lit("An unassigned area")), share)))


ALL_RULES: tuple[Rule, ...] = (compliance_rule, deviation_rule, carriers_rule, pending_rule,
                               compliance_band_rule, recommend_deviation_rule, top_area_rule)

# The facts each rule reads.
NEEDS = {compliance_rule: {"kpis"}, deviation_rule: {"kpis"}, carriers_rule: {"low"},
         pending_rule: {"kpis"}, compliance_band_rule: {"kpis"}, recommend_deviation_rule: {"kpis"},
         top_area_rule: {"top_area"}}


def emit(prepared: DataFrame, rules: tuple[Rule, ...], params: AlertParams = AlertParams()) -> DataFrame:
    """The findings of `rules` over prepared rows, one row per rule that fires."""
    needs = frozenset().union(*(NEEDS[r] for r in rules))
    structs = [F.when(cond, finding) for cond, finding in (r(params) for r in rules)]
    fired = F.filter(F.array(*structs), lambda x: x.isNotNull())
    return facts(prepared, params, needs).select(F.inline(fired))


def alert_compliance(prepared: DataFrame, params: AlertParams = AlertParams()) -> DataFrame:
    """Error when the rounded compliance rate is below the minimum."""
    return emit(prepared, (compliance_rule,), params)


def alert_deviation(prepared: DataFrame, params: AlertParams = AlertParams()) -> DataFrame:
    """Warning when late deliveries are late by more than the allowed mean days."""
    return emit(prepared, (deviation_rule,), params)


def alert_carriers(prepared: DataFrame, params: AlertParams = AlertParams()) -> DataFrame:
    """One warning naming, in key order, every carrier under the minimum rate."""
    return emit(prepared, (carriers_rule,), params)


def alert_pending(prepared: DataFrame, params: AlertParams = AlertParams()) -> DataFrame:
    """Information when more shipments than allowed are still pending."""
    return emit(prepared, (pending_rule,), params)


def recommend_compliance(prepared: DataFrame, params: AlertParams = AlertParams()) -> DataFrame:
    """One recommendation whose severity follows the compliance band."""
    return emit(prepared, (compliance_band_rule,), params)


def recommend_deviation(prepared: DataFrame, params: AlertParams = AlertParams()) -> DataFrame:
    """Recommend transit action when late deliveries average over the limit."""
    return emit(prepared, (recommend_deviation_rule,), params)


def recommend_area(prepared: DataFrame, params: AlertParams = AlertParams()) -> DataFrame:
    """Name the area blamed most often for misses and its share of all misses."""
    return emit(prepared, (top_area_rule,), params)


def dashboard_findings(prepared: DataFrame, params: AlertParams = AlertParams()) -> DataFrame:
    """All alerts and recommendations in one findings table, one row per rule."""
    return emit(prepared, ALL_RULES, params)
