"""Report sinks: named tables written to a folder, one Parquet table each.

The selected prepared rows are written first and every per-selection table
is computed from that written copy, so the landed rows are scanned once
for the selection and once for the whole-table figures.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatrack.functions.rounding import compliance_rate, mean_or_zero, round_half_even
from slatrack.operators import metrics
from slatrack.operators.select import display_labels, drill_down, missed_detail


def _write(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    writer = df.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.save(path)
    return path


def _read(spark, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


def _scope_aggregates(sel: Column) -> list[Column]:
    """Whole-table and selection aggregates of the summary, from one scan."""
    late = F.col("delivery_dev") > 0
    return [
        F.count(F.lit(1)).alias("g_orders"),
        F.count_if(metrics.is_met()).alias("g_met"),
        F.count_if(late).alias("g_late"),
        F.sum(F.when(late, F.col("delivery_dev"))).alias("g_late_sum"),
        F.count_if(sel).alias("s_orders"),
        F.count_if(sel & metrics.is_met()).alias("s_met"),
        F.count_if(sel & late).alias("s_late"),
        F.sum(F.when(sel & late, F.col("delivery_dev"))).alias("s_late_sum"),
        F.sum(F.when(sel, F.col("amount"))).alias("s_amount"),
        F.count_distinct(F.when(sel, F.col("carrier"))).alias("s_carriers"),
        F.count_distinct(F.when(sel, F.col("city"))).alias("s_cities"),
    ]


def summary_table(prepared: DataFrame, selection: Column) -> DataFrame:
    """Executive summary: six metrics of the selection, with change against the whole.

    orders and compliance_rate carry a delta (selection minus whole, the
    rate delta taken between rounded rates); the other metrics have none.
    """
    sel = F.coalesce(selection, F.lit(False))
    a = prepared.agg(*_scope_aggregates(sel))
    s_rate = compliance_rate(F.col("s_met"), F.col("s_orders"))
    g_rate = compliance_rate(F.col("g_met"), F.col("g_orders"))
    none = F.lit(None).cast("double")

    def row(metric: str, value: Column, delta: Column) -> Column:
        return F.struct(F.lit(metric).alias("metric"), value.cast("double").alias("value"),
                        delta.cast("double").alias("delta"))

    rows = F.array(
        row("orders", F.col("s_orders"), F.col("s_orders") - F.col("g_orders")),
        row("compliance_rate", s_rate, round_half_even(s_rate - g_rate, 1)),
        row("mean_delivery_dev", mean_or_zero(F.col("s_late_sum"), F.col("s_late")), none),
        row("total_amount", F.coalesce(F.col("s_amount"), F.lit(0)), none),
        row("carriers", F.col("s_carriers"), none),
        row("cities", F.col("s_cities"), none),
    )
    return a.select(F.inline(rows))


def comparison_table(prepared: DataFrame, selection: Column) -> DataFrame:
    """Orders, compliance rate and mean delivery deviation, selection beside whole."""
    sel = F.coalesce(selection, F.lit(False))
    a = prepared.agg(*_scope_aggregates(sel))

    def row(metric: str, selected: Column, overall: Column) -> Column:
        return F.struct(F.lit(metric).alias("metric"), selected.cast("double").alias("selected"),
                        overall.cast("double").alias("overall"))

    rows = F.array(
        row("orders", F.col("s_orders"), F.col("g_orders")),
        row("compliance_rate", compliance_rate(F.col("s_met"), F.col("s_orders")),
            compliance_rate(F.col("g_met"), F.col("g_orders"))),
        row("mean_delivery_dev", mean_or_zero(F.col("s_late_sum"), F.col("s_late")),
            mean_or_zero(F.col("g_late_sum"), F.col("g_late"))),
    )
    return a.select(F.inline(rows))


def write_full_report(prepared: DataFrame, selection: Column, out_dir: str) -> dict[str, str]:
    """Write summary, selected rows, category table and (if any misses) cause table.

    Returns the path of each written table.
    """
    spark = prepared.sparkSession
    paths = {"summary": _write(summary_table(prepared, selection), os.path.join(out_dir, "summary"))}
    paths["rows"] = _write(prepared.where(selection), os.path.join(out_dir, "rows"))
    rows = _read(spark, paths["rows"])
    paths["categories"] = _write(metrics.category_report(rows), os.path.join(out_dir, "categories"))
    if not rows.where(metrics.is_missed()).isEmpty():
        paths["causes"] = _write(metrics.cause_frequency(rows), os.path.join(out_dir, "causes"))
    return paths


def write_comparison_report(prepared: DataFrame, selection: Column, out_dir: str) -> dict[str, str]:
    """Write the comparison table, selected rows and, when not empty, city and carrier tables."""
    spark = prepared.sparkSession
    paths = {"comparison": _write(comparison_table(prepared, selection), os.path.join(out_dir, "comparison"))}
    paths["rows"] = _write(prepared.where(selection), os.path.join(out_dir, "rows"))
    rows = _read(spark, paths["rows"])
    if not rows.isEmpty():
        paths["by_city"] = _write(metrics.by_city(rows), os.path.join(out_dir, "by_city"))
        paths["by_carrier"] = _write(metrics.by_carrier(rows), os.path.join(out_dir, "by_carrier"))
    return paths


EXTRACT_COLUMNS = ("load_id", "row_idx", "order_no", "city", "carrier", "delivered_at",
                   "delivery_dev", "area", "cause")


def write_missed_extract(prepared: DataFrame, out_dir: str, city: str | None = None,
                         area: str | None = None, min_dev: int | None = None,
                         fmt: str = "parquet", labels: dict[str, str] | None = None) -> str:
    """Write every miss of a city and area at or above a deviation floor; no row cap.

    `labels` renames columns, for a file handed to people rather than to
    another job.
    """
    extract = missed_detail(prepared, city, area, min_dev).select(*EXTRACT_COLUMNS)
    if labels:
        extract = display_labels(extract, labels)
    return _write(extract, os.path.join(out_dir, "missed"), fmt)


def write_drill_down(prepared: DataFrame, filters: dict[str, str | None], out_dir: str, fmt: str = "parquet",
                     labels: dict[str, str] | None = None) -> str:
    """Write the rows behind one bar of a breakdown, as `drill_down` selects them: all columns, no row cap."""
    rows = drill_down(prepared, filters)
    return _write(display_labels(rows, labels) if labels else rows, os.path.join(out_dir, "drill_down"), fmt)
