"""Jobs over a folder of landed tables (`<name>.parquet`).

Each job takes (spark, data_dir) and returns a lazy DataFrame with the
columns its docstring names; nothing is collected. The dashboard's fixed
selections (a report carrier, the filter lists) are module constants that a
caller can pass differently to the operators themselves.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatrack.config import SlaParams
from slatrack.functions.rounding import pct
from slatrack.functions.text import row_key
from slatrack.operators import approx, audit, findings, flow, lines, metrics, orders, risk, select, spellings
from slatrack.operators.calendar import HolidayIndex
from slatrack.operators.prepare import (
    COMPUTED_COLUMNS, clean, computed_fields, prepare_recorded, recorded_fields,
)
from slatrack.operators.prepare import parse_common
from slatrack.plans import reports, uploads
from slatrack.session import run_dir
from slatrack.sources import sheets, tables, workbooks
from slatrack.sources.tables import keyword_list
from slatrack.streaming.monthly import MonthlyLines

# Selection used by the selection-versus-whole reports and indicators.
REPORT_CARRIER = "Flota Norte"
# Filter lists of the dashboard selection.
FILTER_MONTHS = ("Mayo", "Junio")
FILTER_CARRIERS = ("Rápido Andino", "Flota Norte")
FILTER_CITIES: tuple[str, ...] = ()
FILTER_CATEGORIES = ("Hogar", "Tecnología")
FILTER_CONCEPTS = ("Venta",)
# Amount slider range, inclusive.
AMOUNT_LO, AMOUNT_HI = 50_000, 200_000
# Drill-down target.
DRILL_COLUMN, DRILL_VALUE = "carrier", "TransCóndor"
# Missed-shipment extract parameters.
EXTRACT_CITY, EXTRACT_AREA, EXTRACT_MIN_DEV = "Altavera", "Transporte", 2
# Bar whose rows are exported.
EXPORT_FILTERS = {"city": "Altavera", "area": "Transporte", "carrier": None}
# Layout of workbooks that are loaded without detection.
FIXED_SHEET, FIXED_HEADER_ROW = "Base Ventas", 2
# First sale date whose lines get a risk; earlier ones teach it.
RISK_START = date(2026, 7, 1)
# Rows shown per load in the preview.
PREVIEW_ROWS = 5
# Columns joined into the row-matching key.
ROW_KEY_COLUMNS = ("order_no", "product", "carrier")


def core_keywords(spark: SparkSession, data_dir: str) -> list[str]:
    """Keywords of the accent-sensitive three-city SLA rule."""
    return keyword_list(tables.sla_keywords(spark, data_dir), tier="core")


def all_keywords(spark: SparkSession, data_dir: str) -> list[str]:
    """Keywords of the metro-zone SLA rule (every tier)."""
    return keyword_list(tables.sla_keywords(spark, data_dir))


def prepared(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Recorded-profile prepared rows of the landed shipment table."""
    return prepare_recorded(tables.shipment_rows(spark, data_dir), core_keywords(spark, data_dir),
                            SlaParams(), extra)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a job's table into a new folder of the shared one, and return it as written."""
    folder = run_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def report_selection():
    """Rows of the report carrier (a plain predicate, so it reaches the scan)."""
    return F.col("carrier") == REPORT_CARRIER


def dashboard_selection():
    """Rows kept by the dashboard's month, carrier, city, category and concept lists."""
    return select.dimension_filter(FILTER_MONTHS, FILTER_CARRIERS, FILTER_CITIES,
                                   FILTER_CATEGORIES, FILTER_CONCEPTS)


# --- preparation ---------------------------------------------------------

def prepare_shipments_recorded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows with calendar lead times, three-city SLA and typed status, as a written table."""
    return written(prepared(spark, data_dir), "prepared_recorded")


def prepared_computed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computed-profile prepared rows of the landed shipment table."""
    index = HolidayIndex(tables.holiday_calendar(spark, data_dir))
    cleaned = clean(tables.shipment_rows(spark, data_dir))
    return computed_fields(cleaned, index, all_keywords(spark, data_dir)).select(*COMPUTED_COLUMNS)


def prepare_shipments_computed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows with business days, metro-zone SLA, derived status and blame, as a written table."""
    return written(prepared_computed(spark, data_dir), "prepared_computed")


def _both_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows carrying recorded fields and computed fields (prefixed c_)."""
    index = HolidayIndex(tables.holiday_calendar(spark, data_dir))
    cleaned = clean(tables.shipment_rows(spark, data_dir))
    rec = recorded_fields(cleaned, core_keywords(spark, data_dir))
    return computed_fields(rec, index, all_keywords(spark, data_dir), prefix="c_")


# --- headline indicators -------------------------------------------------

def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: totals by status, compliance rate, and count and mean of late dispatches and deliveries."""
    return metrics.kpis(prepared(spark, data_dir))


def kpis_vs_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline indicators of the report carrier beside the whole table, with the rate change."""
    return metrics.kpis_vs_global(prepared(spark, data_dir), report_selection())


def kpis_by_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline indicators per landed file."""
    p = prepared(spark, data_dir, extra=("source_file", "landed_at"))
    return metrics.kpis_by(p, "load_id", "source_file", "landed_at").orderBy("load_id")


def financial_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: total and mean dispatch value, absolute cost gaps, rows above 1.5 x the mean."""
    return metrics.financial_kpis(prepared(spark, data_dir))


# --- breakdowns ------------------------------------------------------------

def by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compliance per exact city text (total, met, missed, rate), largest first."""
    return metrics.by_city(prepared(spark, data_dir))


def by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compliance and mean delivery deviation per carrier, largest first."""
    return metrics.by_carrier(prepared(spark, data_dir))


def by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compliance per (month number, typed month label), years merged, in calendar order."""
    return metrics.by_month(prepared(spark, data_dir))


def by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compliance per calendar year and month of sale, years kept apart."""
    return metrics.by_year_month(prepared(spark, data_dir))


def by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, rate, mean delivery deviation and total value per category, most valuable first."""
    return metrics.by_category(prepared(spark, data_dir))


def by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compliance and total value per exact customer text, largest first."""
    return metrics.by_customer(prepared(spark, data_dir))


def category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category table of the report, over the report selection."""
    return metrics.category_report(prepared(spark, data_dir).where(report_selection()))


def carrier_month_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compliance and mean deviation per carrier and sale month, to spot degrading carriers."""
    return metrics.carrier_month_compliance(prepared(spark, data_dir))


def city_carrier_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compliance per (city, carrier) pair with the city's SLA days."""
    return metrics.city_carrier_compliance(prepared(spark, data_dir))


def pending_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending rows per carrier, those without delivery date, and the oldest pending sale."""
    return metrics.pending_by_carrier(prepared(spark, data_dir))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per exact cleaned status, most frequent first."""
    return metrics.status_distribution(prepared(spark, data_dir))


def deviation_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlapping counts: rows without dispatch delay, dispatch-late rows, delivery-late rows."""
    return metrics.deviation_buckets(prepared(spark, data_dir))


def area_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Misses per exact blamed area, a missing area as its own group."""
    return metrics.area_distribution(prepared(spark, data_dir))


def area_cause_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Misses per blamed area and root cause, with their share of all misses."""
    return metrics.area_cause_matrix(prepared(spark, data_dir))


def financial_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money indicators per carrier."""
    return metrics.financial_by_carrier(prepared(spark, data_dir))


def cause_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Misses per exact non-null cause, most frequent first."""
    return metrics.cause_frequency(prepared(spark, data_dir))


def cause_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pareto table of miss causes: rank, count, rounded share and running sum of shares."""
    return metrics.cause_pareto(prepared(spark, data_dir))


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 12 largest cities by volume, numbered, with their compliance."""
    return metrics.top_cities(prepared(spark, data_dir), 12)


def top_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 8 largest carriers by volume, numbered, with compliance and mean deviation."""
    return metrics.top_carriers(prepared(spark, data_dir), 8)


def top_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent miss cause, its count and its share of misses with a cause."""
    return metrics.top_cause(prepared(spark, data_dir))


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values offered by each dashboard filter, one row per (facet, value)."""
    return metrics.facet_values(prepared(spark, data_dir))


def value_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slider bounds: amount over all rows, delivery deviation over misses."""
    return metrics.value_bounds(prepared(spark, data_dir))


# --- computed profile ----------------------------------------------------

def by_city_computed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-city compliance under business days, holidays and metro-zone SLA."""
    p = prepared_computed(spark, data_dir)
    return (p.where(F.col("city").isNotNull()).groupBy("city")
            .agg(F.count(F.lit(1)).alias("total"), F.count_if(metrics.is_met()).alias("met"),
                 F.count_if(metrics.is_missed()).alias("missed"),
                 F.count_if(metrics.is_pending()).alias("pending"))
            .withColumn("rate", pct(F.col("met"), F.col("total")))
            .orderBy(F.desc("total"), "city"))


def profile_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier, how often typed and computed statuses differ, from one scan."""
    both = _both_profiles(spark, data_dir).where(F.col("carrier").isNotNull())
    rec, comp = F.col("status"), F.col("c_status")
    return (both.groupBy("carrier")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(~rec.eqNullSafe(comp)).alias("differ"),
                 F.count_if((rec == "Cumple") & (comp == "No cumple")).alias("met_vs_missed"),
                 F.count_if((rec == "No cumple") & (comp == "Cumple")).alias("missed_vs_met"))
            .withColumn("share", pct(F.col("differ"), F.col("rows")))
            .orderBy(F.desc("rows"), "carrier"))


# --- selections ------------------------------------------------------------

def dimension_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows kept by the dashboard filter lists."""
    return (prepared(spark, data_dir).where(dashboard_selection())
            .select("load_id", "row_idx", "month_label", "carrier", "category", "concept", "status"))


def amount_range_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows whose dispatch amount lies in the slider range, inclusive."""
    return (prepared(spark, data_dir).where(select.amount_range(AMOUNT_LO, AMOUNT_HI))
            .select("load_id", "row_idx", "order_no", "amount"))


def missed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows whose status is exactly 'No cumple'."""
    return (select.missed_orders(prepared(spark, data_dir))
            .select("load_id", "row_idx", "order_no", "city", "carrier", "delivery_dev", "area", "cause"))


def drill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """All prepared rows behind one bar: the drill-down column equals the chosen value."""
    return (select.drill_down(prepared(spark, data_dir), {DRILL_COLUMN: DRILL_VALUE})
            .select(*select.DRILL_COLUMNS))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first prepared rows of each load, in sheet order."""
    return (select.preview(prepared(spark, data_dir), PREVIEW_ROWS)
            .select("load_id", "row_idx", "order_no", "sold_at", "city", "status"))


def selection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected rows, all rows, and whether the dashboard filter removed any."""
    return select.selection_counts(prepared(spark, data_dir), dashboard_selection())


def row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """A text key per prepared row from the chosen columns, nulls as 'nan'."""
    return prepared(spark, data_dir).select(
        "load_id", "row_idx", row_key(*ROW_KEY_COLUMNS).alias("row_key"))


# --- findings --------------------------------------------------------------

def alert_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error finding when overall compliance is under the minimum."""
    return findings.alert_compliance(prepared(spark, data_dir))


def alert_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warning when late deliveries average more days over SLA than allowed."""
    return findings.alert_deviation(prepared(spark, data_dir))


def alert_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One warning naming every carrier under the minimum compliance."""
    return findings.alert_carriers(prepared(spark, data_dir))


def alert_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Information when too many shipments are still pending."""
    return findings.alert_pending(prepared(spark, data_dir))


def recommend_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """One recommendation whose severity follows the compliance band."""
    return findings.recommend_compliance(prepared(spark, data_dir))


def recommend_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transit recommendation when late deliveries average over five days late."""
    return findings.recommend_deviation(prepared(spark, data_dir))


def recommend_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """The area blamed most often for misses and its share of all misses."""
    return findings.recommend_area(prepared(spark, data_dir))


def dashboard_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alert and recommendation in one findings table."""
    return findings.dashboard_findings(prepared(spark, data_dir))


# --- load audits -----------------------------------------------------------

def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows that cleaning drops or cannot read, one row per reason, as a written table."""
    return written(audit.rejection_reasons(tables.shipment_rows(spark, data_dir)), "quarantine")


def quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-load quality after cleaning."""
    return audit.quality_profile(tables.shipment_rows(spark, data_dir), core_keywords(spark, data_dir))


def unmapped_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and month texts that cleaning cannot map, with counts."""
    p = prepared(spark, data_dir, extra=("month_text",))
    return audit.unmapped_values(p)


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per landing month by months between sale and landing."""
    return audit.late_rows_report(tables.shipment_rows(spark, data_dir))


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load with re-sent rows: rows, distinct rows, copies, whether copies are identical."""
    return audit.duplicate_rows_report(tables.shipment_rows(spark, data_dir))


def city_sla_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city text: rows and the SLA days each of the two city rules assigns."""
    return audit.city_sla_zones(tables.shipment_rows(spark, data_dir),
                                core_keywords(spark, data_dir), all_keywords(spark, data_dir))


def upsert_shipment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of each shipment line, with every landed load merged into a table by month of sale."""
    table = MonthlyLines(run_dir(spark, "current_lines"))
    table.merge(tables.shipment_rows(spark, data_dir), batch_id=0)
    return table.read(spark).drop("sale_month")


def withdraw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """What taking back the largest load does to each of its lines.

    The current lines without that load are written as a table.
    """
    raw = tables.shipment_rows(spark, data_dir)
    load = raw.groupBy("load_id").count().orderBy(F.desc("count"), F.desc("load_id")).first()["load_id"]
    MonthlyLines(run_dir(spark, "lines_after_withdrawal")).merge(raw.where(F.col("load_id") != load), batch_id=0)
    return lines.withdrawn_lines(raw, load)


def daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines waiting for dispatch or in transit, per carrier and day."""
    return flow.daily_backlog(tables.shipment_rows(spark, data_dir))


def delivery_time_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of lines still undelivered after each number of business days, per carrier."""
    return flow.delivery_time_curve(tables.shipment_rows(spark, data_dir),
                                    HolidayIndex(tables.holiday_calendar(spark, data_dir)))


def sla_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compliance and blame under every service level that the dashboard offers."""
    return flow.sla_what_if(prepared_computed(spark, data_dir))


def compliance_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's change in compliance, split into service and volume by carrier."""
    return metrics.compliance_change_drivers(prepared(spark, data_dir))


def shipment_line_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each line's delivery date and status changed across uploads, as a written table."""
    return written(lines.line_history(tables.shipment_rows(spark, data_dir)), "line_history")


def overdue_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines still undelivered past their service level, in business days."""
    return orders.overdue_lines(tables.shipment_rows(spark, data_dir),
                                HolidayIndex(tables.holiday_calendar(spark, data_dir)), all_keywords(spark, data_dir))


def late_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each recently sold line is to miss its service level, as known at dispatch."""
    return risk.late_risk(tables.shipment_rows(spark, data_dir), HolidayIndex(tables.holiday_calendar(spark, data_dir)),
                          all_keywords(spark, data_dir), RISK_START)


def order_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole orders: lines, deliveries, status and value, from each line's latest upload."""
    return orders.order_fulfilment(tables.shipment_rows(spark, data_dir), core_keywords(spark, data_dir))


def canonical_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of a city, carrier, customer, category or cause, with the common one."""
    return spellings.canonical_spellings(prepared(spark, data_dir))


def amount_reading_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money total per landed file, as typed and with thousands separators."""
    return audit.amount_reading_review(tables.shipment_rows(spark, data_dir))


# --- sketches ----------------------------------------------------------------

def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers, cities and orders per sale month."""
    return approx.approx_distinct_counts(prepared(spark, data_dir))


def approx_delivery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of calendar delivery days per carrier."""
    return approx.approx_delivery_quantiles(prepared(spark, data_dir))


def approx_top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 12 busiest city texts of the landed rows, with estimated counts."""
    return approx.approx_top_values(tables.shipment_rows(spark, data_dir).select("city"), "city", 12)


# --- workbooks -----------------------------------------------------------------

def ingest_sheet_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw workbook rows turned into named sheet rows (texts unchanged), as a written table."""
    return written(sheets.ingest_sheet_cells(tables.sheet_cells(spark, data_dir)), "sheet_rows")


def ingest_fixed_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell of the sheets of one known layout, with its header text, as a written table."""
    cells = sheets.fixed_header_cells(tables.sheet_cells(spark, data_dir), FIXED_SHEET, FIXED_HEADER_ROW)
    return written(cells.drop("file_path"), "fixed_header_cells")


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheets of each landed workbook with sizes, header cells and the data-sheet flag."""
    return sheets.source_profile(tables.sheet_cells(spark, data_dir))


def workbook_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded-profile prepared rows built straight from raw workbook rows."""
    rows = sheets.workbook_rows(tables.sheet_cells(spark, data_dir))
    return recorded_fields(parse_common(rows), core_keywords(spark, data_dir))


def workbook_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline indicators per uploaded workbook, end to end from raw rows.

    The prepared rows are written first, and the indicators from them.
    """
    rows = written(workbook_prepared(spark, data_dir), "workbook_rows")
    return written(metrics.kpis_by(rows, "load_id", "file_path"), "workbook_kpis").orderBy("load_id")


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per sheet row of every landed workbook file, and one per unreadable file with its error."""
    return workbooks.decode_workbooks(landed_files(spark, data_dir))


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path and bytes of every landed workbook file."""
    return tables.workbook_files(spark, data_dir).select(
        F.col("file_path").alias("path"), F.unbase64("content").alias("content"))


def prepare_workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded-profile prepared rows of every landed workbook file, whatever columns it lacks.

    Written together with a table of the files that could not be read.
    """
    paths = uploads.load_workbooks(landed_files(spark, data_dir), core_keywords(spark, data_dir),
                                   run_dir(spark, "uploads"))
    return spark.read.parquet(paths["prepared"])


# --- report sinks --------------------------------------------------------------

def write_full_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full report of the report selection; return its summary as written."""
    paths = reports.write_full_report(prepared(spark, data_dir), report_selection(),
                                      run_dir(spark, "full_report"))
    return spark.read.parquet(paths["summary"])


def write_comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the comparison report of the report selection; return its comparison table."""
    paths = reports.write_comparison_report(prepared(spark, data_dir), report_selection(),
                                            run_dir(spark, "comparison_report"))
    return spark.read.parquet(paths["comparison"])


def write_missed_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the missed-shipment extract; return the rows as written."""
    path = reports.write_missed_extract(prepared(spark, data_dir), run_dir(spark, "missed_extract"),
                                        EXTRACT_CITY, EXTRACT_AREA, EXTRACT_MIN_DEV)
    return spark.read.parquet(path)


def write_drill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every row and column behind one bar; return the rows as written."""
    return spark.read.parquet(reports.write_drill_down(prepared(spark, data_dir), EXPORT_FILTERS,
                                                       run_dir(spark, "drill_down")))
