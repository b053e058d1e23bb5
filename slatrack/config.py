"""Parameters and fixed vocabularies of the shipment SLA model.

Everything a caller may want to tune is a frozen dataclass; the vocabularies
below are data that must match the spreadsheets people type, so they are
written out literally.
"""

from __future__ import annotations

from dataclasses import dataclass

# Spanish month names, January to December, as written in the `Mes` column.
MONTHS_ES = (
    "enero", "febrero", "marzo", "abril", "mayo", "junio",
    "julio", "agosto", "septiembre", "octubre", "noviembre", "diciembre",
)

# Service-level flag values after cleaning: met, missed, pending.
STATUS_MET = "Cumple"
STATUS_MISSED = "No cumple"
STATUS_PENDING = "PTE"

# Typed flag texts (after stripping) that cleaning maps to each value.
STATUS_TO_MET = ("CUMPLE", "cumple")
STATUS_TO_MISSED = ("NO CUMPLE", "no cumple")
STATUS_TO_PENDING = ("pte", "PTE", "#N/D", "NAN", "nan", "FALSO", "Falso", "falso", "0")

# Order-number texts that mean "no order" once stripped.
EMPTY_ORDER_TEXTS = ("", "nan")

# Blame labels of the computed profile.
AREA_NONE = "N/A"
AREA_BOTH = "Mixto (Almacén + Transporte)"
AREA_WAREHOUSE = "Almacén/Logística"
AREA_CARRIER_FMT = "Transportadora ({})"
AREA_CARRIER_UNKNOWN = "Transporte"

# Sheet-name keywords that mark a workbook's data sheet.
DATA_SHEET_KEYWORDS = ("venta", "base", "despacho")
# Header-row keywords looked for among the first rows of the data sheet.
HEADER_KEYWORDS = ("fecha", "cliente", "ciudad", "no orden")
HEADER_PROBE_ROWS = 10

# Workbook header text -> landed column name. Both spellings of the blame
# header are accepted; the misspelt one lands as `area_alt`.
HEADER_TO_COLUMN = {
    "No orden": "order_no",
    "Fecha Venta": "sold_on",
    "Cliente/Proveedor": "customer",
    "Codigo": "product",
    "Categoria": "category",
    "Ciudad": "city",
    "Transportadora": "carrier",
    "No guia": "tracking_no",
    "Fecha de despacho": "dispatched_on",
    "Fecha de Entrega": "delivered_on",
    "Status entrega": "delivery_state",
    "Status Despacho": "dispatch_state",
    "Cumple NNS": "status",
    "Responsable Incumplimiento": "area",
    "Reponsable Incumplimiento": "area_alt",
    "Valor despacho": "amount",
    "Causal de Incumplimiento": "cause",
    "Observaciones": "notes",
    "Concepto": "concept",
    "Mes": "month_label",
    "Diferencia valor real vs Estimado": "cost_gap",
}

# The 21 sheet columns of a landed shipment row, in sheet order.
SHEET_COLUMNS = (
    "order_no", "sold_on", "dispatched_on", "delivered_on", "month_label",
    "customer", "product", "category", "concept", "city", "carrier",
    "tracking_no", "delivery_state", "dispatch_state", "status", "area",
    "area_alt", "cause", "amount", "cost_gap", "notes",
)

# Landing columns that every landed row carries.
LANDING_COLUMNS = ("source_file", "load_id", "sheet_name", "row_idx", "landed_at")

# Colombian national holidays from January 2024 to January 2027 (55 dates, three of
# them on a weekend), the default non-working calendar when none is supplied.
DEFAULT_HOLIDAYS = (
    "2024-01-01", "2024-01-08", "2024-03-25", "2024-03-28", "2024-03-29", "2024-05-01",
    "2024-05-13", "2024-06-03", "2024-06-10", "2024-07-01", "2024-07-20", "2024-08-07",
    "2024-08-19", "2024-10-14", "2024-11-04", "2024-11-11", "2024-12-08", "2024-12-25",
    "2025-01-01", "2025-01-06", "2025-03-24", "2025-04-17", "2025-04-18", "2025-05-01",
    "2025-06-02", "2025-06-23", "2025-06-30", "2025-07-20", "2025-08-07", "2025-08-18",
    "2025-10-13", "2025-11-03", "2025-11-17", "2025-12-08", "2025-12-25",
    "2026-01-01", "2026-01-12", "2026-03-23", "2026-04-02", "2026-04-03", "2026-05-01",
    "2026-05-18", "2026-06-08", "2026-06-15", "2026-06-29", "2026-07-20", "2026-08-07",
    "2026-08-17", "2026-10-12", "2026-11-02", "2026-11-16", "2026-12-08", "2026-12-25",
    "2027-01-01", "2027-01-11",
)

# "All values" sentinels of the dashboard filters.
ALL_SENTINELS = ("Todos", "Todas")


@dataclass(frozen=True)
class SlaParams:
    """Service levels in days.

    warehouse_days: dispatch allowance; a longer dispatch counts whole.
    main_days: delivery allowance for the short-SLA zone.
    other_days: delivery allowance everywhere else.
    """

    warehouse_days: int = 1
    main_days: int = 3
    other_days: int = 5


@dataclass(frozen=True)
class AlertParams:
    """Thresholds of the dashboard alerts and recommendations."""

    min_compliance: float = 95.0
    max_deviation: float = 5.0
    min_carrier_rate: float = 60.0
    max_pending: float = 10.0
    critical_compliance: float = 70.0
    recommend_deviation: float = 5.0


@dataclass(frozen=True)
class Limits:
    """Size guards for lookups that are shipped to every task."""

    max_keywords: int = 2_000
