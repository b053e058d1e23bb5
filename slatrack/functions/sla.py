"""Service-level expressions: status cleaning, city SLA, deviations, blame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from slatrack import config as cfg
from slatrack.functions.text import contains_any, fold_city, fold_text, ustrip


def normalize_status(status: Column, delivered_at: Column, stripped: bool = False) -> Column:
    """Clean the typed service-level flag.

    Stripped 'CUMPLE'/'cumple' become 'Cumple', 'NO CUMPLE'/'no cumple'
    become 'No cumple', null and the spreadsheet error texts become 'PTE'.
    A blank flag on a delivered row means met; an undelivered row is always
    pending. Other texts (such as 'No Cumple') are kept as typed. Pass
    `stripped=True` with an already stripped column, so the strip is not
    repeated in every branch.
    """
    s = status if stripped else ustrip(status)
    mapped = (F.when(s.isin(*cfg.STATUS_TO_MET), F.lit(cfg.STATUS_MET))
              .when(s.isin(*cfg.STATUS_TO_MISSED), F.lit(cfg.STATUS_MISSED))
              .when(s.isNull() | s.isin(*cfg.STATUS_TO_PENDING), F.lit(cfg.STATUS_PENDING))
              .otherwise(s))
    return (F.when(delivered_at.isNull(), F.lit(cfg.STATUS_PENDING))
            .when(mapped == "", F.lit(cfg.STATUS_MET))
            .otherwise(mapped))


def normalize_area(area: Column, status: Column) -> Column:
    """Stripped blame text; empty when the row met its service level."""
    return F.when(status == cfg.STATUS_MET, F.lit("")).otherwise(ustrip(area))


def city_sla_simple(city: Column, core_keywords: Sequence[str], main: int, other: int) -> Column:
    """`main` days when the lower-cased city contains a core keyword, else `other`.

    Accent-sensitive: only the keywords as written match. Null city is `other`.
    """
    return F.when(contains_any(F.lower(city), list(core_keywords)), F.lit(main)).otherwise(F.lit(other))


def city_sla_metro(city: Column, keywords: Sequence[str], main: int, other: int) -> Column:
    """`main` days when the folded city contains any folded keyword, else `other`.

    Folding strips white space, lower-cases and drops acute accents (not ü),
    so 'Montecruz' and 'MONTECRÚZ ' match alike.
    """
    folded = sorted({fold_text(k) for k in keywords})
    return F.when(contains_any(fold_city(city), folded), F.lit(main)).otherwise(F.lit(other))


def delivery_deviation(days: Column, sla_days: Column) -> Column:
    """Days in excess of the SLA; 0 within it; null when days is null."""
    return F.when(days.isNotNull(), F.greatest(days - sla_days, F.lit(0)))


def dispatch_deviation(days: Column, limit: int) -> Column:
    """The whole dispatch time when it exceeds `limit`, else 0; null stays null."""
    return F.when(days > limit, days).when(days.isNotNull(), F.lit(0))


def derive_status(delivery_dev: Column) -> Column:
    """Pending without a deviation, met at 0 or less, missed above."""
    return (F.when(delivery_dev.isNull(), F.lit(cfg.STATUS_PENDING))
            .when(delivery_dev <= 0, F.lit(cfg.STATUS_MET))
            .otherwise(F.lit(cfg.STATUS_MISSED)))


def derive_area(dispatch_dev: Column, delivery_dev: Column, carrier: Column) -> Column:
    """Blame a miss on the warehouse, the carrier, both or nobody."""
    late_dispatch = F.coalesce(dispatch_dev > 0, F.lit(False))
    late_delivery = F.coalesce(delivery_dev > 0, F.lit(False))
    carrier_label = F.format_string(
        cfg.AREA_CARRIER_FMT.replace("{}", "%s"),
        F.coalesce(ustrip(carrier), F.lit(cfg.AREA_CARRIER_UNKNOWN)))
    return (F.when(late_dispatch & late_delivery, F.lit(cfg.AREA_BOTH))
            .when(late_dispatch, F.lit(cfg.AREA_WAREHOUSE))
            .when(late_delivery, carrier_label)
            .otherwise(F.lit(cfg.AREA_NONE)))
