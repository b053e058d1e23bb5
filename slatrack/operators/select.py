"""Selections of prepared rows, as the dashboard filters and drill-downs make them.

All are predicates or filters on a prepared table: Catalyst pushes the
ones on landed columns into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slatrack import config as cfg
from slatrack.operators.metrics import is_missed


def _list_filter(column: str, values: Sequence[str] | None) -> Column | None:
    if not values or any(v in cfg.ALL_SENTINELS for v in values):
        return None
    return F.col(column).cast("string").isin(*values)


def dimension_filter(months: Sequence[str] | None = None, carriers: Sequence[str] | None = None,
                     cities: Sequence[str] | None = None, categories: Sequence[str] | None = None,
                     concepts: Sequence[str] | None = None) -> Column:
    """AND of exact-text IN-lists on month label, carrier, city, category, concept.

    An empty list, or one holding 'Todos'/'Todas', filters nothing; a null
    value never matches a non-empty list.
    """
    parts = [p for p in (
        _list_filter("month_label", months), _list_filter("carrier", carriers),
        _list_filter("city", cities), _list_filter("category", categories),
        _list_filter("concept", concepts)) if p is not None]
    # Plain predicates (null counts as not selected in a filter) so that
    # Spark can push them into the Parquet scan; counting callers wrap the
    # selection in coalesce(sel, false).
    cond = None
    for p in parts:
        cond = p if cond is None else (cond & p)
    return F.lit(True) if cond is None else cond


def amount_range(lo, hi) -> Column:
    """Inclusive range on the parsed amount."""
    return F.col("amount").between(F.lit(lo), F.lit(hi))


def missed_orders(prepared: DataFrame) -> DataFrame:
    """Rows whose status is exactly 'No cumple'."""
    return prepared.where(is_missed())


def missed_detail(prepared: DataFrame, city: str | None = None, area: str | None = None,
                  min_dev: int | None = None) -> DataFrame:
    """Misses of one city and blamed area at or above a deviation floor.

    Without `min_dev` the floor is the smallest deviation among all misses
    (a scalar subquery), which keeps every miss of that city and area.
    """
    misses = missed_orders(prepared)
    out = misses
    if city is not None:
        out = out.where(F.col("city") == city)
    if area is not None:
        out = out.where(F.col("area") == area)
    floor = F.lit(min_dev) if min_dev is not None else misses.agg(F.min("delivery_dev")).scalar()
    return out.where(F.col("delivery_dev") >= floor)


def drill_down(prepared: DataFrame, filters: dict[str, str | None]) -> DataFrame:
    """Rows behind one bar: every row whose columns equal the given texts.

    A filter whose value is None is ignored; a null column value never
    matches. All statuses are searched, not only misses, and no cap applies.
    """
    out = prepared
    for column, value in filters.items():
        if value is not None:
            c = F.col(column)
            if dict(prepared.dtypes)[column] != "string":
                c = c.cast("string")
            out = out.where(c == F.lit(value))
    return out


DRILL_COLUMNS = ("order_no", "customer", "city", "carrier", "delivered_at", "status",
                 "delivery_dev", "area")


def selection_counts(prepared: DataFrame, selection: Column) -> DataFrame:
    """Selected rows, all rows, and whether the filter removed any."""
    return (prepared.agg(F.count_if(F.coalesce(selection, F.lit(False))).alias("selected"),
                         F.count(F.lit(1)).alias("total"))
            .withColumn("filtered", F.col("selected") < F.col("total")))


def preview(prepared: DataFrame, n: int = 5, by: str = "load_id", order: str = "row_idx") -> DataFrame:
    """The first `n` rows of each load in sheet order (copies count as rows).

    `row_number() <= n` lets Spark apply a partial per-group limit before
    the shuffle, so only n rows per load and task are exchanged.
    """
    w = Window.partitionBy(by).orderBy(order)
    return (prepared.withColumn("_pos", F.row_number().over(w))
            .where(F.col("_pos") <= n).drop("_pos"))


def display_labels(df: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Rename the prepared columns present to their reader-facing labels."""
    return df.withColumnsRenamed({c: labels[c] for c in df.columns if c in labels})
