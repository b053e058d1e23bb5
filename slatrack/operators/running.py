"""Ranks and running sums over a whole table, without bringing it into one task.

The table is sorted into ranges and written down. Each range is summed on its
own; only one row per range is summed up in a single place, and that tells
every range where it starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slatrack.session import shared_dir


def in_ranges(rows: DataFrame, *order: Column) -> DataFrame:
    """The rows sorted by `order` over all tasks, with `range_no` and `range_row`, their place.

    Written to the shared checkpoint folder, so that the ranges stay as they
    are when an executor is lost.
    """
    shared_dir(rows.sparkSession)
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return placed.select("*", F.spark_partition_id().alias("range_no"),
                         F.monotonically_increasing_id().alias("range_row")).checkpoint()


def running_sums(placed: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """Add, for each `name: value`, the sum of the values up to and including each row.

    `placed` comes from `in_ranges`, whose two columns are dropped.
    """
    earlier = Window.orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("range_no").orderBy("range_row").rowsBetween(Window.unboundedPreceding, 0)
    totals = placed.groupBy("range_no").agg(*(F.sum(v).alias(f"_{name}") for name, v in sums.items()))
    starts = totals.select("range_no", *(F.coalesce(F.sum(f"_{name}").over(earlier), F.lit(0)).alias(f"_{name}")
                                         for name in sums))
    return (placed.withColumns({name: F.sum(v).over(within) for name, v in sums.items()}).join(starts, "range_no")
            .withColumns({name: F.col(name) + F.col(f"_{name}") for name in sums})
            .drop("range_no", "range_row", *(f"_{name}" for name in sums)))
