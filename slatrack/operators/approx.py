"""Sketch-based indicators: one cheap pass with bounded memory per group.

Each aggregate is mergeable, so tasks build partial sketches and only the
sketches are shuffled, whatever the row count behind a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct_counts(prepared: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct customers, cities and orders per sale month.

    One HyperLogLog sketch per group and column (Apache DataSketches, 2^lg_k
    buckets; lg_k = 14 gives about 0.8% relative error, so 5% is over six
    deviations). Sketches are compact binary buffers merged across tasks,
    so the cost does not depend on how many distinct values there are.
    """
    def estimate(column: str, name: str):
        # The sketch skips empty texts, so none is left empty.
        return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col(column)), lg_k)).cast("bigint").alias(name)

    return (prepared.where(F.col("sold_at").isNotNull())
            .groupBy(F.trunc(F.to_date("sold_at"), "month").alias("month"))
            .agg(estimate("customer", "customers"), estimate("city", "cities"),
                 estimate("order_no", "orders"))
            .orderBy("month"))


def approx_delivery_quantiles(prepared: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Row count and approximate median and 90th percentile of delivery days per carrier.

    Rank error is at most 1/accuracy of the carrier's rows.
    """
    q = F.percentile_approx("delivery_days", [0.5, 0.9], accuracy)
    return (prepared.where(F.col("carrier").isNotNull() & F.col("delivered_at").isNotNull())
            .groupBy("carrier")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("carrier", "n", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"))
            .orderBy(F.desc("n"), "carrier"))


def approx_top_values(df: DataFrame, column: str, k: int = 12,
                      max_items_tracked: int = 10_000) -> DataFrame:
    """The k most frequent values of a column, with estimated counts, from one
    frequent-items sketch per task merged into one.

    Estimates are within about 3.5 / max_items_tracked of the row count.
    Ranked by estimate descending, then value.
    """
    top = df.where(F.col(column).isNotNull()).agg(
        F.call_function("approx_top_k", F.col(column), F.lit(k), F.lit(max_items_tracked)).alias("top"))
    items = top.select(F.inline("top")).select(F.col("item").alias(column), F.col("count").alias("est"))
    rank = F.row_number().over(Window.orderBy(F.desc("est"), F.asc(column)))
    return items.select(rank.cast("int").alias("rank"), column, F.col("est").cast("bigint").alias("est"))
